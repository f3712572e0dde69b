"""Operators for preparing language-model training data, one module per operator.

Each module takes and returns DataFrames; ``queries`` applies them to the tables
of a folder.  Nothing else in the package imports this subpackage.
"""

import sys

from pyspark import cloudpickle

#: Tasks get the functions themselves, so that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
