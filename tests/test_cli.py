"""The command-line entry: job discovery and one run written as Parquet."""

import tempfile

from citypulse.__main__ import main


def test_run_writes_parquet(spark, small_dir):
    out = tempfile.mkdtemp(prefix="cli-") + "/level_by_type"
    assert main(["level_by_type", small_dir, out], spark=spark) == 0
    from citypulse.plans import analysis

    assert spark.read.parquet(out).count() == analysis.level_by_type(spark, small_dir).count() > 0
