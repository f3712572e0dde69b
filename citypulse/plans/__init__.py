"""Jobs: each reads its tables from a data directory and returns a DataFrame.

Every job has the signature ``job(spark, data_dir)``; ``data_dir`` holds one
``<table>.parquet`` per table.  Jobs with side effects (archives, logs,
stores) write below the session's shared folder and return what they wrote,
read back.
"""
