"""Intermediate tables in the cluster's shared folder."""

from pyspark.sql import DataFrame

from citypulse.sources.tables import run_dir


#: Spark's setting to drop a query's shuffle files as soon as it ends, and not at some later garbage collection.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, job: str, tidy: bool = False) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and return it read back.

    Later steps read it as often as they like, and a lost executor costs the
    tasks of one step only.  ``tidy`` is for large shuffles that follow each
    other: the files of one are gone when the next begins.
    """
    spark = df.sparkSession
    path, before = run_dir(spark, job), spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true" if tidy else before)
    try:
        # The setting holds for tables that are derived from now on.
        df.select("*").write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
