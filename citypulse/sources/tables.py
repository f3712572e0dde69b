"""Parquet tables of a data directory, and run folders for job outputs."""

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """``df`` over all cores, for costly work on each row.

    Only a table that is read by fewer tasks than there are cores is dealt
    out anew; larger ones stay where they are read.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder: the session's checkpoint directory.

    Jobs write their outputs and lineage cuts below it, so that every
    executor sees them.  It is read from the session (``spark.checkpoint.dir``
    or the context's checkpoint directory).  Only when Spark runs on one
    machine (a ``local`` master) and none is set, a fresh temporary folder
    is used; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError("no shared folder: set spark.checkpoint.dir to a folder all executors can reach")
        import tempfile

        found = tempfile.mkdtemp(prefix="citypulse-") + "/checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return found.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/citypulse/{job}-{uuid.uuid4().hex[:12]}"
