"""One log of failed fetches that outlives single crawl runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.operators.crawl import fetch_errors

LOG_SCHEMA = "fetch_id bigint, run_id bigint, url string, status int, fetched_at timestamp_ntz"


def log_failures(responses: DataFrame, log_dir: str) -> DataFrame:
    """Append the failed fetches that the log does not hold yet; return the whole log.

    Earlier lines stay as they are, and logging a run again adds nothing.
    """
    spark = responses.sparkSession
    spark.createDataFrame([], LOG_SCHEMA).write.mode("append").parquet(log_dir)
    logged = spark.read.schema(LOG_SCHEMA).parquet(log_dir).select("fetch_id")
    fresh = fetch_errors(responses).select("fetch_id", "run_id", "url", "status", "fetched_at")
    fresh.join(logged, "fetch_id", "left_anti").write.mode("append").parquet(log_dir)
    return spark.read.schema(LOG_SCHEMA).parquet(log_dir)


def error_log_status(log: DataFrame, responses: DataFrame) -> DataFrame:
    """Per logged url: its failures, and whether it has been fetched since the last one."""
    fetches = log.withColumn("failed", F.lit(True)).unionByName(
        responses.where(F.col("status") == 200).select(*log.columns).withColumn("failed", F.lit(False)))
    moment = F.struct("fetched_at", "fetch_id", "status")
    per_url = fetches.groupBy("url").agg(
        F.count(F.when(F.col("failed"), 1)).alias("failures"),
        F.countDistinct(F.when(F.col("failed"), F.col("run_id"))).alias("runs"),
        F.min(F.when(F.col("failed"), F.col("fetched_at"))).alias("first_failed_at"),
        F.max(F.when(F.col("failed"), moment)).alias("last_failure"),
        F.max(F.when(~F.col("failed"), moment)).alias("last_success"),
    )
    return per_url.where(F.col("failures") > 0).select(
        "url", "failures", "runs", "first_failed_at",
        F.col("last_failure.fetched_at").alias("last_failed_at"), F.col("last_failure.status").alias("last_status"),
        F.coalesce(F.col("last_success") > F.col("last_failure"), F.lit(False)).alias("recovered"))
