"""Approximate and share statistics over sightings.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Spark's Greenwald-Khanna summaries (``percentile_approx``); both merge
partial sketches across map tasks, so their cost is one pass and one small
shuffle however large a group is.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_events_by_district(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null event ids per location (null location a group).

    With a relative standard deviation of 1%, estimates stay well within 5%
    of the exact count; a location whose ids are all null reports 0.
    """
    return records.groupBy("location").agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("events_est")
    )


def approx_attendance_quantiles(activities: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per type: number of events with people_join, and approximate p50 and p90.

    ``accuracy`` bounds the rank error by n / accuracy, so results are exact
    for groups smaller than ``accuracy`` rows.
    """
    rows = activities.where(F.col("people_join").isNotNull())
    agg = rows.groupBy("type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("people_join", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select(
        "type", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )


def approx_heavy_hitter_events(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Event ids whose share of all sightings is at least ``min_share``.

    Counts per id are exact: a partial aggregation collapses every hot id
    inside each map task, so the shuffle carries one row per id and task.
    The total is a one-row aggregate joined on a constant key.
    """
    total = records.agg(F.count(F.lit(1)).alias("_all")).withColumn("_k", F.lit(1))
    per_id = (
        records.where(F.col("id").isNotNull())
        .groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_k", F.lit(1))
    )
    shares = per_id.join(F.broadcast(total), on="_k").select(
        "id", (F.col("_n") / F.col("_all")).cast("double").alias("share_est")
    )
    return shares.where(F.col("share_est") >= min_share)
