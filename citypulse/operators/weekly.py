"""How attendance of events moves from week to week.

Both views first reduce the sightings to one row per event and day or week,
so an event that is listed very often weighs no more than its number of days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypulse.operators.quality import with_listing_day


def _counted_sightings(records: DataFrame) -> DataFrame:
    """Sightings with an id, a valid listing day and a number of people joined."""
    return with_listing_day(records.select("id", "source", "peopleJoin")).where(
        F.col("id").isNotNull() & F.col("listing_day").isNotNull() & F.col("peopleJoin").isNotNull())


def trending_events_by_week(records: DataFrame, activities: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` events of each listing week that gained most people since the week before.

    Weeks begin on Monday.  Events not seen in the week before, or without a
    gain, are not ranked; ties go to the lower id.
    """
    weekly = _counted_sightings(records).groupBy(
        "id", F.date_trunc("week", "listing_day").cast("date").alias("week_start")
    ).agg(F.max("peopleJoin").alias("people_join"))
    by_event = Window.partitionBy("id").orderBy("week_start")
    last_week = F.lag("week_start").over(by_event) == F.date_sub("week_start", 7)
    gained = weekly.withColumn(
        "gain", F.when(last_week, F.col("people_join").cast("bigint") - F.lag("people_join").over(by_event)))
    in_week = Window.partitionBy("week_start").orderBy(F.col("gain").desc(), "id")
    ranked = gained.where(F.col("gain") > 0).withColumn("rank", F.row_number().over(in_week)).where(F.col("rank") <= k)
    return ranked.join(activities.select("id", "title"), "id").select(
        "week_start", "rank", "id", "title", "people_join", "gain")


def join_curve_by_type(records: DataFrame, activities: DataFrame) -> DataFrame:
    """Per event type and week around the start: the mean share of final attendance reached by then.

    Week -1 holds the seven days before the start date.  Each event adds the
    growth of its share to the weeks in which it grew; running sums over the
    weeks of a type then give the curve.
    """
    daily = _counted_sightings(records).groupBy("id", "listing_day").agg(F.max("peopleJoin").alias("joined"))
    events = activities.where("id IS NOT NULL AND start_date IS NOT NULL").select(
        "id", "type", F.to_date("start_date").alias("start_day"))
    weekly = daily.join(events, "id").groupBy(
        "id", "type", F.floor(F.datediff("listing_day", "start_day") / 7).cast("int").alias("week")
    ).agg(F.max("joined").alias("joined"))
    event = Window.partitionBy("id")
    by_then = F.max("joined").over(event.orderBy("week").rowsBetween(Window.unboundedPreceding, 0))
    shares = (
        weekly.withColumn("final", F.max("joined").over(event)).where(F.col("final") > 0)
        .withColumn("share", by_then / F.col("final"))
        .withColumn("before", F.lag("share").over(event.orderBy("week")))
    )
    growth = shares.groupBy("type", "week").agg(
        F.sum(F.col("share") - F.coalesce("before", F.lit(0.0))).alias("growth"),
        F.count(F.when(F.col("before").isNull(), 1)).alias("first_seen"))
    so_far = Window.partitionBy("type").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return growth.select(
        "type", "week", F.sum("first_seen").over(so_far).alias("seen"),
        (F.sum("growth").over(so_far) / F.sum("first_seen").over(Window.partitionBy("type"))).alias("mean_share"))
