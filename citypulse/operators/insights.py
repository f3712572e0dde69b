"""Further views of deduplicated events: rankings, shares, durations, calendars."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypulse.functions.dates import hours_between
from citypulse.operators.records import calendar_projection
from citypulse.operators.reports import level_by_location_type, mean_people
from citypulse.vocab import TYPES, UNKNOWN_DISTRICT, UNKNOWN_TYPE


def top_events_by_type(activities: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most joined events of each type (ties: lower id first).

    ``row_number() <= k`` over a type window lets Spark plan a partial
    group limit before the shuffle, so each map task ships at most k rows per
    type, however large one type is.
    """
    rows = activities.where(
        F.col("id").isNotNull() & F.col("type").isNotNull() & F.col("people_join").isNotNull()
    )
    w = Window.partitionBy("type").orderBy(F.col("people_join").desc(), F.col("id").asc())
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("type", F.col("rank").cast("int"), "id", "title", "people_join")
    )


def top_districts_by_type(activities: DataFrame, k: int = 3) -> DataFrame:
    """Per type, the ``k`` districts with the highest popularity level."""
    pairs = level_by_location_type(activities, cap=None).where(
        F.col("type").isNotNull() & F.col("location").isNotNull() & F.col("level").isNotNull()
    )
    w = Window.partitionBy("type").orderBy(F.col("level").desc(), F.col("location").asc())
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("type", F.col("rank").cast("int"), "location", "level", "total")
    )


def season_share_by_type(activities: DataFrame) -> DataFrame:
    """Per type, the share of its events starting in each season, years pooled."""
    counts = (
        calendar_projection(activities)
        .where(F.col("season").isNotNull())
        .groupBy("type", "season")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    per_type = Window.partitionBy("type")
    return counts.select(
        "type", "season", "events",
        (F.col("events") / F.sum("events").over(per_type)).cast("double").alias("share"),
    )


def event_duration_by_type(activities: DataFrame) -> DataFrame:
    """Per type: number of dated events, mean and longest duration in hours."""
    dated = activities.where(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
        & (F.col("end_date") >= F.col("start_date"))
    ).withColumn("hours", hours_between(F.col("end_date"), F.col("start_date")))
    return dated.groupBy("type").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("hours").alias("mean_hours"),
        F.max("hours").alias("max_hours"),
    )


def active_events_by_day(activities: DataFrame, first_day: str = "2007-01-01",
                         last_day: str = "2010-12-31") -> DataFrame:
    """Per day in [first_day, last_day] and district, the number of running events.

    Each event contributes +1 on its (clipped) first day and -1 on the day
    after its (clipped) last day; a running sum per district turns these
    deltas into daily counts.  Work is linear in the number of events, and
    the running sum runs on at most (days x districts) aggregated rows.
    """
    lo, hi = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    spans = activities.where(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
        & (F.col("end_date") >= F.col("start_date"))
    ).select(
        "location",
        F.greatest(F.to_date("start_date"), lo).alias("first"),
        F.least(F.to_date("end_date"), hi).alias("last"),
    ).where(F.col("first") <= F.col("last"))
    deltas = (
        spans.select("location", F.col("first").alias("day"), F.lit(1).alias("delta"))
        .unionByName(
            spans.where(F.col("last") < hi).select(
                "location", F.date_add("last", 1).alias("day"), F.lit(-1).alias("delta")
            )
        )
        .groupBy("location", "day")
        .agg(F.sum("delta").alias("delta"))
    )
    days = (
        deltas.groupBy("location").agg(F.min("day").alias("first"))
        .select("location", F.explode(F.sequence("first", hi)).alias("day"))
    )
    w = Window.partitionBy("location").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    grid = days.join(
        deltas.withColumnRenamed("location", "d_location").withColumnRenamed("day", "d_day"),
        on=days["location"].eqNullSafe(F.col("d_location")) & (days["day"] == F.col("d_day")),
        how="left",
    )
    active = grid.select(
        "day", "location",
        F.sum(F.coalesce("delta", F.lit(0))).over(w).cast("bigint").alias("active"),
    )
    return active.where(F.col("active") > 0)


def level_trend_by_type_year(activities: DataFrame) -> DataFrame:
    """Per type and start year: level and its change from the type's previous year."""
    yearly = (
        calendar_projection(activities)
        .where(F.col("year").isNotNull())
        .groupBy("type", "year")
        .agg(
            F.count("people_interested").alias("total"),
            F.sum("people_interested").alias("pinum"),
            F.sum("people_join").alias("pjnum"),
        )
    )
    scored = yearly.withColumn("level", mean_people(F.col("total"), F.col("pinum"), F.col("pjnum")))
    previous_year = Window.partitionBy("type").orderBy("year").rangeBetween(-1, -1)
    trend = scored.withColumn("prev_level", F.max("level").over(previous_year))
    return trend.select(
        "type", "year", "total", "level", "prev_level",
        (F.col("level") - F.col("prev_level")).alias("change"),
    )


def location_type_pivot(activities: DataFrame) -> DataFrame:
    """District-by-type matrix of levels: one row per district, one column per type."""
    values = list(TYPES) + [UNKNOWN_TYPE]
    pairs = level_by_location_type(activities, cap=None).where(F.col("type").isin(values))
    wide = pairs.groupBy("location").pivot("type", values).agg(F.max("level"))
    return wide.select(
        "location",
        *[F.col(f"`{v}`").cast("double").alias(v.replace(" ", "_")) for v in values],
    )


def monthly_event_starts(activities: DataFrame) -> DataFrame:
    """Events starting in each month (yyyy-MM) per type, with people joined."""
    return (
        activities.where(F.col("start_date").isNotNull())
        .withColumn("month", F.date_format("start_date", "yyyy-MM"))
        .groupBy("month", "type")
        .agg(F.count(F.lit(1)).alias("events"), F.sum("people_join").alias("joined"))
    )


def unresolved_share_by_type(activities: DataFrame) -> DataFrame:
    """Per type, the share of events whose district is unknown."""
    unresolved = F.col("location").isNull() | (F.col("location") == UNKNOWN_DISTRICT)
    return (
        activities.groupBy("type")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(unresolved, 1)).alias("unresolved"),
        )
        .withColumn("share", (F.col("unresolved") / F.col("events")).cast("double"))
    )
