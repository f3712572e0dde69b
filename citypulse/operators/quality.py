"""Checks on raw extracted records: validity, repeats, conflicts, lateness, history.

These read the record table as written (``startDate`` etc. as text), every
row counted, so that data problems are measured before deduplication hides
them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.functions.dates import hours_between, listing_day, strict_timestamp
from citypulse.vocab import DISTRICTS, TYPES, UNKNOWN_DISTRICT

RECORD_COLUMNS = (
    "id", "title", "location", "startDate", "endDate", "type",
    "peopleJoin", "peopleInterested", "source", "written_at",
)


def problem_flags(records: DataFrame) -> dict:
    """Boolean column per record problem, keyed by problem name."""
    start = strict_timestamp(F.col("startDate"))
    end = strict_timestamp(F.col("endDate"))
    location = F.col("location")
    return {
        "null_id": F.col("id").isNull(),
        "bad_start": start.isNull(),
        "bad_end": end.isNull(),
        "end_before_start": F.coalesce(end < start, F.lit(False)),
        "null_join": F.col("peopleJoin").isNull(),
        "null_interested": F.col("peopleInterested").isNull(),
        "negative_count": F.coalesce(F.col("peopleJoin") < 0, F.lit(False))
        | F.coalesce(F.col("peopleInterested") < 0, F.lit(False)),
        "unknown_type": ~F.coalesce(F.col("type").isin(list(TYPES)), F.lit(False)),
        "unknown_location": location.isNull() | (location == UNKNOWN_DISTRICT)
        | ~F.coalesce(location.isin(list(DISTRICTS)), F.lit(False)),
    }


def record_validation(records: DataFrame) -> DataFrame:
    """Rows per problem, one row for each of the nine problems (zeros included).

    One global partial aggregation computes all nine counts; ``stack`` turns
    the single result row into one row per problem.
    """
    flags = problem_flags(records)
    sums = records.agg(*[F.count(F.when(c, 1)).alias(n) for n, c in flags.items()])
    stack = ", ".join(f"'{n}', `{n}`" for n in flags)
    return sums.selectExpr(f"stack({len(flags)}, {stack}) AS (problem, rows)")


def quarantine(records: DataFrame) -> DataFrame:
    """Rows that cannot be keyed or dated (null id or bad start), with their problems."""
    flags = problem_flags(records)
    problems = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in flags.items()]))
    return records.where(flags["null_id"] | flags["bad_start"]).withColumn("problems", problems)


def exact_duplicate_records(records: DataFrame) -> DataFrame:
    """Sets of rows equal in all ten columns (null equals null), with their size."""
    return (
        records.groupBy(*RECORD_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def duplicate_conflicts(records: DataFrame) -> DataFrame:
    """Ids whose sightings disagree on title, district, start text or type."""
    per_id = records.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.countDistinct("title").alias("titles"),
        F.countDistinct("location").alias("locations"),
        F.countDistinct("startDate").alias("starts"),
        F.countDistinct("type").alias("types"),
    )
    return per_id.where(
        (F.col("titles") > 1) | (F.col("locations") > 1) | (F.col("starts") > 1) | (F.col("types") > 1)
    )


def with_listing_day(records: DataFrame) -> DataFrame:
    """Add ``listing_day``, the day encoded in the source file name (null if invalid)."""
    return records.withColumn("listing_day", listing_day(F.col("source")))


def late_records(records: DataFrame, min_hours: int = 72) -> DataFrame:
    """Rows written ``min_hours`` or more after the start of their listing day."""
    dated = with_listing_day(records).where(F.col("listing_day").isNotNull())
    hours = hours_between(F.col("written_at"), F.col("listing_day").cast("timestamp_ntz"))
    return (
        dated.withColumn("hours", hours)
        .where(F.col("hours") >= min_hours)
        .select("id", "source", "written_at", "listing_day",
                F.floor("hours").cast("bigint").alias("late_hours"))
    )


def multi_type_events(records: DataFrame) -> DataFrame:
    """Ids listed under two or more of the ten event types.

    The per-id set holds at most ten values, so collecting it is bounded.
    """
    known = F.when(F.col("type").isin(list(TYPES)), F.col("type"))
    per_id = records.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.array_sort(F.collect_set(known)).alias("types"),
        F.count(F.lit(1)).alias("sightings"),
    )
    return per_id.where(F.size("types") >= 2).select("id", "types", "sightings")


def sighting_history(records: DataFrame) -> DataFrame:
    """Per id: sightings, distinct listing days, first/last day, peak counts, write span."""
    return with_listing_day(records).where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.countDistinct("listing_day").alias("days"),
        F.min("listing_day").alias("first_day"),
        F.max("listing_day").alias("last_day"),
        F.max("peopleJoin").alias("max_join"),
        F.max("peopleInterested").alias("max_interested"),
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"),
    )


def attendance_growth(records: DataFrame) -> DataFrame:
    """Per id: people joined on its first and last listing day, and the change.

    ``min(struct(day, -join))`` finds the first day together with that day's
    highest count, ``max(struct(day, join))`` the last; one partial
    aggregation, no window.
    """
    usable = with_listing_day(records).where(
        F.col("id").isNotNull() & F.col("listing_day").isNotNull() & F.col("peopleJoin").isNotNull()
    )
    per_id = usable.groupBy("id").agg(
        F.min(F.struct(F.col("listing_day").alias("day"), (-F.col("peopleJoin").cast("bigint")).alias("neg"))).alias("first"),
        F.max(F.struct(F.col("listing_day").alias("day"), F.col("peopleJoin").alias("join"))).alias("last"),
    )
    return per_id.select(
        "id",
        F.col("first.day").alias("first_day"),
        F.col("last.day").alias("last_day"),
        (-F.col("first.neg")).cast("int").alias("first_join"),
        F.col("last.join").alias("last_join"),
        (F.col("last.join").cast("bigint") + F.col("first.neg")).alias("growth"),
    )
