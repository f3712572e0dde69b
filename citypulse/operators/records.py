"""Typed event records and their deduplication.

An event is listed on many days and pages, so the extracted records hold
many sightings of one event id.  ``dedup_activities`` keeps one whole row per
id, chosen by a fixed preference order.  It is written as one grouped
``min`` over a struct whose field order is the preference order, so Spark
runs it as a partial (map-side) aggregation: a hot id that holds a large
share of all rows is reduced inside each map task before anything is
shuffled, unlike a window partitioned by id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.functions.dates import strict_timestamp

ACTIVITY_COLUMNS = (
    "id", "title", "location", "start_date", "end_date", "type", "people_join", "people_interested",
)

ACTIVITY_SCHEMA = (
    "id bigint, title string, location string, start_date timestamp_ntz, "
    "end_date timestamp_ntz, type string, people_join int, people_interested int"
)


def typed_records(records: DataFrame, *more: str) -> DataFrame:
    """Event records in the activity layout, dates parsed strictly; ``more`` names further columns to keep.

    ``startDate``/``endDate`` become zone-less timestamps when written exactly
    as yyyy-MM-ddTHH:mm:ss, else null; the count columns are renamed.
    """
    return records.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("title"),
        F.col("location"),
        strict_timestamp(F.col("startDate")).alias("start_date"),
        strict_timestamp(F.col("endDate")).alias("end_date"),
        F.col("type"),
        F.col("peopleJoin").cast("int").alias("people_join"),
        F.col("peopleInterested").cast("int").alias("people_interested"),
        *more,
    )


def preference_key() -> Column:
    """Struct whose ascending order is the preference order of sightings.

    Highest people_join, then highest people_interested, then lowest title,
    location, start_date, end_date and type; nulls rank last everywhere.
    Strings compare by code point.  The struct carries every activity column,
    so the minimum is one whole input row.
    """
    def desc_nulls_last(name: str) -> list[Column]:
        c = F.col(name)
        return [c.isNull().alias(f"{name}_missing"), (-c.cast("bigint")).alias(f"{name}_neg")]

    def asc_nulls_last(name: str) -> list[Column]:
        c = F.col(name)
        return [c.isNull().alias(f"{name}_missing"), c.alias(name)]

    fields = desc_nulls_last("people_join") + desc_nulls_last("people_interested")
    for name in ("title", "location", "start_date", "end_date", "type"):
        fields += asc_nulls_last(name)
    fields += [F.col("people_join").alias("people_join"), F.col("people_interested").alias("people_interested")]
    return F.struct(*fields)


def dedup_activities(activities: DataFrame) -> DataFrame:
    """One preferred whole row per id (all null ids form one group)."""
    best = activities.groupBy("id").agg(F.min(preference_key()).alias("best"))
    return best.select("id", *[F.col(f"best.{c}").alias(c) for c in ACTIVITY_COLUMNS[1:]])


def event_upsert(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge typed sightings into a deduplicated table, keeping the preferred row per id.

    Only the ids present in the batch are decided again: their existing row
    and the batch's best rows go through the preference aggregation, and all
    other existing rows pass through an anti-join untouched.  The batch's id
    set is small next to the table, so adaptive execution can broadcast it
    and the table is not shuffled.  Merging a batch twice changes nothing,
    and merging in pieces equals deduplicating everything at once.
    """
    existing = existing.select(*ACTIVITY_COLUMNS)
    best_new = dedup_activities(batch.select(*ACTIVITY_COLUMNS))
    touched = best_new.select(F.col("id").alias("_touched"))
    key = existing["id"].eqNullSafe(touched["_touched"])
    untouched = existing.join(touched, on=key, how="left_anti")
    contested = existing.join(touched, on=key, how="left_semi")
    decided = dedup_activities(contested.unionByName(best_new))
    return untouched.unionByName(decided)


def season_of(ts: Column, rule: str = "quarter") -> Column:
    """Season number of a timestamp.

    ``quarter``: calendar quarter (January-March 1 ... October-December 4).
    ``meteorological``: March-May 1, June-August 2, September-November 3,
    December-February 4 (the year stays the calendar year).
    """
    if rule == "quarter":
        return F.quarter(ts)
    if rule == "meteorological":
        return (F.floor(((F.month(ts) + 9) % 12) / 3) + 1).cast("int")
    raise ValueError(f"unknown season rule: {rule}")


def calendar_projection(activities: DataFrame, season_rule: str = "quarter") -> DataFrame:
    """Add calendar ``year`` and ``season`` of the start date (null when it is null)."""
    return activities.withColumns(
        {
            "year": F.year("start_date"),
            "season": season_of(F.col("start_date"), season_rule),
        }
    )
