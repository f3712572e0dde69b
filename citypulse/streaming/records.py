"""Streams of extracted event records.

``start_dedup`` keeps the preferred row of every event id in Spark's state
store: a streaming ``groupBy(id).agg(min(preference))`` in update mode.
Each micro-batch emits the ids whose state changed, with their best row
over everything read so far; those rows replace the ids' rows in a
versioned table, so late or reordered rows never lose out.

Report streams that publish after every batch live in
``citypulse.streaming.incremental``: they fold only the changed rows into a
small keyed state instead of re-aggregating the table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.functions.dates import day_start, listing_day, microseconds_between
from citypulse.operators import records as rec
from citypulse.sources.versions import append_rows, read_rows, replace_rows, version_paths, write_version


def preferred_state(record_stream: DataFrame) -> DataFrame:
    """Streaming preferred row per id (update mode emits the changed ids)."""
    typed = rec.typed_records(record_stream)
    best = typed.groupBy("id").agg(F.min(rec.preference_key()).alias("best"))
    return best.select("id", *[F.col(f"best.{c}").alias(c) for c in rec.ACTIVITY_COLUMNS[1:]])


def read_changes(spark: SparkSession, changes_root: str) -> DataFrame | None:
    """All committed change sets of a stream (one version per micro-batch)."""
    paths = version_paths(spark, changes_root).values()
    return spark.read.parquet(*paths) if paths else None


def table_as_of(spark: SparkSession, table_root: str, before: int | None = None) -> DataFrame | None:
    """The preferred row of every id in the table, optionally as before some batch."""
    rows = read_rows(spark, table_root, before)
    return None if rows is None else rec.dedup_activities(rows.select(*rec.ACTIVITY_COLUMNS))


def read_dedup(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The deduplicated table as of the last committed batch."""
    return table_as_of(spark, table_root)


def fold_changes(previous: DataFrame | None, changed: DataFrame) -> DataFrame:
    """Replace the rows of changed ids (null id included) by their new preferred rows."""
    changed = changed.select(*rec.ACTIVITY_COLUMNS)
    if previous is None:
        return changed
    ids = changed.select(F.col("id").alias("_changed_id"))
    kept = previous.join(ids, on=previous["id"].eqNullSafe(ids["_changed_id"]), how="left_anti")
    return kept.select(*rec.ACTIVITY_COLUMNS).unionByName(changed)


def _start(state: DataFrame, handler, checkpoint: str, trigger: dict):
    return (
        state.writeStream.outputMode("update")
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def start_dedup(record_stream: DataFrame, table_root: str, checkpoint: str,
                trigger: dict | None = None, on_table=None, compact_every: int = 10):
    """Maintain the deduplicated event table from a record stream.

    The state store emits, per micro-batch, the ids whose preferred row may
    have changed, already holding their best row over everything read so
    far.  A batch appends those rows as a change set (cost: the changed ids
    only); every ``compact_every``-th batch then folds all written rows into a
    new snapshot.  Readers combine the latest snapshot with the change
    sets after it, and ``on_table(spark, table, batch_id)`` receives that
    combination after each batch.  A replayed batch rewrites its own version.
    """
    def handle(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        append_rows(changed.select(*rec.ACTIVITY_COLUMNS), table_root, batch_id)
        if batch_id % compact_every == 0:
            replace_rows(table_as_of(spark, table_root, before=batch_id + 1), table_root, batch_id)
        if on_table is not None:
            on_table(spark, table_as_of(spark, table_root, before=batch_id + 1), batch_id)

    return _start(preferred_state(record_stream), handle, checkpoint, trigger or {"availableNow": True})


def timely_sightings(record_stream: DataFrame, max_late_hours: int = 168) -> DataFrame:
    """Listing day, type and id of the rows written at most ``max_late_hours`` after their listing day began.

    The rule depends on the row alone, never on which rows came before it.
    """
    dated = record_stream.withColumn("listing_day", listing_day(F.col("source")))
    late = microseconds_between(F.col("written_at"), day_start(F.col("listing_day")))
    return dated.where(late <= max_late_hours * 3_600_000_000).select("listing_day", "type", "id")


def start_daily_sightings(record_stream: DataFrame, changes_root: str, checkpoint: str,
                          trigger: dict | None = None, max_late_hours: int = 168):
    """Append every batch's own counts; the stream keeps no state that could expire."""
    def handle(rows: DataFrame, batch_id: int) -> None:
        write_version(rows.groupBy("listing_day", "type", "id").agg(F.count(F.lit(1)).alias("sightings")), changes_root, batch_id)

    return _start(timely_sightings(record_stream, max_late_hours), handle, checkpoint,
                  trigger or {"availableNow": True})


def read_daily_sightings(spark: SparkSession, changes_root: str) -> DataFrame | None:
    """Sightings and distinct events per (listing day, type) over all batches."""
    changes = read_changes(spark, changes_root)
    if changes is None:
        return None
    per_key = changes.groupBy("listing_day", "type", "id").agg(F.sum("sightings").alias("sightings"))
    return per_key.groupBy("listing_day", "type").agg(
        F.sum("sightings").cast("bigint").alias("sightings"),
        F.countDistinct("id").alias("events"),
    )
