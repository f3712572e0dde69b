"""Incremental popularity reports over a record stream.

Publishing a report by re-aggregating the whole deduplicated table costs
the table's size on every micro-batch.  ``start_incremental`` costs what
the batch touches instead.  For each micro-batch of raw records:

1. the batch is reduced to one preferred row per id with the grouped
   ``min`` of ``operators.records.dedup_activities`` (partial aggregation,
   so a hot id is one row per map task);
2. the current rows of those ids are taken from the deduplicated table as
   of the previous batch (a semi-join whose id side is small enough for
   adaptive execution to broadcast, so the table is not shuffled), and the
   preferred row of each touched id is decided again;
3. ids whose preferred row changed are appended to the table as the
   batch's change set (every ``compact_every``-th batch also folds the
   table into a snapshot);
4. the changed ids' old rows (sign -1) and new rows (sign +1) are added to
   a small state per report key of all five reports (rows, counted rows,
   counts and sums of interest and attendance), and whole reports (or the
   whole cell store) are published as a new version.

Every write is keyed by the batch id and computed from earlier versions
only, so a replayed batch rewrites the same versions.  All work runs in
the JVM; nothing is evaluated per id in Python.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.operators import cells as cell_ops
from citypulse.operators import records as rec
from citypulse.operators.report_state import fold_state, reports_from_state
from citypulse.sources.versions import append_rows, read_latest, read_rows, replace_rows, version_paths, write_version
from citypulse.streaming.records import fold_changes, table_as_of

def level_by_type_from_state(state: DataFrame) -> DataFrame:
    """The per-type report from the keyed state."""
    return reports_from_state(state.where(F.col("report") == "group")).where(
        F.col("report") == "group").select("id", "type", "total", "pinum", "pjnum", "level")


def _null_safe_equal(left: DataFrame, right: DataFrame, columns) -> Column:
    cond = None
    for c in columns:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def current_rows(rows: DataFrame, touched: DataFrame) -> DataFrame:
    """The preferred row of each id of ``touched`` among the table's rows; other ids are left out before anything is grouped."""
    ids = touched.select(F.col("id").alias("_tid"))
    own = rows.select(*rec.ACTIVITY_COLUMNS).join(ids, on=rows["id"].eqNullSafe(ids["_tid"]), how="left_semi")
    return rec.dedup_activities(own)


def start_incremental(record_stream: DataFrame, table_root: str, state_root: str, publish,
                      checkpoint: str, trigger: dict | None = None, compact_every: int = 10):
    """Maintain the deduplicated table and the keyed report state; ``publish(spark, state, batch_id)``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        best_new = rec.dedup_activities(rec.typed_records(batch))
        rows = read_rows(spark, table_root, before=batch_id)
        changed = best_new
        if rows is not None:
            old = current_rows(rows, best_new)
            decided = rec.dedup_activities(old.unionByName(best_new))
            changed = decided.join(old, on=_null_safe_equal(decided, old, rec.ACTIVITY_COLUMNS),
                                   how="left_anti")
        append_rows(changed.select(*rec.ACTIVITY_COLUMNS), table_root, batch_id)
        changed = spark.read.parquet(version_paths(spark, f"{table_root}/changes")[batch_id])
        if batch_id % compact_every == 0:
            replace_rows(fold_changes(table_as_of(spark, table_root, before=batch_id), changed), table_root, batch_id)
        deltas = changed.withColumn("sign", F.lit(1))
        if rows is not None:
            deltas = deltas.unionByName(current_rows(rows, changed).withColumn("sign", F.lit(-1)))
        states = version_paths(spark, state_root)
        earlier = [path for number, path in states.items() if number < batch_id]
        prior_state = spark.read.parquet(earlier[-1]) if earlier else None
        state = write_version(fold_state(prior_state, deltas), state_root, batch_id)
        publish(spark, spark.read.parquet(state), batch_id)

    return (record_stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def publish_level_by_type(report_root: str):
    """Publisher writing the whole per-type report as a new version per batch."""
    def publish(spark: SparkSession, state: DataFrame, batch_id: int) -> None:
        write_version(level_by_type_from_state(state), report_root, batch_id)

    return publish


def publish_cells(store_root: str):
    """Publisher upserting the five reports' cells into version 0 of a store, as version ``batch + 1``.

    Cells of report rows that an earlier batch had but the current reports
    do not (ids shift as keys appear) are thereby retracted.
    """
    def publish(spark: SparkSession, state: DataFrame, batch_id: int) -> None:
        base = spark.read.parquet(version_paths(spark, store_root)[0])
        new_cells = cell_ops.report_cells(reports_from_state(state))
        write_version(cell_ops.report_upsert(base, new_cells), store_root, batch_id + 1)

    return publish


def read_report(spark: SparkSession, report_root: str) -> DataFrame | None:
    """The latest published report."""
    return read_latest(spark, report_root)
