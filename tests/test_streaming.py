"""Streams fed in waves with a restart in between end where the batch jobs end."""

import tempfile

from pyspark.sql import functions as F

from citypulse.operators import crawl, records, reports
from citypulse.streaming import crawl as crawl_streams
from citypulse.streaming import incremental
from citypulse.streaming import records as record_streams
from citypulse.streaming.records_sql import DAILY_SIGHTINGS_SQL


def _land(spark, table, order_col, landing, waves=4):
    """Write ``table`` into ``landing`` in ``waves`` slices of its time order; yield after each half."""
    t = F.unix_micros(F.col(order_col).cast("timestamp"))
    cuts = table.select(t.alias("t")).approxQuantile("t", [i / waves for i in range(1, waves)], 0.0)
    bounds = [None] + cuts + [None]
    parts = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond &= t > F.lit(lo)
        if hi is not None:
            cond &= t <= F.lit(hi)
        parts.append(table.where(cond))
    for half in (parts[: waves // 2], parts[waves // 2:]):
        for p in half:
            p.write.mode("append").parquet(landing)
        yield


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_dedup_stream_with_restart(spark, odd_dir):
    base = tempfile.mkdtemp(prefix="stream-dedup-")
    recs = spark.read.parquet(f"{odd_dir}/event_records.parquet")
    for _ in _land(spark, recs, "written_at", base + "/landing"):
        stream = spark.readStream.schema(recs.schema).option("maxFilesPerTrigger", 1).parquet(base + "/landing")
        record_streams.start_dedup(stream, base + "/table", base + "/ck").awaitTermination()
    final = record_streams.read_dedup(spark, base + "/table")
    assert _sorted(final) == _sorted(records.dedup_activities(records.typed_records(recs)))


def test_incremental_report_stream_with_restart(spark, odd_dir):
    base = tempfile.mkdtemp(prefix="stream-incremental-")
    recs = spark.read.parquet(f"{odd_dir}/event_records.parquet")
    for _ in _land(spark, recs, "written_at", base + "/landing"):
        stream = spark.readStream.schema(recs.schema).option("maxFilesPerTrigger", 1).parquet(base + "/landing")
        incremental.start_incremental(stream, base + "/table", base + "/state",
                                      incremental.publish_level_by_type(base + "/report"), base + "/ck",
                                      compact_every=3).awaitTermination()
    batch = records.dedup_activities(records.typed_records(recs))
    assert _sorted(incremental.read_report(spark, base + "/report")) == _sorted(reports.level_by_type(batch))
    assert _sorted(record_streams.read_dedup(spark, base + "/table")) == _sorted(batch)


def test_keyed_state_gives_all_five_reports(spark, odd_dir):
    batch = records.dedup_activities(records.typed_records(spark.read.parquet(f"{odd_dir}/event_records.parquet")))
    state = incremental.fold_state(None, batch.withColumn("sign", F.lit(1)))
    assert _sorted(incremental.reports_from_state(state)) == _sorted(reports.all_reports(batch))


def test_error_log_stream_with_restart(spark, odd_dir):
    base = tempfile.mkdtemp(prefix="stream-errors-")
    resp = spark.read.parquet(f"{odd_dir}/crawl_responses.parquet")
    for _ in _land(spark, resp, "fetched_at", base + "/landing"):
        stream = spark.readStream.schema(resp.schema).option("maxFilesPerTrigger", 1).parquet(base + "/landing")
        crawl_streams.start_fetch_error_log(stream, base + "/log", base + "/ck").awaitTermination()
    assert _sorted(spark.read.parquet(base + "/log")) == _sorted(crawl.fetch_errors(resp))


def test_daily_sightings_stream(spark, odd_dir):
    import duckdb

    base = tempfile.mkdtemp(prefix="stream-daily-")
    recs = spark.read.parquet(f"{odd_dir}/event_records.parquet")
    for _ in _land(spark, recs, "written_at", base + "/landing"):
        stream = spark.readStream.schema(recs.schema).option("maxFilesPerTrigger", 1).parquet(base + "/landing")
        record_streams.start_daily_sightings(stream, base + "/changes", base + "/ck").awaitTermination()
    got = {(r.listing_day, r.type): (r.sightings, r.events)
           for r in record_streams.read_daily_sightings(spark, base + "/changes").collect()}
    want_rows = duckdb.sql(DAILY_SIGHTINGS_SQL.replace("FROM event_records", f"FROM '{odd_dir}/event_records.parquet'")).fetchall()
    assert got == {(d, t): (s, e) for d, t, s, e in want_rows}


def test_daily_sightings_in_any_order(spark):
    """Batches made up for the test: a far-future day first, then older days in reverse."""
    from datetime import datetime

    base = tempfile.mkdtemp(prefix="stream-order-")
    schema = "id long, type string, source string, written_at timestamp_ntz"
    days = [(2099, 12, 31), (2009, 6, 2), (2009, 1, 5), (2009, 1, 5)]
    for n, day in enumerate(days):
        row = (n, "music", "run-1/{0}/{0}{1:02}{2:02}-music-10".format(*day), datetime(*day, 8))
        spark.createDataFrame([row], schema).write.mode("append").parquet(base + "/landing")
        stream = spark.readStream.schema(schema).parquet(base + "/landing")
        record_streams.start_daily_sightings(stream, base + "/changes", base + "/ck").awaitTermination()
    got = {str(r.listing_day): r.sightings for r in record_streams.read_daily_sightings(spark, base + "/changes").collect()}
    assert got == {"2099-12-31": 1, "2009-06-02": 1, "2009-01-05": 2}


def test_dedup_change_sets_and_compaction(spark, odd_dir):
    base = tempfile.mkdtemp(prefix="stream-compact-")
    recs = spark.read.parquet(f"{odd_dir}/event_records.parquet")
    for _ in _land(spark, recs, "written_at", base + "/landing", waves=6):
        stream = spark.readStream.schema(recs.schema).option("maxFilesPerTrigger", 1).parquet(base + "/landing")
        record_streams.start_dedup(stream, base + "/table", base + "/ck", compact_every=3).awaitTermination()
    batch = records.dedup_activities(records.typed_records(recs))
    assert _sorted(record_streams.read_dedup(spark, base + "/table")) == _sorted(batch)
