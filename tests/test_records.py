"""Typing and deduplication of sightings, on rows built here (odd ones included)."""

import datetime

from pyspark.sql import functions as F

from citypulse.operators import records
from tests.rows import record, records_df


def _dedup(spark, rows):
    return records.dedup_activities(records.typed_records(records_df(spark, rows)))


def test_strict_dates(spark):
    rows = [
        record(1, start="2009-12-23T16:00:00"),
        record(2, start="2009/12/23 16:00:00"),
        record(3, start=""),
        record(4, start=None),
        record(5, start="2009-02-30T10:00:00"),
        record(6, end="0000-00-00T00:00:00"),
        record(7, start="2009-12-23T16:00:00.5"),
    ]
    got = {r.id: (r.start_date, r.end_date) for r in records.typed_records(records_df(spark, rows)).collect()}
    assert got[1][0] == datetime.datetime(2009, 12, 23, 16, 0)
    assert got[2][0] is None and got[3][0] is None and got[4][0] is None and got[5][0] is None
    assert got[6][1] is None and got[7][0] is None


def test_preference_order(spark):
    rows = [
        record(1, join=5, interest=1, title="b"),
        record(1, join=7, interest=0, title="z"),
        record(1, join=None, interest=99, title="a"),
        record(2, join=3, interest=None, title="a"),
        record(2, join=3, interest=2, title="b"),
        record(3, join=3, interest=2, title="b", location=None),
        record(3, join=3, interest=2, title="b", location="徐汇区"),
        record(4, join=1, interest=1, title=None),
        record(4, join=1, interest=1, title="&amp;x"),
        record(None, join=1, title="n1"),
        record(None, join=2, title="n2"),
    ]
    got = {r.id: r for r in _dedup(spark, rows).collect()}
    assert got[1].people_join == 7 and got[1].title == "z"
    assert got[2].people_interested == 2
    assert got[3].location == "徐汇区"
    assert got[4].title == "&amp;x"
    assert got[None].title == "n2"
    assert len(got) == 5


def test_dedup_is_idempotent_and_partition_independent(spark, odd_dir):
    typed = records.typed_records(spark.read.parquet(f"{odd_dir}/event_records.parquet"))
    once = records.dedup_activities(typed)
    twice = records.dedup_activities(once)
    shuffled = records.dedup_activities(typed.repartition(7, F.rand(3)).orderBy(F.rand(5)))
    a, b, c = (sorted(map(tuple, df.collect()), key=repr) for df in (once, twice, shuffled))
    assert a == b == c


def test_every_output_row_is_an_input_row(spark, odd_dir):
    typed = records.typed_records(spark.read.parquet(f"{odd_dir}/event_records.parquet"))
    out = records.dedup_activities(typed)
    assert out.exceptAll(typed.distinct()).count() == 0


def test_event_upsert_equals_full_dedup_and_is_idempotent(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/event_records.parquet")
    early = F.col("written_at") < F.lit("2010-01-01T00:00:00").cast("timestamp_ntz")
    existing = records.dedup_activities(records.typed_records(raw.where(early)))
    batch = records.typed_records(raw.where(~early))
    merged = records.event_upsert(existing, batch)
    again = records.event_upsert(merged, batch)
    full = records.dedup_activities(records.typed_records(raw))
    a, b, c = (sorted(map(tuple, df.collect()), key=repr) for df in (merged, again, full))
    assert a == c and b == c


def test_calendar_seasons(spark):
    rows = [record(1, start="2009-03-31T23:59:59"), record(2, start="2009-04-01T00:00:00"),
            record(3, start="2009-12-31T10:00:00"), record(4, start=None)]
    proj = records.calendar_projection(_dedup(spark, rows))
    got = {r.id: (r.year, r.season) for r in proj.collect()}
    assert got == {1: (2009, 1), 2: (2009, 2), 3: (2009, 4), 4: (None, None)}


def test_meteorological_seasons(spark):
    rows = [record(i, start=f"2009-{m:02d}-15T10:00:00") for i, m in enumerate(range(1, 13), start=1)]
    proj = records.calendar_projection(_dedup(spark, rows), season_rule="meteorological")
    got = {r.id: r.season for r in proj.collect()}
    assert [got[i] for i in range(1, 13)] == [4, 4, 1, 1, 1, 2, 2, 2, 3, 3, 3, 4]
