"""Popularity reports on the 16 sample records and on hand-built edge cases."""

import pytest
from pyspark.sql import functions as F

from citypulse.operators import records, reports
from tests.rows import record, records_df

# (id, type, location, start, join, interest) of 16 sample records.
SAMPLES = [
    (11387122, "drama", "徐汇区", "2009-12-23T16:00:00", 1, 2),
    (11391257, "drama", "黄浦区", "2009-12-24T18:00:00", 2, 0),
    (11249859, "drama", "徐汇区", "2010-01-01T19:30:00", 1, 1),
    (11295092, "drama", "黄浦区", "2009-12-17T19:00:00", 2, 0),
    (11310872, "drama", "黄浦区", "2010-01-01T19:30:00", 2, 0),
    (11403934, "drama", "黄浦区", "2009-12-29T15:00:00", 1, 1),
    (11387023, "drama", "静安区", "2009-12-23T16:00:00", 1, 1),
    (11389922, "drama", "黄浦区", "2010-01-01T19:30:00", 2, 0),
    (11392576, "drama", "长宁区", "2010-01-01T19:30:00", 1, 1),
    (11243046, "drama", "浦东新区", "2009-12-24T19:00:00", 1, 0),
    (10001542, "exhibition", "黄浦区", "2007-11-13T09:00:00", 460, 267),
    (10000913, "exhibition", "黄浦区", "2007-12-16T09:00:00", 294, 224),
    (10000612, "exhibition", "黄浦区", "2007-12-29T09:00:00", 89, 57),
    (10000872, "exhibition", "普陀区", "2007-12-28T01:00:00", 51, 76),
    (10000906, "exhibition", "徐汇区", "2007-12-07T01:00:00", 10, 22),
    (10002390, "exhibition", "未知", "2007-12-13T00:00:00", 1, 0),
]


@pytest.fixture(scope="module")
def samples(spark):
    rows = [record(i, type_=t, location=loc, start=s, join=j, interest=n) for i, t, loc, s, j, n in SAMPLES]
    return records.dedup_activities(records.typed_records(records_df(spark, rows)))


def test_level_by_type_on_samples(samples):
    got = {r.type: (r.id, r.total, r.pinum, r.pjnum, r.level) for r in reports.level_by_type(samples).collect()}
    assert got == {"drama": (1, 10, 6, 14, 2.0), "exhibition": (2, 6, 646, 905, 258.5)}


def test_level_by_location_on_samples(samples):
    got = {r.location: (r.total, r.pinum, r.pjnum, round(r.level, 4))
           for r in reports.level_by_location(samples).collect()}
    assert got == {
        "徐汇区": (3, 25, 12, 12.3333), "普陀区": (1, 76, 51, 127.0), "未知": (1, 0, 1, 1.0),
        "浦东新区": (1, 0, 1, 1.0), "长宁区": (1, 1, 1, 2.0), "静安区": (1, 1, 1, 2.0),
        "黄浦区": (8, 549, 852, 175.125),
    }


def test_report_sizes_on_samples(samples):
    assert reports.level_by_location_type(samples).count() == 9
    assert reports.level_by_type_year_season(samples).count() == 3
    assert reports.level_by_location_season(samples).count() == 9


def test_null_interest_and_null_start(spark):
    rows = [record(1, interest=None, join=4), record(2, start=None, join=1, interest=2)]
    act = records.dedup_activities(records.typed_records(records_df(spark, rows)))
    by_type = reports.level_by_type(act).collect()[0]
    assert (by_type.total, by_type.pinum, by_type.pjnum) == (1, 2, 5)
    ys = {(r.year, r.season): (r.total, r.level) for r in reports.level_by_type_year_season(act).collect()}
    assert ys[(None, None)] == (0, None)


def test_cap_keeps_first_ids_in_key_order(spark):
    rows = [record(i, location=f"L{i // 11:02d}", type_=f"T{i % 11:02d}") for i in range(209)]
    act = records.dedup_activities(records.typed_records(records_df(spark, rows)))
    capped = reports.level_by_location_type(act)
    ids = sorted(r.id for r in capped.collect())
    assert ids == list(range(1, 201))
    last = capped.where(F.col("id") == 200).collect()[0]
    assert (last.location, last.type) == ("L18", "T01")


def test_all_reports_parts_equal_each_report(spark, small_dir):
    act = records.dedup_activities(records.typed_records(spark.read.parquet(f"{small_dir}/event_records.parquet")))
    tagged = reports.all_reports(act)
    for table, build, cap in reports.REPORTS:
        part = tagged.where(F.col("report") == table)
        rep = build(act, cap)
        assert part.count() == rep.count()
        assert part.select(rep.columns).exceptAll(rep).count() == 0
    sums = {t: tagged.where(F.col("report") == t).agg(F.sum("pinum"), F.sum("pjnum")).collect()[0]
            for t in ("y_s_group", "s_group")}
    assert tuple(sums["y_s_group"]) == tuple(sums["s_group"])


def test_level_weights(samples):
    from citypulse.operators.reports import popularity

    rows = {r.type: r.level for r in popularity(samples, ["type"], "people_interested", 200, 2.0, 0.5).collect()}
    assert rows == {"drama": (2 * 6 + 0.5 * 14) / 10, "exhibition": (2 * 646 + 0.5 * 905) / 6}
