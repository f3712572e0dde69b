"""Approximate statistics against exact answers; repost groups against union-find."""

import math

import duckdb
from pyspark.sql import functions as F

from citypulse.operators import graph, records, sketches


def test_distinct_estimates_within_five_percent(spark, medium_dir):
    recs = spark.read.parquet(f"{medium_dir}/event_records.parquet")
    exact = {r.location: r.n for r in recs.groupBy("location").agg(F.countDistinct("id").alias("n")).collect()}
    for r in sketches.approx_distinct_events_by_district(recs).collect():
        assert abs(r.events_est - exact[r.location]) <= 0.05 * exact[r.location]


def test_quantiles_within_rank_error(spark, medium_dir):
    act = records.dedup_activities(records.typed_records(spark.read.parquet(f"{medium_dir}/event_records.parquet")))
    values = {}
    for r in act.where(F.col("people_join").isNotNull()).select("type", "people_join").collect():
        values.setdefault(r.type, []).append(r.people_join)
    for r in sketches.approx_attendance_quantiles(act).collect():
        v = sorted(values[r.type])
        assert r.n == len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            exact_rank = math.ceil(q * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            slack = max(0.01 * len(v), 0 if len(v) >= 100 else 0)
            assert any(abs(k - exact_rank) <= slack for k in ranks)


def test_heavy_hitters(spark, medium_dir):
    recs = spark.read.parquet(f"{medium_dir}/event_records.parquet")
    total = recs.count()
    exact = {r.id: r.n / total for r in recs.where("id is not null").groupBy("id").agg(F.count("*").alias("n")).collect()}
    got = {r.id: r.share_est for r in sketches.approx_heavy_hitter_events(recs).collect()}
    assert {i for i, s in exact.items() if s >= 0.01} <= set(got)
    assert all(exact[i] >= 0.005 and abs(s - exact[i]) <= 0.05 * exact[i] for i, s in got.items())


def test_repost_groups_match_union_find(spark, odd_dir):
    import html
    recs = spark.read.parquet(f"{odd_dir}/event_records.parquet")
    rows = duckdb.sql(f"SELECT id, title, startDate FROM '{odd_dir}/event_records.parquet' WHERE id IS NOT NULL").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    import re
    import datetime
    first_of_key = {}
    for i, title, start in rows:
        find(i)
        ok = start is not None and re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", start)
        if ok:
            try:
                datetime.datetime.strptime(start, "%Y-%m-%dT%H:%M:%S")
            except ValueError:
                ok = False
        if not ok or title is None:
            continue
        key = (html.unescape(title).strip("".join(chr(c) for c in range(0x21))), start)
        if key in first_of_key:
            a, b = find(i), find(first_of_key[key])
            parent[max(a, b)] = min(a, b)
        else:
            first_of_key[key] = i
    members = {}
    for i in parent:
        members.setdefault(find(i), []).append(i)
    want = {i: (min(m), len(m)) for m in members.values() for i in m}
    got = {r.id: (r.group_id, r.size) for r in graph.repost_groups(recs).collect()}
    assert got == want
