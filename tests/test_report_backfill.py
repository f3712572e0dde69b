"""Reports of past months against computing each month anew."""

from pyspark.sql import functions as F

from citypulse.operators import records, reports
from citypulse.plans import analysis


def test_each_month_equals_its_own_reports(spark, odd_dir):
    found = analysis.report_backfill(spark, odd_dir).cache()
    raw = analysis.load_records(spark, odd_dir).withColumn("month", F.date_format("written_at", "yyyy-MM"))
    months = sorted(r.month for r in raw.select("month").distinct().collect())
    assert sorted(r.month for r in found.select("month").distinct().collect()) == months
    for month in {months[0], months[len(months) // 2], months[-1]}:
        want = reports.all_reports(records.dedup_activities(records.typed_records(raw.where(F.col("month") <= month))))
        got = found.where(F.col("month") == month).drop("month")
        assert got.columns == want.columns and sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
