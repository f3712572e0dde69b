"""A hot key holding a third of all rows: results stay exact and the plan pre-aggregates.

The rows are generated here and made up for the test.
"""

from pyspark.sql import functions as F

from citypulse.operators import records, reports


def _skewed(spark, n=300_000):
    base = spark.range(n)
    return base.select(
        F.when(F.col("id") % 3 == 0, F.lit(42)).otherwise(F.col("id")).alias("id"),
        F.concat(F.lit("title "), (F.col("id") % 97).cast("string")).alias("title"),
        F.lit("黄浦区").alias("location"),
        F.lit("2009-12-23T16:00:00").alias("startDate"),
        F.lit("2010-01-22T07:00:00").alias("endDate"),
        F.when(F.col("id") % 2 == 0, F.lit("drama")).otherwise(F.lit("music")).alias("type"),
        (F.col("id") % 1000).cast("int").alias("peopleJoin"),
        (F.col("id") % 77).cast("int").alias("peopleInterested"),
    )


def test_hot_id_dedup_is_exact(spark):
    raw = _skewed(spark)
    typed = records.typed_records(raw)
    dedup = records.dedup_activities(typed)
    assert dedup.count() == typed.select("id").distinct().count()
    hot = dedup.where(F.col("id") == 42).collect()
    assert len(hot) == 1
    want = (typed.where(F.col("id") == 42)
            .orderBy(F.col("people_join").desc_nulls_last(), F.col("people_interested").desc_nulls_last(),
                     F.col("title").asc_nulls_last())
            .first())
    assert tuple(hot[0]) == tuple(want)
    plan = dedup._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_min") > plan.index("Exchange hashpartitioning(id")


def test_reports_under_skew_sum_every_event_once(spark):
    typed = records.typed_records(_skewed(spark))
    dedup = records.dedup_activities(typed)
    by_type = reports.level_by_type(dedup)
    assert by_type.agg(F.sum("total")).first()[0] == dedup.where("people_interested is not null").count()
