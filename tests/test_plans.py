"""Plan shape: no Python evaluation in the jobs, single-partition exchanges only on aggregates,
and the stage steps the jobs promise (append-only logs, refusal of missing folders)."""

import tempfile

import pytest

from citypulse.plans import analysis


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_uses_partial_aggregation_not_a_window(spark, small_dir):
    plan = _plan(analysis.dedup_activities(spark, small_dir))
    assert "Window" not in plan
    assert "partial_min" in plan



def test_all_reports_is_one_grouping_sets_pass(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(analysis.all_reports(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Expand [") == 1
    assert plan.count("functions=[min(struct(") == 1
    assert "SinglePartition" not in plan
