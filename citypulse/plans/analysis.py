"""Analysis-stage jobs over the extracted event records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.operators import graph, insights, learn, quality, records, report_state, reports, sketches, weekly
from citypulse.sources.tables import read_table, run_dir, shared_dir


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw record table, fields bound by name."""
    return read_table(spark, data_dir, "event_records")


def load_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, not yet deduplicated activity rows."""
    return records.typed_records(load_records(spark, data_dir))


def deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """One preferred activity row per event id."""
    return records.dedup_activities(load_activities(spark, data_dir))


def dedup_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicated(spark, data_dir)


def calendar_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.calendar_projection(deduplicated(spark, data_dir)).select(
        "id", "start_date", "year", "season"
    )


def level_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.level_by_type(deduplicated(spark, data_dir))


def level_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.level_by_location(deduplicated(spark, data_dir))


def level_by_location_type(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """Capped district-by-type report; the capped rows are printed."""
    result = reports.level_by_location_type(deduplicated(spark, data_dir))
    if show:
        reports.dump(result.orderBy("id"), 200)
    return result


def level_by_type_year_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.level_by_type_year_season(deduplicated(spark, data_dir))


def level_by_location_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.level_by_location_season(deduplicated(spark, data_dir))


def report_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = deduplicated(spark, data_dir).select("location", "type").distinct()
    return reports.report_row_ids(pairs, ["location", "type"])


def report_limit(spark: SparkSession, data_dir: str, n: int | None = 50, show: bool = True) -> DataFrame:
    """First ``n`` rows of the type/year/season report, printed untruncated."""
    report = reports.level_by_type_year_season(deduplicated(spark, data_dir))
    kept = reports.report_limit(report, n).select("id", "type", "year", "season", "level")
    if show:
        reports.dump(kept.orderBy("id"), n if n is not None else 1 << 30)
    return kept


def all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.all_reports(deduplicated(spark, data_dir))


def top_events_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.top_events_by_type(deduplicated(spark, data_dir))


def top_districts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.top_districts_by_type(deduplicated(spark, data_dir))


def season_share_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.season_share_by_type(deduplicated(spark, data_dir))


def event_duration_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.event_duration_by_type(deduplicated(spark, data_dir))


def active_events_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.active_events_by_day(deduplicated(spark, data_dir))


def level_trend_by_type_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.level_trend_by_type_year(deduplicated(spark, data_dir))


def location_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.location_type_pivot(deduplicated(spark, data_dir))


def monthly_event_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.monthly_event_starts(deduplicated(spark, data_dir))


def unresolved_share_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.unresolved_share_by_type(deduplicated(spark, data_dir))


def record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per problem; rows with a null id or a bad start go to a quarantine table."""
    raw = load_records(spark, data_dir)
    quality.quarantine(raw).write.parquet(run_dir(spark, "record_validation") + "/quarantine")
    return quality.record_validation(raw)


def exact_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.exact_duplicate_records(load_records(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_conflicts(load_records(spark, data_dir))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_records(load_records(spark, data_dir))


def multi_type_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.multi_type_events(load_records(spark, data_dir))


def sighting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.sighting_history(load_records(spark, data_dir))


def attendance_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.attendance_growth(load_records(spark, data_dir))


def trending_events_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly.trending_events_by_week(load_records(spark, data_dir), deduplicated(spark, data_dir))


def join_curve_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly.join_curve_by_type(load_records(spark, data_dir), deduplicated(spark, data_dir))


def approx_distinct_events_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_events_by_district(load_records(spark, data_dir))


def approx_attendance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_attendance_quantiles(deduplicated(spark, data_dir))


def approx_heavy_hitter_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_heavy_hitter_events(load_records(spark, data_dir))


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    return graph.repost_groups(load_records(spark, data_dir))


def type_from_title_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    return learn.type_from_title_learned(deduplicated(spark, data_dir))


def attendance_forecast_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    return learn.attendance_forecast_learned(deduplicated(spark, data_dir), load_records(spark, data_dir))


def report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five reports as they stood at the end of each past month."""
    written = load_records(spark, data_dir).withColumn("month", F.date_format("written_at", "yyyy-MM"))
    return report_state.report_backfill(records.typed_records(written, "month"))
