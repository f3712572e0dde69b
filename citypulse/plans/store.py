"""Jobs around the wide-column report store and the record tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.operators import cells, enrich, records, reports
from citypulse.plans import refresh
from citypulse.plans.analysis import deduplicated, load_activities, load_records
from citypulse.plans.stages import analysis_to_cells
from citypulse.sources.records_json import json_lines, records_to_json as write_json
from citypulse.sources.tables import read_table, run_dir
from citypulse.sources.versions import read_latest, replace_rows, write_version


def new_report_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.report_cells(reports.all_reports(deduplicated(spark, data_dir)))


def report_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_report_cells(spark, data_dir)


def report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new report cells into the store, written as a new version; old one stays."""
    root = run_dir(spark, "report_upsert")
    existing = read_table(spark, data_dir, "cell_store")
    write_version(existing, root, 0)
    merged = cells.report_upsert(read_latest(spark, root), new_report_cells(spark, data_dir))
    write_version(merged, root, 1)
    return read_latest(spark, root)


def report_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.report_diff(read_table(spark, data_dir, "cell_store"), new_report_cells(spark, data_dir))


def cells_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.cells_to_reports(read_table(spark, data_dir, "cell_store"))


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.report_history(read_table(spark, data_dir, "cell_store_versions"))


def records_to_report_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole analysis stage into a copy of the store; the given store stays as it is."""
    work = run_dir(spark, "records_to_report_cells")
    return analysis_to_cells(
        spark, load_activities(spark, data_dir), read_table(spark, data_dir, "cell_store"), work
    )


def event_upsert(spark: SparkSession, data_dir: str, cutoff: str = "2010-01-01T00:00:00") -> DataFrame:
    """Dedup the records written before ``cutoff``, then merge the later batch as a new version."""
    root = run_dir(spark, "event_upsert")
    raw = load_records(spark, data_dir)
    written_before = F.col("written_at") < F.lit(cutoff).cast("timestamp_ntz")
    write_version(records.dedup_activities(records.typed_records(raw.where(written_before))), root, 0)
    batch = records.typed_records(raw.where(~written_before))
    merged = records.event_upsert(read_latest(spark, root), batch)
    write_version(merged, root, 1)
    return read_latest(spark, root)


def records_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed record row as one JSON line; returns the written lines."""
    out = run_dir(spark, "records_to_json") + "/records"
    write_json(load_activities(spark, data_dir), out)
    return json_lines(spark, out)


def extract_pending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived files that no written record names as its source yet."""
    pages = read_table(spark, data_dir, "archived_pages").select("path", "saved_at")
    return refresh.pending_pages(pages, load_records(spark, data_dir))


def _stored_records(spark: SparkSession, data_dir: str, root: str) -> None:
    """Start a record table from the given records."""
    raw = load_records(spark, data_dir)
    replace_rows(records.typed_records(raw, "source", "written_at"), root, 0)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """One recurring run over the archive: new files into the record table, and its reports into the store."""
    root = run_dir(spark, "incremental_refresh")
    _stored_records(spark, data_dir, root + "/records")
    write_version(read_table(spark, data_dir, "cell_store"), root + "/store", 0)
    gazetteer = enrich.gazetteer_from_responses(read_table(spark, data_dir, "place_responses"))
    return refresh.incremental_refresh(read_table(spark, data_dir, "archived_pages"), gazetteer, root)


def resaved_files_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record table after files saved again since their extraction were extracted anew."""
    root = run_dir(spark, "resaved_files_refresh")
    _stored_records(spark, data_dir, root + "/records")
    gazetteer = enrich.gazetteer_from_responses(read_table(spark, data_dir, "place_responses"))
    table = refresh.resaved_files_refresh(read_table(spark, data_dir, "archived_pages"), gazetteer, root)
    return table.select(*records.ACTIVITY_COLUMNS, "source")
