"""Whole-stage jobs: extract stage, analysis stage, and the pipeline end to end.

Stages hand over through written tables: archive files -> JSON record lines -> reports ->
cell store.  Each written table also cuts the lineage, so a lost executor
recomputes at most one stage, and the deduplicated records are computed
once even though five reports and a printout read them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.operators import cells, crawl, enrich, extract, records, reports
from citypulse.plans.crawl import append_error_log, archive_pages, load_markup
from citypulse.sources.archive import scan_files
from citypulse.sources.records_json import records_from_json, records_to_json
from citypulse.sources.tables import read_table, run_dir
from citypulse.sources.versions import path_exists

EXTRACTED_COLUMNS = (
    "path", "pos", "id", "title", "location", "start_date", "end_date", "type",
    "people_join", "people_interested",
)


def require_dir(spark: SparkSession, path: str | None, what: str, must_exist: bool = True) -> str:
    """Refuse a missing directory argument (and, for inputs, a directory that does not exist)."""
    if not path:
        raise ValueError(f"{what} directory is required")
    if must_exist and not path_exists(spark, path):
        raise FileNotFoundError(f"{what} directory does not exist: {path}")
    return path


def parse_pages(pages: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Every entry of every page, with typed fields, district, type and reject reason."""
    entries = extract.listing_entries(pages.select("path", "html"))
    parsed = extract.parsed_entries(entries)
    located = enrich.district_resolve(parsed, gazetteer, "address")
    return located.withColumn("type", enrich.type_of_path(F.col("path")))


def archive_to_records(spark: SparkSession, source_dir: str, output_dir: str, rejects_dir: str,
                       gazetteer: DataFrame, stage_dir: str) -> DataFrame:
    """Extract stage: archive files -> JSON record lines, plus a reject table.

    Parsed entries are staged once as Parquet, then split into the JSON
    records (accepted entries) and the rejects (entries with a reason).
    Returns the accepted records with their file path and position.
    """
    require_dir(spark, source_dir, "source")
    require_dir(spark, output_dir, "output", must_exist=False)
    pages = scan_files(spark, source_dir)
    parse_pages(pages, gazetteer).write.parquet(stage_dir)
    staged = spark.read.parquet(stage_dir)
    accepted = staged.where(F.col("reason").isNull()).select(*EXTRACTED_COLUMNS)
    records_to_json(accepted, output_dir)
    staged.where(F.col("reason").isNotNull()).select("path", "pos", "reason").write.parquet(rejects_dir)
    return accepted


def reports_from_json(spark: SparkSession, records_dir: str, dedup_dir: str) -> DataFrame:
    """The five reports over JSON records: read by name, deduplicate once, report."""
    records.dedup_activities(records_from_json(spark, records_dir)).write.parquet(dedup_dir)
    return reports.all_reports(spark.read.parquet(dedup_dir))


def pages_to_reports(spark: SparkSession, source_dir: str, gazetteer: DataFrame, work_dir: str) -> DataFrame:
    """Archive files and a gazetteer -> the five popularity reports."""
    archive_to_records(spark, source_dir, f"{work_dir}/records", f"{work_dir}/rejects", gazetteer,
                       f"{work_dir}/parsed")
    return reports_from_json(spark, f"{work_dir}/records", f"{work_dir}/dedup")


def responses_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three stages: responses -> archive files -> JSON records -> five reports."""
    base = run_dir(spark, "responses_to_reports")
    responses = load_markup(spark, data_dir)
    append_error_log(responses, f"{base}/error_log")
    archive_pages(crawl.pagination_cutoff(responses), f"{base}/archive", f"{base}/manifest")
    gazetteer = enrich.gazetteer_from_responses(read_table(spark, data_dir, "place_responses"))
    return pages_to_reports(spark, f"{base}/archive", gazetteer, base)


def analysis_to_cells(spark: SparkSession, activities_raw: DataFrame, existing_cells: DataFrame,
                      work_dir: str, show: bool = True) -> DataFrame:
    """Analysis stage: dedup once, five reports, print the capped location_group report,
    and upsert the report cells into the existing store, written as a new store."""
    records.dedup_activities(activities_raw).write.parquet(f"{work_dir}/dedup")
    dedup = spark.read.parquet(f"{work_dir}/dedup")
    tagged = reports.all_reports(dedup)
    tagged.write.parquet(f"{work_dir}/reports")
    tagged = spark.read.parquet(f"{work_dir}/reports")
    if show:
        reports.dump(tagged.where(F.col("report") == "location_group")
                     .select("id", "location", "type", "level").orderBy("id"), 200)
    merged = cells.report_upsert(existing_cells, cells.report_cells(tagged))
    merged.write.parquet(f"{work_dir}/store")
    return spark.read.parquet(f"{work_dir}/store")
