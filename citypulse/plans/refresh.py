"""Recurring runs over a growing archive, a stored record table and the report store.

The record table below ``<root>/records`` holds typed sightings with their
source file and the time they were written.  A run appends what it extracts,
or replaces the table, as one published change; the reports go to
``<root>/store`` and rejected entries to ``<root>/rejects``.  A run that broke off
leaves the table as it was before or after a change, so the next run simply
goes on from there.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.operators import cells, records, reports
from citypulse.plans.stages import parse_pages
from citypulse.sources.tables import run_dir
from citypulse.sources.versions import (
    append_rows, latest_change, latest_version, read_latest, read_rows, replace_rows, write_version,
)

RECORD_COLUMNS = (*records.ACTIVITY_COLUMNS, "source", "written_at")


def source_key(path: Column) -> Column:
    """A file's path from its run folder on, as records name their source; null if it lies in none."""
    return F.nullif(F.regexp_extract(path, r"(?s)^.*?/(run-.*)$", 1), F.lit(""))


def pending_pages(pages: DataFrame, stored: DataFrame) -> DataFrame:
    """The files that no stored record came from."""
    sources = stored.select(F.col("source").alias("_source")).distinct()
    return pages.join(sources, on=source_key(F.col("path")) == F.col("_source"), how="left_anti")


def resaved_pages(pages: DataFrame, stored: DataFrame) -> DataFrame:
    """The files saved after all their stored records were written, with their ``source``.

    Of several files with one source key, only the one saved last counts.
    """
    written = stored.groupBy("source").agg(F.max("written_at").alias("_written"))
    newest = pages.withColumn("source", source_key(F.col("path"))).where("source IS NOT NULL").groupBy("source").agg(
        F.max(F.struct("saved_at", "path")).alias("_last"))
    changed = newest.join(written, "source").where(F.col("_last.saved_at") > F.col("_written")).select("source", F.col("_last.path").alias("path"))
    return pages.join(changed, "path")


def extract_into(pages: DataFrame, gazetteer: DataFrame, root: str, number: int) -> DataFrame:
    """Records of all entries of ``pages``; those that cannot be records go to the rejects, with their reason."""
    spark = pages.sparkSession
    staged = run_dir(spark, "refresh") + "/parsed"
    parse_pages(pages, gazetteer).write.parquet(staged)
    parsed = spark.read.parquet(staged)
    write_version(parsed.where("reason IS NOT NULL").select("path", "pos", "reason"), root + "/rejects", number)
    return parsed.where("reason IS NULL").select(
        *records.ACTIVITY_COLUMNS, source_key(F.col("path")).alias("source"), F.localtimestamp().alias("written_at"))


def next_change(spark: SparkSession, root: str) -> int:
    """A number that neither the record table nor the rejects have used."""
    return 1 + max(latest_change(spark, root + "/records") or 0, latest_version(spark, root + "/rejects") or 0)


def incremental_refresh(pages: DataFrame, gazetteer: DataFrame, root: str) -> DataFrame:
    """Extract the pending files, append their records, and publish the store with the reports over all records.

    Files that records came from are left alone, whatever they hold now.
    Files outside any run folder have no source by which to know them again:
    every run extracts them, which the deduplication undoes.
    Without pending files only the reports are computed, and running again
    changes no cell.
    """
    spark, table = pages.sparkSession, root + "/records"
    pending = pending_pages(pages, read_rows(spark, table))
    number = next_change(spark, root)
    append_rows(extract_into(pending, gazetteer, root, number), table, number)

    deduplicated = run_dir(spark, "refresh") + "/events"
    records.dedup_activities(read_rows(spark, table).select(*records.ACTIVITY_COLUMNS)).write.parquet(deduplicated)
    new_cells = cells.report_cells(reports.all_reports(spark.read.parquet(deduplicated)))
    store = root + "/store"
    write_version(cells.report_upsert(read_latest(spark, store), new_cells), store, latest_version(spark, store) + 1)
    return read_latest(spark, store)


def resaved_files_refresh(pages: DataFrame, gazetteer: DataFrame, root: str) -> DataFrame:
    """Extract the files saved again since their records were written, and let the new records replace the old ones.

    All old records of such a file go, even if it holds no entry now.  Files
    without records are left to ``incremental_refresh``.
    """
    spark, table = pages.sparkSession, root + "/records"
    stored = read_rows(spark, table)
    changed = resaved_pages(pages, stored)
    number = next_change(spark, root)
    fresh = extract_into(changed.select("path", "html"), gazetteer, root, number)
    kept = stored.join(changed.select("source"), "source", "left_anti")
    replace_rows(kept.select(*RECORD_COLUMNS).unionByName(fresh), table, number)
    return read_rows(spark, table)
