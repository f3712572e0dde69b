"""Crawl-stage operators over fetched listing responses.

A *list* is one (run_id, day, type) listing walked page by page
(page_offset 0, 10, 20, ...).  Pages can be fetched several times; only the
latest fetch of a page counts (greatest fetched_at, then fetch_id).

``walk_lists`` cuts the list container out of each page on the map side (so
only fragments, never whole pages, cross the network), then partitions by
list and orders by offset with the latest fetch first.  One window pass marks
each page's latest fetch and whether the list ended before it.  Audits need
no markup: for them the pages shrink to a flag and a number of entries before
the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.operators.extract import entry_event_id, entry_spans, listing_entries, with_container_fragment
from citypulse.vocab import LISTING_URL_PREFIX, PAGE_SIZE, TYPES

LIST_KEYS = ("run_id", "day", "type")


def is_failure(status: Column) -> Column:
    """A fetch failed when its status is not 200; a timeout (null) is a failure."""
    return F.coalesce(status != 200, F.lit(True))


def fetch_errors(responses: DataFrame) -> DataFrame:
    """Every failed fetch (status not 200 or null), retries included."""
    return responses.where(is_failure(F.col("status"))).select(
        "fetch_id", "run_id", "day", "type", "page_offset", "url", "status", "fetched_at"
    )


def listing_fragments(responses: DataFrame) -> DataFrame:
    """Inner markup of each fetched page's list container ('' empty, null none)."""
    return with_container_fragment(responses).select(
        "fetch_id", "run_id", "day", "type", "page_offset", "status", "fragment"
    )


def _entry_count(fragment: Column) -> Column:
    return F.coalesce(F.size(entry_spans(fragment)), F.lit(0))


def walk_lists(responses: DataFrame, markup: bool = True) -> DataFrame:
    """Every fetch with its fragment and its place in the walk over its list.

    Without ``markup``, the number of the fragment's entries, ``page_entries``,
    stands in its place.  Added columns: ``has_container``; ``is_latest`` (the fetch that counts for its
    page); ``stops`` (a latest fetch without container, which ends the list);
    ``ended_before`` (an earlier page already ended the list) and ``kept``
    (a latest page before the end).  Status is ignored by the walk.
    """
    fetched = with_container_fragment(
        responses.select(*LIST_KEYS, "page_offset", "fetch_id", "status", "fetched_at", "html")
    ).drop("html").withColumn("has_container", F.col("fragment").isNotNull())
    if not markup:
        fetched = fetched.withColumn(
            "page_entries", F.when(F.col("has_container"), _entry_count(F.col("fragment"))).otherwise(0)
        ).drop("fragment")
    order = Window.partitionBy(*LIST_KEYS).orderBy(
        F.col("page_offset").asc(), F.col("fetched_at").desc(), F.col("fetch_id").desc()
    )
    latest = fetched.withColumn(
        "is_latest",
        F.coalesce(F.lag("page_offset").over(order) != F.col("page_offset"), F.lit(True)),
    ).withColumn("stops", F.col("is_latest") & ~F.col("has_container"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    walked = latest.withColumn(
        "ended_before", F.coalesce(F.max(F.col("stops").cast("int")).over(before), F.lit(0)) == 1
    )
    return walked.withColumn(
        "kept", F.col("is_latest") & ~F.col("ended_before") & F.col("has_container")
    )


def pagination_cutoff(responses: DataFrame) -> DataFrame:
    """Latest pages of each list before its first page without a container."""
    return walk_lists(responses).where("kept").select(
        "fetch_id", *LIST_KEYS, "page_offset", "fragment"
    )


def archive_path(run_id: Column, day: Column, type_: Column, page_offset: Column) -> Column:
    """``run-<8-digit run>/<yyyy>/<yyyyMMdd>-<type>-<offset + 10>``."""
    return F.concat(
        F.lit("run-"), F.lpad(run_id.cast("string"), 8, "0"), F.lit("/"),
        F.year(day).cast("string"), F.lit("/"), F.date_format(day, "yyyyMMdd"), F.lit("-"),
        type_, F.lit("-"), (page_offset + PAGE_SIZE).cast("string"),
    )


def page_archive(kept_pages: DataFrame) -> DataFrame:
    """Archive layout of kept pages: path, year and the fragment as html."""
    return kept_pages.select(
        archive_path(F.col("run_id"), F.col("day"), F.col("type"), F.col("page_offset")).alias("path"),
        F.year("day").alias("year"),
        F.col("fragment").alias("html"),
    )


def _ended() -> Column:
    """Whether a list of walked fetches stops at a successful page without container."""
    stop = F.col("stops") & ~F.col("ended_before") & F.coalesce(F.col("status") == 200, F.lit(False))
    return F.coalesce(F.max(stop), F.lit(False))


def crawl_coverage(responses: DataFrame) -> DataFrame:
    """Per list: fetches, pages, failures, retried pages, proper end, kept entries."""
    walked = walk_lists(responses, markup=False)
    order = Window.partitionBy(*LIST_KEYS).orderBy("page_offset", F.col("fetched_at").desc(), F.col("fetch_id").desc())
    second = ~F.col("is_latest") & F.lag("is_latest").over(order)
    return walked.withColumn("second", second).groupBy(*LIST_KEYS).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(F.col("is_latest"), 1)).alias("pages"),
        F.count(F.when(is_failure(F.col("status")), 1)).alias("errors"),
        F.count(F.when(F.col("second"), 1)).alias("retried"),
        _ended().alias("ended"),
        F.sum(F.when(F.col("kept"), F.col("page_entries")).otherwise(0)).cast("bigint").alias("entries"),
    )


def merged_listing_archive(responses: DataFrame) -> DataFrame:
    """One list per day and type out of all runs: ``path, run_id, html`` of its kept pages.

    A list that ended is preferred, then the one whose kept pages were fetched
    last, then the greatest run id.  Pages of several runs are never mixed.
    """
    lists = walk_lists(responses, markup=False).groupBy(*LIST_KEYS).agg(
        _ended().alias("ended"), F.max(F.when(F.col("kept"), F.col("fetched_at"))).alias("last_kept"))
    chosen = lists.where(F.col("last_kept").isNotNull()).groupBy("day", "type").agg(
        F.max(F.struct("ended", "last_kept", "run_id")).alias("best")).select("day", "type", "best.run_id")
    kept = walk_lists(responses).where("kept").join(chosen, list(LIST_KEYS))
    path = archive_path(F.col("run_id"), F.col("day"), F.col("type"), F.col("page_offset"))
    return kept.select(F.regexp_replace(path, "^run-[0-9]+/", "").alias("path"), "run_id", F.col("fragment").alias("html"))


def fetch_rounds(responses: DataFrame) -> DataFrame:
    """How lists progressed: their first fetches are round 1, their second ones round 2, and so on.

    Per round: fetches, failures, pages with a list container (``advanced``),
    successful pages without one (``ended``), and lists never fetched again
    (``finished``).
    """
    order = Window.partitionBy(*LIST_KEYS).orderBy("fetched_at", "fetch_id")
    fetches = with_container_fragment(responses.select(*LIST_KEYS, "fetch_id", "fetched_at", "status", "html")).select(
        *LIST_KEYS, "fetch_id", "fetched_at", is_failure(F.col("status")).alias("failed"), F.col("fragment").isNotNull().alias("has_container"))
    numbered = fetches.withColumn("round", F.row_number().over(order)).withColumn(
        "last", F.lead("fetch_id").over(order).isNull())
    return numbered.groupBy("round").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(F.col("failed"), 1)).alias("failures"),
        F.count(F.when(~F.col("failed") & F.col("has_container"), 1)).alias("advanced"),
        F.count(F.when(~F.col("failed") & ~F.col("has_container"), 1)).alias("ended"),
        F.count(F.when(F.col("last"), 1)).alias("finished"),
    )


def listing_url(day: Column, type_: Column, page_offset: Column) -> Column:
    """Listing URL of one page of a day's list of one type."""
    return F.concat(
        F.lit(LISTING_URL_PREFIX), F.date_format(day, "yyyyMMdd"), F.lit("-"), type_,
        F.lit("?start="), page_offset.cast("string"),
    )


def crawl_resume_frontier(responses: DataFrame) -> DataFrame:
    """The next URL a resumed crawl must fetch for each unfinished list.

    Walking offsets 0, 10, 20, ... over latest fetches, a list stops at the
    first missing offset ('unfetched'), the first failed fetch ('error') or
    the first successful page without container (finished: no row).  Types
    never fetched for a (run, day) that has fetches start at offset 0.
    """
    walked = walk_lists(responses, markup=False).where("is_latest")
    rank = Window.partitionBy(*LIST_KEYS).orderBy("page_offset")
    indexed = walked.withColumn("expected", (F.row_number().over(rank) - 1) * PAGE_SIZE)
    per_list = indexed.groupBy(*LIST_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("page_offset") != F.col("expected"), F.col("expected"))).alias("gap"),
        F.min(F.when(is_failure(F.col("status")), F.col("page_offset"))).alias("error_at"),
        F.min(F.when((F.col("status") == 200) & ~F.col("has_container"), F.col("page_offset"))).alias("end_at"),
    )
    gap = F.coalesce(F.col("gap"), F.col("n") * PAGE_SIZE)
    big = F.lit(2**31 - 1)
    stop = F.least(gap, F.coalesce(F.col("error_at"), big), F.coalesce(F.col("end_at"), big))
    resumed = per_list.select(
        *LIST_KEYS,
        stop.cast("int").alias("page_offset"),
        F.when(stop == F.col("end_at"), F.lit(None))
        .when(stop == F.col("error_at"), F.lit("error"))
        .otherwise(F.lit("unfetched")).alias("reason"),
    ).where(F.col("reason").isNotNull())
    run_days = responses.select("run_id", "day").distinct()
    all_types = run_days.select("run_id", "day", F.explode(F.array(*[F.lit(t) for t in TYPES])).alias("type"))
    listed = responses.select(*LIST_KEYS).distinct()
    never = all_types.join(listed, on=list(LIST_KEYS), how="left_anti").select(
        *LIST_KEYS, F.lit(0).alias("page_offset"), F.lit("unfetched").alias("reason")
    )
    frontier = resumed.unionByName(never)
    return frontier.select(
        *LIST_KEYS, "page_offset",
        listing_url(F.col("day"), F.col("type"), F.col("page_offset")).alias("url"),
        "reason",
    )


def fetch_status_summary(responses: DataFrame) -> DataFrame:
    """Fetches per run and status, with first/last time and share of the run."""
    counts = responses.groupBy("run_id", "status").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    )
    per_run = Window.partitionBy("run_id")
    return counts.withColumn("share", (F.col("fetches") / F.sum("fetches").over(per_run)).cast("double"))


def daily_listing_volume(responses: DataFrame) -> DataFrame:
    """Per listing day and type: kept pages, their entries and distinct event ids.

    Kept pages and their exploded entries are unioned into one aggregation
    (a page row counts the page, an entry row the entry and its event id).
    """
    keys = ("day", "type", "run_id", "page_offset")
    kept = walk_lists(responses).where("kept").select(*keys, "fragment")
    entries = listing_entries(kept, html_col="fragment", keys=keys)
    entry_rows = entries.select(
        "day", "type", F.lit(0).alias("is_page"), F.lit(1).alias("is_entry"),
        entry_event_id(F.col("entry_html")).alias("id"),
    )
    page_rows = kept.select(
        "day", "type", F.lit(1).alias("is_page"), F.lit(0).alias("is_entry"), F.lit(None).cast("bigint").alias("id")
    )
    return page_rows.unionByName(entry_rows).groupBy("day", "type").agg(
        F.sum("is_page").cast("bigint").alias("pages"),
        F.sum("is_entry").cast("bigint").alias("entries"),
        F.countDistinct("id").alias("events"),
    )


def crawl_frontier(days: DataFrame, types=TYPES, pages: int = 1, keys: tuple = ()) -> DataFrame:
    """Listing URLs to fetch: every day of ``days`` x type x the first ``pages`` offsets.

    ``days`` holds a ``day`` column (plus any ``keys``, such as a run id), for
    example the days of a date range made with ``sequence``; types and
    offsets are small literal arrays exploded per day.
    """
    return days.select(
        *keys, "day",
        F.explode(F.array(*[F.lit(t) for t in types])).alias("type"),
    ).select(
        *keys, "day", "type",
        F.explode(F.sequence(F.lit(0), F.lit((pages - 1) * PAGE_SIZE), F.lit(PAGE_SIZE))).alias("page_offset"),
    ).withColumn("url", listing_url(F.col("day"), F.col("type"), F.col("page_offset")))


def planned_crawl_gaps(plans: DataFrame, responses: DataFrame) -> DataFrame:
    """First-page URLs of the days that a run planned but never fetched, in the form of the resume frontier.

    ``plans`` holds ranges of days per run; they may overlap and run backwards.
    """
    first, last = F.least("start_day", "end_day"), F.greatest("start_day", "end_day")
    planned = plans.select("run_id", F.explode(F.sequence(first, last)).alias("day")).distinct()
    unfetched = planned.join(responses.select("run_id", "day").distinct(), ["run_id", "day"], "left_anti")
    return crawl_frontier(unfetched, keys=("run_id",)).withColumn("reason", F.lit("unfetched"))
