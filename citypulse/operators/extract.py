"""Extraction of event entries and their fields from listing markup.

All parsing is built-in column expressions (``citypulse.functions.html``),
so it runs inside the JVM on each partition of pages; pages are never
shuffled for parsing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.functions.dates import strict_timestamp
from citypulse.functions.html import (
    attr_value, child_texts, cut, decode_entities, element_spans, has_class_exactly,
    has_class_token, inner_text, inner_where, itemprop_tags, last_segment_id, mask_comments,
    pick_itemprop, start_tag_where, strip_comments,
)
from citypulse.vocab import CONTAINER_CLASS, ENTRY_CLASS, INTEREST_SUFFIX, JOIN_SUFFIX


def container_span(html: Column, container_class: str = CONTAINER_CLASS) -> Column:
    """Span of the first ``ul`` whose class is exactly ``container_class`` (null if none).

    Comments are ignored and nested ``ul`` elements are counted.
    """
    spans = element_spans(mask_comments(html), "ul", lambda head: has_class_exactly(head, container_class))
    return F.get(spans, 0)


def container_fragment(html: Column, container_class: str = CONTAINER_CLASS) -> Column:
    """Inner markup of the list container: '' when empty, null when there is none.

    For whole tables prefer ``with_container_fragment``, which computes the
    span once per page instead of once per use.
    """
    first = container_span(html, container_class)
    return F.when(first.isNotNull(), cut(html, first["inner"], first["inner_end"]))


def with_container_fragment(pages: DataFrame, html_col: str = "html", name: str = "fragment",
                            container_class: str = CONTAINER_CLASS) -> DataFrame:
    """Add the container's inner markup as column ``name``.

    The span is its own projected column, so the fold over the page runs once
    (expressions holding lambdas are not shared between uses by Spark).
    """
    html = F.col(html_col)
    located = pages.withColumn("_container", container_span(html, container_class))
    span = F.col("_container")
    return located.withColumn(
        name, F.when(span.isNotNull(), cut(html, span["inner"], span["inner_end"]))
    ).drop("_container")


def entry_spans(html: Column, entry_class: str = ENTRY_CLASS) -> Column:
    """Spans of the ``li`` elements with class token ``entry_class``."""
    return element_spans(mask_comments(html), "li", lambda head: has_class_token(head, entry_class))


def listing_entries(pages: DataFrame, html_col: str = "html", keys: tuple = ("path",),
                    entry_class: str = ENTRY_CLASS) -> DataFrame:
    """One row per entry of each page, in document order.

    ``pos`` is the 0-based position of the entry in its page and
    ``entry_html`` its exact text from start tag to matching end tag.
    A page without entries gives no rows.
    """
    html = F.col(html_col)
    located = pages.select(*keys, html.alias("_html"), entry_spans(html, entry_class).alias("_spans"))
    texts = located.select(
        *keys, F.transform("_spans", lambda s: cut(F.col("_html"), s["start"], s["end"])).alias("_entries")
    )
    # The outer form keeps Spark from inferring a non-empty-array filter, which
    # would run the span fold a second time; empty pages are dropped after.
    exploded = texts.select(*keys, F.posexplode_outer("_entries").alias("pos", "entry_html"))
    return exploded.where(F.col("pos").isNotNull()).select(
        *keys, F.col("pos").cast("int").alias("pos"), "entry_html"
    )


def _count_value(text: Column, suffix: str) -> Column:
    value = F.replace(inner_text(text), F.lit(suffix), F.lit(""))
    return F.when(value.rlike(r"^[0-9]+$"), value.try_cast("int"))


ENTRY_RECORD_COLUMNS = (
    "id", "title", "address", "start_date", "end_date", "people_join", "people_interested",
)


def _raw_parts(entries: DataFrame, keys: tuple) -> DataFrame:
    """Raw markup pieces of each entry, one regex pass per piece.

    Each stage is its own projection, so every expensive expression is
    evaluated once per entry rather than once per later use.
    """
    stripped = entries.select(*keys, strip_comments(F.col("entry_html")).alias("_h"))
    h = F.col("_h")
    tagged = stripped.select(*keys, "_h", itemprop_tags(h).alias("_props"))
    props = F.col("_props")
    return tagged.select(
        *keys,
        pick_itemprop(props, "url").alias("_url_tag"),
        inner_where(h, "itemprop", "summary").alias("_summary"),
        child_texts(inner_where(h, "class", "counts", token=True), "span").alias("_spans"),
        pick_itemprop(props, "location").alias("_loc_tag"),
        pick_itemprop(props, "startDate").alias("_start_tag"),
        pick_itemprop(props, "endDate").alias("_end_tag"),
        inner_where(h, "class", "title", token=True).alias("_title_block"),
        inner_where(h, "class", "fee", token=True).alias("_fee_block"),
    )


def parsed_entries(entries: DataFrame, keys: tuple = ("path", "pos")) -> DataFrame:
    """Entries with every typed field and the reject reason (null when accepted)."""
    raw = _raw_parts(entries, keys)
    values = raw.select(
        *keys,
        last_segment_id(attr_value(F.col("_url_tag"), "href")).alias("id"),
        F.when(F.col("_summary").isNotNull(), inner_text(F.col("_summary"))).alias("title"),
        F.nullif(decode_entities(attr_value(F.col("_loc_tag"), "content")), F.lit("")).alias("address"),
        strict_timestamp(attr_value(F.col("_start_tag"), "datetime")).alias("start_date"),
        strict_timestamp(attr_value(F.col("_end_tag"), "datetime")).alias("end_date"),
        _count_value(F.get(F.col("_spans"), 0), JOIN_SUFFIX).alias("people_join"),
        _count_value(F.get(F.col("_spans"), 2), INTEREST_SUFFIX).alias("people_interested"),
        F.coalesce(F.size("_spans"), F.lit(-1)).alias("_n_spans"),
    )
    bad_count = (F.col("_n_spans") < 3) | F.col("people_join").isNull() | F.col("people_interested").isNull()
    reason = F.when(F.col("id").isNull(), F.lit("bad id")).when(bad_count, F.lit("bad count"))
    return values.select(*keys, *ENTRY_RECORD_COLUMNS, reason.alias("reason"))


def entry_records(entries: DataFrame, keys: tuple = ("path", "pos")) -> DataFrame:
    """Accepted entries: valid id and both counts."""
    parsed = parsed_entries(entries, keys)
    return parsed.where(F.col("reason").isNull()).select(*keys, *ENTRY_RECORD_COLUMNS)


def entry_rejects(entries: DataFrame, keys: tuple = ("path", "pos")) -> DataFrame:
    """Entries that cannot become records, with the reason ('bad id' or 'bad count')."""
    parsed = parsed_entries(entries, keys)
    return parsed.where(F.col("reason").isNotNull()).select(*keys, "reason")


def listing_details(entries: DataFrame, keys: tuple = ("path", "pos")) -> DataFrame:
    """Seven raw display strings of each entry, entities decoded, nulls when absent."""
    raw = _raw_parts(entries, keys)
    strong = r"(?is)<strong\b[^>]*>(.*?)</strong\s*>"
    staged = raw.select(
        *keys, "_spans", "_loc_tag", "_start_tag", "_end_tag",
        F.nullif(F.regexp_extract(F.col("_title_block"), r"(?is)<a\b[^>]*>", 0), F.lit("")).alias("_link"),
        F.when(F.col("_fee_block").rlike(strong), F.regexp_extract(F.col("_fee_block"), strong, 1)).alias("_fee"),
    )
    return staged.select(
        *keys,
        decode_entities(attr_value(F.col("_link"), "title")).alias("raw_title"),
        decode_entities(attr_value(F.col("_start_tag"), "datetime")).alias("start_text"),
        decode_entities(attr_value(F.col("_end_tag"), "datetime")).alias("end_text"),
        decode_entities(attr_value(F.col("_loc_tag"), "content")).alias("address"),
        F.when(F.col("_fee").isNotNull(), inner_text(F.col("_fee"))).alias("fee"),
        inner_text(F.get(F.col("_spans"), 0)).alias("joined_text"),
        inner_text(F.get(F.col("_spans"), 2)).alias("interested_text"),
    )


def entry_event_id(entry_html: Column) -> Column:
    """Event id of an entry (null when its link has no all-digit last segment)."""
    h = strip_comments(entry_html)
    return last_segment_id(attr_value(start_tag_where(h, "itemprop", "url"), "href"))
