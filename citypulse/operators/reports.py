"""Popularity reports over deduplicated activities.

Each report groups the activities by its keys and computes ``total`` (a
count of one column), ``pinum`` and ``pjnum`` (sums of interest and
attendance) and ``level`` = mean people per event.  Rows are numbered 1..n
in key order, which gives the report's row keys in the cell store.

Aggregation runs partial-then-final, so only one row per key and map task is
shuffled.  Numbering needs a global order, but it runs on the aggregated
rows, whose count is bounded by the key cardinality (types x districts x
years x seasons), not by the data volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.operators.records import calendar_projection


def mean_people(total: Column, pinum: Column, pjnum: Column,
                interest_weight: float = 1.0, join_weight: float = 1.0) -> Column:
    """Popularity level: (pinum + pjnum) / total as a double.

    Null when total is 0 or either sum is null.  The weights let callers
    score interest and attendance differently; both default to 1.
    """
    score = F.lit(interest_weight) * pinum + F.lit(join_weight) * pjnum
    return F.when((total > 0) & pinum.isNotNull() & pjnum.isNotNull(),
                  score.cast("double") / total.cast("double"))


def key_order(keys: Sequence[str]) -> list[Column]:
    """Ascending key order, strings by code point, nulls last."""
    return [F.col(k).asc_nulls_last() for k in keys]


def report_row_ids(report: DataFrame, keys: Sequence[str], name: str = "id", by: Sequence[str] = ()) -> DataFrame:
    """Number rows 1..n in ascending key order (nulls last) as column ``name``, anew for each value of ``by``."""
    return report.withColumn(name, F.row_number().over(Window.partitionBy(*by).orderBy(*key_order(keys))).cast("bigint"))


def report_limit(report: DataFrame, n: int | None = 200, id_col: str = "id") -> DataFrame:
    """Keep the first ``n`` rows in key order, i.e. ids 1..n; ``None`` keeps all."""
    return report if n is None else report.where(F.col(id_col) <= n)


def popularity(activities: DataFrame, keys: Sequence[str], counted: str,
               cap: int | None = None, interest_weight: float = 1.0,
               join_weight: float = 1.0) -> DataFrame:
    """Generic popularity report of ``activities`` grouped by ``keys``.

    ``total`` counts the non-null values of ``counted``; sums skip nulls and
    are null when a group has no value.  ``level`` weighs interest and
    attendance by the given weights (both 1 by default).  Output columns:
    id, keys, total, pinum, pjnum, level.
    """
    agg = activities.groupBy(*keys).agg(
        F.count(counted).alias("total"),
        F.sum("people_interested").alias("pinum"),
        F.sum("people_join").alias("pjnum"),
    )
    scored = agg.withColumn("level", mean_people(F.col("total"), F.col("pinum"), F.col("pjnum"),
                                                 interest_weight, join_weight))
    numbered = report_row_ids(scored, keys)
    return report_limit(numbered, cap).select("id", *keys, "total", "pinum", "pjnum", "level")


def level_by_type(activities: DataFrame, cap: int | None = 200) -> DataFrame:
    """Popularity per event type."""
    return popularity(activities, ["type"], "people_interested", cap)


def level_by_location(activities: DataFrame, cap: int | None = 200) -> DataFrame:
    """Popularity per district."""
    return popularity(activities, ["location"], "people_interested", cap)


def level_by_location_type(activities: DataFrame, cap: int | None = 200) -> DataFrame:
    """Popularity per district and type."""
    return popularity(activities, ["location", "type"], "people_interested", cap)


def level_by_type_year_season(activities: DataFrame, cap: int | None = None) -> DataFrame:
    """Popularity per type, start year and season (calendar quarter)."""
    return popularity(calendar_projection(activities), ["type", "year", "season"], "year", cap)


def level_by_location_season(activities: DataFrame, cap: int | None = None) -> DataFrame:
    """Popularity per district and season, seasons of all years pooled."""
    return popularity(calendar_projection(activities), ["location", "season"], "season", cap)


# Sink table of each report, with the report builder and its cap.
REPORTS = (
    ("group", level_by_type, 200),
    ("location", level_by_location, 200),
    ("location_group", level_by_location_type, 200),
    ("y_s_group", level_by_type_year_season, None),
    ("s_group", level_by_location_season, None),
)

ALL_REPORT_COLUMNS = (
    ("id", "bigint"), ("type", "string"), ("location", "string"), ("year", "int"),
    ("season", "int"), ("total", "bigint"), ("pinum", "bigint"), ("pjnum", "bigint"),
    ("level", "double"),
)


# Keys of each report in ``REPORTS`` order, and the column whose non-null values ``total`` counts.
REPORT_KEYS = (
    ("group", ("type",), "people_interested"),
    ("location", ("location",), "people_interested"),
    ("location_group", ("location", "type"), "people_interested"),
    ("y_s_group", ("type", "year", "season"), "year"),
    ("s_group", ("location", "season"), "season"),
)


def all_reports(activities: DataFrame) -> DataFrame:
    """The five reports of one deduplicated activity set, tagged by sink table.

    One ``GROUPING SETS`` aggregation computes all five: the activities are
    read once, expanded once per report and partially aggregated before a
    single shuffle.  Rows are then numbered with one window partitioned by
    report, ordered by that report's keys (each report's rows are bounded by
    its key cardinality).  Key columns a report lacks are null.
    """
    key_cols = ("type", "location", "year", "season")
    projected = calendar_projection(activities)
    agg = projected.groupingSets([list(keys) for _, keys, _ in REPORT_KEYS], *key_cols).agg(
        F.grouping_id(*key_cols).alias("_set"),
        F.count("people_interested").alias("_n_people_interested"),
        F.count("year").alias("_n_year"),
        F.count("season").alias("_n_season"),
        F.sum("people_interested").alias("pinum"),
        F.sum("people_join").alias("pjnum"),
    )

    def set_id(keys):
        return sum(1 << (len(key_cols) - 1 - i) for i, k in enumerate(key_cols) if k not in keys)

    def per_report(values: dict) -> Column:
        expr = None
        for table, keys, _ in REPORT_KEYS:
            if table in values:
                cond = F.col("_set") == set_id(keys)
                expr = F.when(cond, values[table]) if expr is None else expr.when(cond, values[table])
        return expr

    tagged = agg.select(
        "*",
        per_report({t: F.lit(t) for t, _, _ in REPORT_KEYS}).alias("report"),
        per_report({t: F.col(f"_n_{c}") for t, _, c in REPORT_KEYS}).alias("total"),
        # Sort keys in each report's own key order: text, text, integer, integer.
        per_report({t: F.col(keys[0]) for t, keys, _ in REPORT_KEYS}).alias("_k1"),
        per_report({"location_group": F.col("type")}).alias("_k2s"),
        per_report({"y_s_group": F.col("year"), "s_group": F.col("season")}).alias("_k2i"),
        per_report({"y_s_group": F.col("season")}).alias("_k3"),
    )
    order = Window.partitionBy("report").orderBy(*key_order(["_k1", "_k2s", "_k2i", "_k3"]))
    numbered = tagged.withColumn("id", F.row_number().over(order).cast("bigint")).withColumn(
        "level", mean_people(F.col("total"), F.col("pinum"), F.col("pjnum")))
    capped = [t for t, _, cap in REPORTS if cap is not None]
    kept = numbered.where(~F.col("report").isin(capped) | (F.col("id") <= 200))
    return kept.select(
        "report", *[F.col(name).cast(dtype).alias(name) for name, dtype in ALL_REPORT_COLUMNS]
    )


def dump(report: DataFrame, n: int = 200) -> None:
    """Print up to ``n`` report rows, untruncated (the report's console output)."""
    report.show(n, truncate=False)
