"""Reports as wide-column cells, and keyed merges into a cell store.

A cell is (table_name, row_key, family, qualifier, value), all text.  The
row key of a report row is its id; each mapped report column becomes one
cell.  ``report_upsert`` is a keyed write: new cells replace old cells with
the same key and every other old cell stays, which makes applying the same
cells twice a no-op.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL_KEY = ("table_name", "row_key", "family", "qualifier")
CELL_COLUMNS = CELL_KEY + ("value",)

# Report sink table -> (family, qualifier) of each stored column, qualifier = column name.
CELL_MAPPING = {
    "group": (("info", "level"), ("info", "type")),
    "location": (("info", "level"), ("info", "location")),
    "location_group": (("lg", "location"), ("lg", "type"), ("info", "level")),
    "y_s_group": (("ysg", "type"), ("ysg", "year"), ("ysg", "season"), ("info", "level")),
    "s_group": (("sga", "location"), ("sga", "season"), ("info", "level")),
}


def level_text(level: Column) -> Column:
    """A level rounded half up to four decimals, written with exactly four."""
    return F.round(level, 4).cast("decimal(38,4)").cast("string")


def _value_text(column: str) -> Column:
    if column == "level":
        return level_text(F.col("level"))
    return F.col(column).cast("string")


def report_cells(reports: DataFrame) -> DataFrame:
    """Cells of tagged report rows (``all_reports`` layout); null values give no cell."""
    cells = None
    for table, mapping in CELL_MAPPING.items():
        arr = F.array(*[
            F.struct(F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"), _value_text(qual).alias("value"))
            for fam, qual in mapping
        ])
        cells = (F.when(F.col("report") == table, arr) if cells is None
                 else cells.when(F.col("report") == table, arr))
    exploded = reports.select(
        F.col("report").alias("table_name"),
        F.col("id").cast("string").alias("row_key"),
        F.explode(cells).alias("cell"),
    )
    return exploded.select("table_name", "row_key", "cell.family", "cell.qualifier", "cell.value").where(
        F.col("value").isNotNull()
    )


def distinct_cells(cells: DataFrame) -> DataFrame:
    """At most one value per cell key (copies collapse; conflicting values keep the greatest)."""
    return cells.groupBy(*CELL_KEY).agg(F.max("value").alias("value"))


def report_upsert(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Every new cell, plus every existing cell whose key has no new cell."""
    new_cells = new.select(*CELL_COLUMNS)
    kept = distinct_cells(existing.select(*CELL_COLUMNS)).join(
        new_cells.select(*CELL_KEY), on=list(CELL_KEY), how="left_anti"
    )
    return kept.select(*CELL_COLUMNS).unionByName(new_cells)


def report_diff(existing: DataFrame, new: DataFrame) -> DataFrame:
    """What an upsert would change: 'added', 'changed' or 'stale' per differing key."""
    old = distinct_cells(existing.select(*CELL_COLUMNS)).withColumnRenamed("value", "old_value")
    fresh = new.select(*CELL_KEY, F.col("value").alias("new_value"))
    both = old.join(fresh, on=list(CELL_KEY), how="full_outer")
    change = (
        F.when(F.col("old_value").isNull(), F.lit("added"))
        .when(F.col("new_value").isNull(), F.lit("stale"))
        .when(F.col("old_value") != F.col("new_value"), F.lit("changed"))
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *CELL_KEY, "old_value", "new_value", "change"
    )


def cells_to_reports(cells: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Report rows read back from cells: one row per (table_name, row_key), and per value of ``keys``."""
    def pick(qualifier: str, family: str | None = None) -> Column:
        cond = F.col("qualifier") == qualifier
        if family:
            cond = cond & (F.col("family") == family)
        return F.max(F.when(cond, F.col("value")))

    rows = cells.groupBy(*keys, "table_name", "row_key").agg(
        pick("type").alias("type"),
        pick("location").alias("location"),
        pick("year").alias("year"),
        pick("season").alias("season"),
        pick("level", "info").alias("level"),
    )
    return rows.select(
        *keys, "table_name", "row_key", "type", "location",
        F.col("year").try_cast("int").alias("year"),
        F.col("season").try_cast("int").alias("season"),
        F.col("level").try_cast("double").alias("level"),
    )


def report_history(versions: DataFrame) -> DataFrame:
    """Level of every report key in each version of the store, and its change since the key's last version.

    Runs number their rows anew, so rows are told apart by what they report
    on.  Of several rows with one report key, the lowest row number counts;
    the others are leftovers of earlier runs.
    """
    report_key = ("table_name", "type", "location", "year", "season")
    published = versions.groupBy("version").agg(F.max("published_at").alias("published_at"))
    number = F.coalesce(F.col("row_key").try_cast("bigint"), F.lit(2**63 - 1))
    levels = cells_to_reports(versions, keys=("version",)).where("level IS NOT NULL").groupBy("version", *report_key).agg(
        F.min(F.struct(number.alias("number"), "row_key", "level")).alias("row"))
    earlier = F.lag("row.level").over(Window.partitionBy(*report_key).orderBy("version"))
    return levels.withColumn("previous_level", earlier).join(published, "version").select(
        "version", "published_at", *report_key, F.col("row.level").alias("level"), "previous_level",
        (F.col("row.level") - F.col("previous_level")).alias("change"))
