"""Mix documents of several sources to target weights by pivotal dependent rounding.

Each source gets a target size, so each of its documents an expected number
of copies.  The whole part is taken at once.  The fractional parts are
rounded in pairs: mass moves from one document to the other, in a random
direction that keeps both expectations, until one of the two is whole.  The
mass is counted in words, so the words taken do not change with a move.
Groups of documents are rounded in parallel and leave one fractional
document each; these residuals are combined group by group in a reduction
tree until one per source is left, which is rounded to the nearer side.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.llm.stored import stored

#: Documents rounded in one group, and residuals combined in one node of the tree.
GROUP_ROWS = 2_000
FAN_IN = 64

FIELDS = "id long, source string, size long, source_size long, target double, bucket long, copies long, part double"


def word_count(text: Column) -> Column:
    """Number of words ``[^\\x20\\x09-\\x0D]+``; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``source, source_size, source_rows, target``: ``share`` of all words, dealt by weight.

    The sources in code-point order, null last, take the weights in turn.  A
    target stops at ``most`` times its source's size and the excess goes to
    the others by weight: with sources ordered by ``limit / weight``, the
    level at which all others share the rest is the largest one that the
    running sums give.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    at_least = Window.orderBy(F.col("limit") / F.col("weight"), "place").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
        .withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1))
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("spare", share * F.sum("source_size").over(every) - F.sum("limit").over(every))
        .withColumn("level", (F.col("spare") + F.sum("limit").over(at_least)) / F.sum("weight").over(at_least))
        .select("source", "source_size", "source_rows",
                F.least("limit", F.col("weight") * F.max("level").over(every)).alias("target"))
    )


def pivot(sizes: np.ndarray, parts: np.ndarray, rng: np.random.Generator) -> int | None:
    """Round ``parts`` in place, keeping the sum of ``sizes * parts``; return the index left fractional, if any."""
    held, coins = None, rng.random(len(parts))
    for k in np.flatnonzero((parts > 0) & (parts < 1)).tolist():
        if held is None:
            held = k
            continue
        a, b, p, q = float(sizes[held]), float(sizes[k]), float(parts[held]), float(parts[k])
        up, down = min((1 - p) * a, q * b), min(p * a, (1 - q) * b)
        if coins[k] * (up + down) < down:
            p, q = (1.0, q - up / b) if up == (1 - p) * a else (p + up / a, 0.0)
        else:
            p, q = (0.0, q + down / b) if down == p * a else (p - down / a, 1.0)
        p, q = (round(x) if min(abs(x), abs(1 - x)) < 1e-12 else x for x in (p, q))
        parts[held], parts[k] = p, q
        held = held if 0 < p < 1 else k if 0 < q < 1 else None
    return held


def _rounder(level: int, seed: int) -> Callable:
    def rounded(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "size"], kind="stable")
        parts = rows["part"].to_numpy(dtype=float, copy=True)
        first = rows.iloc[0]
        name = first["source"].encode() if isinstance(first["source"], str) else b""
        held = pivot(rows["size"].to_numpy(), parts, np.random.default_rng([seed, level, int(first["bucket"]) // FAN_IN ** bool(level), *name]))
        whole = np.ones(len(parts), dtype=bool)
        if held is not None:
            whole[held] = False
        rows["copies"] += np.where(whole, np.rint(parts), 0).astype(np.int64)
        rows["part"] = np.where(whole, 0.0, parts)
        if level:
            rows["bucket"] //= FAN_IN
        return rows
    return rounded


def mix_sources(sized: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5,
                most: float = 2.0, seed: int = 1) -> DataFrame:
    """Copies of each row of ``sized`` (``id, source, size``) in the mix.

    Returns ``id, source, size, source_size, target, copies, taken``; ``taken``
    is ``copies * size``, and a source's ``taken`` sums to its target within
    half a document.  Rows of size 0 are taken 0 times.  Equal inputs give equal
    mixes on any cluster: groups depend on ids and row counts only.  Repeated
    ids are rounded as rows of their own.  An empty table gives an empty mix.
    """
    sized = sized.select(F.col("id").cast("long"), F.col("source").cast("string"), F.col("size").cast("long"))
    targets = stored(source_targets(sized, weights, share, most), "mix-targets")
    copies = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    largest = targets.agg(F.max("source_rows")).first()[0] or 0
    groups = F.ceil(F.col("source_rows") / GROUP_ROWS)
    rows = (
        sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("id", "d.source", "size", "source_size", "target", F.pmod(F.xxhash64("id"), groups).alias("bucket"),
                F.floor(copies).alias("copies"), (copies - F.floor(copies)).alias("part"))
    )
    level, done, buckets = 0, None, -(-largest // GROUP_ROWS)
    while True:
        key = F.floor(F.col("bucket") / (FAN_IN if level else 1))
        rows = stored(rows.groupBy("source", key.alias("node")).applyInPandas(_rounder(level, seed), FIELDS), "mix-level")
        whole = rows.where("part = 0")
        done = whole if done is None else done.union(whole)
        rows = rows.where("part > 0")
        if buckets <= 1:
            break
        level, buckets = level + 1, -(-buckets // FAN_IN)
    last = rows.withColumn("copies", F.col("copies") + F.round("part").cast("long"))
    return done.union(last).select("id", "source", "size", "source_size", "target", "copies",
                                   (F.col("copies") * F.col("size")).alias("taken"))
