"""Near-duplicate vectors by lattice hashing.

Each table projects the vectors onto eight random directions and decodes the
result to a point of the E8 lattice, whose cells are the buckets.  A vector
is filed under its own cell and the nearest neighbouring ones, so that two
similar vectors on both sides of a border still meet.  Vectors that meet are
compared by cosine in double precision, and pairs below the threshold are
dropped, so links are never wrong; a link is missed only if its vectors meet
in no table.

Pairs are counted where they are compared and never written out: a cell
gives one row per linked vector, with its number of links and one vector of
its component.  A pair that meets in several cells counts in one of them.
Equal vectors are compared as one, and a cell with many vectors is cut into
blocks that are compared two at a time.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.stored import stored
from citypulse.llm.text import mix
from citypulse.operators.graph import connected_components

#: Tables, neighbouring cells probed in each, and lattice units per unit of a projected component.  At a
#: cosine of 0.9 two vectors meet with a chance of 0.997; finer cells need more tables.
TABLES, PROBES, FINENESS = 3, 4, 0.625

#: Vectors of one cell that are compared at once.
BLOCK = 1024


def _roots() -> np.ndarray:
    """The 240 shortest vectors of the lattice: steps to its neighbouring points."""
    whole = [[a * (k == i) + b * (k == j) for k in range(8)] for i, j in combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    half = [signs for signs in product((0.5, -0.5), repeat=8) if np.prod(signs) > 0]
    return np.array(whole + half)


ROOTS = _roots()


def _even(x: np.ndarray) -> np.ndarray:
    """The nearest points with integer coordinates of even sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    left = (x - near)[odd]
    worst = np.abs(left).argmax(axis=1)
    near[odd, worst] += np.where(left[np.arange(len(odd)), worst] >= 0, 1, -1)
    return near


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest lattice point of each row: even integers, or those shifted by one half."""
    a, b = _even(x), _even(x - 0.5) + 0.5
    return np.where((((x - a) ** 2).sum(axis=1) <= ((x - b) ** 2).sum(axis=1))[:, None], a, b)


def cell_keys(vectors: np.ndarray, tables: int, probes: int, fineness: float) -> np.ndarray:
    """Keys of the cells under which unit vectors are filed, ``tables * (1 + probes)`` each."""
    size = vectors.shape[1]
    found = []
    for table in range(tables):
        square = np.random.default_rng([table, size]).normal(size=(max(size, 8), 8))
        x = vectors @ np.linalg.qr(square)[0][:size] * (fineness * np.sqrt(size))
        own = nearest_point(x)
        closest = np.argsort((own - x) @ ROOTS.T, axis=1, kind="stable")[:, :probes]
        points = np.concatenate([own[:, None], own[:, None] + ROOTS[closest]], axis=1)
        key = np.full(points.shape[:2], size * tables + table, dtype=np.uint64)
        for k in range(8):
            key = mix(key * np.uint64(3) + np.rint(2 * points[..., k]).astype(np.int64).view(np.uint64))
        found.append(key)
    return np.concatenate(found, axis=1).view(np.int64)


def _unit(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """(rows, unit vectors) per vector length; lists hold finite numbers that are not all zero."""
    flat, lengths = column.flatten().to_numpy(zero_copy_only=False).astype(float), np.asarray(column.value_lengths())
    starts = np.cumsum(lengths) - lengths
    out = []
    for size in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == size)
        x = flat[starts[rows][:, None] + np.arange(size)]
        x /= np.abs(x).max(axis=1, keepdims=True)
        out.append((rows, x / np.linalg.norm(x, axis=1, keepdims=True)))
    return out


def _filed(*how: float) -> Callable:
    """``id, key`` for each cell of each vector."""
    def filed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in _unit(batch.column(1)):
                keys = cell_keys(x, *how)
                ids = batch.column(0).take(pa.array(rows)).to_numpy(zero_copy_only=False)
                yield pa.record_batch([pa.array(np.repeat(ids, keys.shape[1])), pa.array(keys.ravel())], names=["id", "key"])
    return filed


def _first_meeting(key: int, keys: np.ndarray) -> np.ndarray:
    """Whether ``key`` is the smallest key that two vectors share, for all pairs."""
    earlier, place, often = np.unique(np.where(keys < key, keys, key), return_inverse=True, return_counts=True)
    shared = np.flatnonzero((often > 1) & (earlier != key))
    column = np.full(len(earlier), len(shared))
    column[shared] = np.arange(len(shared))
    member = np.zeros((len(keys), len(shared) + 1), dtype=np.float32)
    member[np.arange(len(keys))[:, None], column[place.reshape(keys.shape)]] = 1
    return member[:, :-1] @ member[:, :-1].T == 0


def compare(key: int, apart: bool, side: np.ndarray, ids: np.ndarray, weights: np.ndarray, x: np.ndarray, least: float,
            how: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked vectors of two blocks of a cell: id, copies linked, and an id of their component.

    If the blocks are two (``apart``), only pairs of one vector of each count.
    """
    linked = x @ x.T >= least
    np.fill_diagonal(linked, False)
    if apart:
        linked &= side[:, None] != side
    some = np.flatnonzero(linked.any(axis=1))
    linked, ids = linked[some][:, some], ids[some]
    if not len(some):
        return ids, weights[some], ids
    counts = (linked & _first_meeting(key, cell_keys(x[some], *how))) @ weights[some]
    group, before = ids, None
    while before is None or (group != before).any():
        before, group = group, np.minimum(group, np.where(linked, group, np.iinfo(np.int64).max).min(axis=1))
    return ids, counts, group


def _compared(least: float, how: tuple) -> Callable:
    """Compare the vectors of each cell, which arrive together; a cell can go on in the next batch."""
    def cells(table: pa.Table) -> Iterator[pa.RecordBatch]:
        key, a, b, side, ids, weights = (table.column(k).to_numpy() for k in ("key", "a", "b", "side", "id", "weight"))
        starts = np.flatnonzero(np.concatenate([[True], (np.diff(key) != 0) | (np.diff(a) != 0) | (np.diff(b) != 0)]))
        found = []
        vectors = table.column("vector").combine_chunks()
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(key)], strict=True):
            for rows, x in _unit(vectors.slice(start, end - start)) if end - start > 1 else ():
                rows = rows + start
                found.append(compare(int(key[start]), a[start] != b[start], side[rows], ids[rows], weights[rows], x, least, how))
        if found:
            yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names=["id", "links", "near"])

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            if not batch.num_rows:
                continue
            group = [batch.column(k).to_numpy() for k in (0, 1, 2)]
            last = np.flatnonzero(np.logical_or.reduce([g != g[-1] for g in group]))
            cut = int(last[-1]) + 1 if len(last) else 0
            if waiting and (cut or any(w[-1].as_py() != g[0] for w, g in zip(waiting[-1].columns[:3], group, strict=True))):
                yield from cells(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
                waiting = []
            elif cut:
                yield from cells(pa.Table.from_batches([batch.slice(0, cut)]))
            waiting.append(batch.slice(cut))
        if waiting:
            yield from cells(pa.Table.from_batches(waiting))
    return compared


def similar_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", least: float = 0.9,
                    tables: int = TABLES, probes: int = PROBES, fineness: float = FINENESS) -> DataFrame:
    """``id, n_links, component_id, kept`` of every row with an id.

    ``n_links`` is the number of other rows with a cosine of ``least`` or
    more, ``component_id`` the smallest id reachable through such links, the
    row's own included, and ``kept`` tells whether that is the row's own id.
    Vectors that are null, empty or zero, or hold a null or non-finite
    component, link with nothing; neither do vectors of different lengths.
    Repeated rows count as copies of each other.  Ids are long.
    """
    how = (tables, probes, fineness)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")).where("id IS NOT NULL")
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.select("id", F.when(usable, F.col("vector")).alias("vector"))
    points = stored(rows.where("vector IS NOT NULL").groupBy("vector").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("weight")), "lattice-points")

    filed = stored(points.select("id", "vector").mapInArrow(_filed(*how), "id long, key long"), "lattice-cells")
    parts = filed.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"), F.count(F.lit(1)).alias("many"))
    met = filed.join(parts.where("many > 1"), "key").withColumn("side", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    blocks = met.select("key", "id", "side", other).select(
        "key", F.least("side", "other").alias("a"), F.greatest("side", "other").alias("b"), "side", "id")
    found = stored(
        blocks.join(points, "id").select("key", "a", "b", "side", "id", "weight", "vector")
        .repartition("key", "a", "b").sortWithinPartitions("key", "a", "b")
        .mapInArrow(_compared(least, how), "id long, links long, near long"), "lattice-links")

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("id != near").select(F.col("near").alias("a"), F.col("id").alias("b")))
    heads = points.join(links, "id", "left").join(components, "id", "left").select(
        "vector", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return rows.join(heads, "vector", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"))
