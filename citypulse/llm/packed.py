"""Per-document items sent between tasks as packed arrays.

A task sends one row to each partition that it has items for, as a shuffle
block would hold them, instead of one row per document or item.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

#: Documents and items sent from one task to one partition, as
#: arrays in binary columns; a size of -1 stands for unknown.
PACKED = "part int, ids binary, sizes binary, counts binary, often binary, items binary"


def dealt(part: np.ndarray, parts: int, ids: np.ndarray, sizes: np.ndarray, counts: np.ndarray, often: np.ndarray,
           items: np.ndarray) -> pa.RecordBatch:
    """One packed row per partition; ``part`` has each document's partition, ``counts`` its number of items."""
    part = part.astype(np.uint16 if parts < 1 << 16 else np.int64)
    order, inner = np.argsort(part, kind="stable"), np.argsort(np.repeat(part, counts), kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    within = np.concatenate([[0], np.cumsum(counts[order])])[cuts]
    columns = [(x[order], cuts) for x in (ids, sizes, counts)] + [(x[inner] if len(x) else x, within) for x in (often, items)]
    some = np.flatnonzero(np.diff(cuts)).tolist()
    return pa.record_batch(
        [pa.array(some, pa.int32()),
         *(pa.array([x[at[k]:at[k + 1]].astype("<i8", copy=False).tobytes() for k in some], pa.binary()) for x, at in columns)],
        names=["part", "ids", "sizes", "counts", "often", "items"])


def received(batches: Iterable[pa.RecordBatch]) -> list[np.ndarray]:
    """All packed rows of a partition: ids, sizes, counts, frequencies and items."""
    packed = [batch.column(k).to_pylist() for batch in batches for k in range(1, 6)]
    return [np.concatenate([np.empty(0, "<i8"), *(np.frombuffer(x, "<i8") for column in packed[k::5] for x in column)]) for k in range(5)]
