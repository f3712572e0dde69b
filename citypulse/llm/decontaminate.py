"""Benchmark passages inside documents, found by the q-gram lemma.

An item of ``m`` bytes that occurs in a document with at most ``k`` edits
shares at least ``m - q + 1 - k * q`` q-grams with it, all within ``k``
diagonals (text position minus item position).  Shared q-grams are therefore
counted in overlapping bands of diagonals, bands below the bound are dropped,
and the rest is verified by banded alignment.  Before any band is formed,
whole documents are dropped in which no stretch of text as long as an item holds
as many benchmark q-grams as the item's bound asks for.

Texts are compared as UTF-8 bytes with A-Z and À-Þ lower-cased and every run
of ``[\\x20\\x09-\\x0D]`` as one space.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.text import text_chunks

Q = 8
#: Edits allowed, as a share of an item's length.
EDIT_SHARE = 0.05
#: Bytes per step when hits are summed over stretches of text.
BLOCK = 16
#: Bytes of benchmark text searched for in one pass; more text takes more passes.
PASS_BYTES = 32 << 20
FILTER_BITS = 22

_CLEAN = np.arange(256, dtype=np.uint8)
_CLEAN[65:91] += 32
_CLEAN[9:14] = 32


def squeezed(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compared form of some bytes, and which bytes it keeps."""
    clean = _CLEAN[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F) & (data[1:] != 0x97)) + 1
    clean[accented] += 32
    space = clean == 32
    keep = np.ones(len(data), dtype=bool)
    keep[1:] = ~(space[1:] & space[:-1])
    return clean[keep], keep


def grams(data: np.ndarray) -> np.ndarray:
    """All q-grams of some bytes as 64-bit numbers."""
    if len(data) < Q:
        return np.empty(0, dtype=np.uint64)
    return np.ndarray(shape=(len(data) - Q + 1,), dtype="<u8", buffer=np.ascontiguousarray(data).data, strides=(1,))


def _slots(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)


class Items:
    """Q-gram index of benchmark items."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.ids = [i for i, _ in items]
        self.texts = [squeezed(np.frombuffer(t.strip().encode(), dtype=np.uint8))[0] for _, t in items]
        lengths = np.array([len(t) for t in self.texts], dtype=np.int64)
        self.edits = (lengths * EDIT_SHARE).astype(np.int64)
        self.least = lengths - Q + 1 - self.edits * Q
        codes = [grams(t) for t in self.texts]
        every = np.concatenate([*codes, np.empty(0, dtype=np.uint64)])
        order = np.argsort(every, kind="stable")
        self.codes = every[order]
        self.item = np.repeat(np.arange(len(items)), [len(c) for c in codes])[order]
        self.place = np.concatenate([*(np.arange(len(c)) for c in codes), np.empty(0, dtype=np.int64)])[order]
        self.filter = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.filter[_slots(self.codes)] = True
        #: Fewest hits that an occurrence leaves in some stretch, by the stretch's number of blocks.
        self.stretches: dict[int, int] = {}
        for length, edits, least in zip(lengths.tolist(), self.edits.tolist(), self.least.tolist(), strict=True):
            if least > 0:
                blocks = (length + edits) // BLOCK + 2
                step = max(1, 1 << blocks.bit_length() >> 4)
                blocks = -(-blocks // step) * step
                self.stretches[blocks] = min(least, self.stretches.get(blocks, least))

    def promising(self, text: np.ndarray) -> np.ndarray:
        """For each block of a text, whether an item's occurrence may begin in it."""
        hits = np.zeros(-(-len(text) // BLOCK) * BLOCK + BLOCK, dtype=np.uint8)
        codes = grams(text)
        hits[:len(codes)] = self.filter[_slots(codes)]
        total = np.concatenate([[0], np.cumsum(hits.reshape(-1, BLOCK).sum(axis=1, dtype=np.int64))])
        out = np.zeros(len(total) - 1, dtype=bool)
        for blocks, least in self.stretches.items():
            ends = np.minimum(np.arange(len(out)) + blocks, len(out))
            out |= total[ends] - total[:-1] >= least
        return out

    def found(self, text: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(item, first byte, end, edits) of the best occurrence of each item in a text."""
        codes = grams(text)
        at = np.flatnonzero(self.filter[_slots(codes)])
        low, high = (np.searchsorted(self.codes, codes[at], side) for side in ("left", "right"))
        many = high - low
        entry = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        item = self.item[entry]
        diagonal = np.repeat(at, many) - self.place[entry]
        width = self.edits[item] + 1
        band = (diagonal + len(text)) // width
        keys = np.concatenate([band, band - 1]) * len(self.ids) + np.concatenate([item, item])
        keys, counts = np.unique(keys[keys >= 0], return_counts=True)
        best: dict[int, tuple[int, int, int, int]] = {}
        for key in keys[counts >= np.maximum(1, self.least[keys % len(self.ids)])].tolist():
            k = key % len(self.ids)
            if self.least[k] > 0:
                start = key // len(self.ids) * (int(self.edits[k]) + 1) - len(text)
                hit = aligned(self.texts[k], text, start, 2 * int(self.edits[k]) + 2, int(self.edits[k]))
                if hit and (k not in best or hit < best[k][::-1][:2]):
                    best[k] = (k, hit[2], hit[1], hit[0])
        yield from best.values()


def aligned(item: np.ndarray, text: np.ndarray, start: int, width: int, edits: int) -> tuple[int, int, int] | None:
    """(edits, end, first byte) of the best alignment within some diagonals, or None beyond ``edits``.

    Cell ``j`` of row ``i`` compares the item's first ``i`` bytes with text
    ending at ``start + i + j``; the margin leaves room for ``edits`` shifts.
    """
    start, width = start - edits, width + 2 * edits
    exact = text[max(0, start):max(0, start + width + len(item))].tobytes().find(item.tobytes())
    if exact >= 0:
        return 0, max(0, start) + exact + len(item), max(0, start) + exact
    lanes = np.arange(width)
    padded = np.zeros(len(item) + width, dtype=np.int16) - 1
    low, high = max(0, start), min(len(text), start + len(padded))
    padded[low - start:max(low, high) - start] = text[low:max(low, high)]
    far = len(item) + 1
    outside = (start + lanes < 0) | (start + lanes > len(text))
    row, origin = np.where(outside & (start + lanes > len(text)), far, 0), lanes.copy()
    for i, byte in enumerate(item.tolist()):
        changed = row + (padded[i:i + width] != byte)
        skipped = np.append(row[1:] + 1, far)
        from_skip = skipped < changed
        row = np.where(from_skip, skipped, changed)
        origin = np.where(from_skip, np.append(origin[1:], 0), origin)
        level = row - lanes
        lowest = np.minimum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == lowest, lanes, 0))
        row, origin = lowest + lanes, origin[source]
        if row.min() > edits:
            return None
    end = start + len(item) + lanes
    row = np.where((end > len(text)) | (end < 0), far, row)
    j = int(row.argmin())
    return (int(row[j]), int(end[j]), max(0, start + int(origin[j]))) if row[j] <= edits else None


def _finder(items: Items) -> Callable:
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for ids, data, offsets in text_chunks(batch.column(0), batch.column(1)):
                clean, keep = squeezed(data)
                bounds = np.concatenate([[0], np.cumsum(keep)])[offsets]
                seen = np.concatenate([[0], np.cumsum(items.promising(clean))])
                last = (bounds[1:] + BLOCK - 1) // BLOCK
                for k in np.flatnonzero(seen[last] > seen[bounds[:-1] // BLOCK]).tolist():
                    original = np.flatnonzero(keep[offsets[k]:offsets[k + 1]])
                    for item, first, end, edits in items.found(clean[bounds[k]:bounds[k + 1]]):
                        first, end = int(original[first]), int(original[end - 1]) + 1
                        rows.append((ids[k].as_py(), items.ids[item], first, end, edits))
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                      names=["id", "item_id", "first_byte", "end_byte", "edits"])
    return find


def _passes(benchmark: DataFrame, item_column: str, text_column: str) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in passes of at most ``PASS_BYTES``."""
    held, items = 0, []
    for row in benchmark.select(item_column, text_column).dropna().toLocalIterator():
        items.append((row[0], row[1]))
        held += len(row[1].encode())
        if held > PASS_BYTES:
            yield items
            held, items = 0, []
    if items:
        yield items


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it: ``id, item_id, first_byte, end_byte, edits``.

    The span counts UTF-8 bytes of the document's own text; of several
    occurrences the one with the fewest edits, then the earliest is given.
    Items shorter than ``Q`` bytes say too little and are never found, nor
    are null items and null or empty texts.  The benchmark is sent to all
    tasks in passes of bounded size; each pass reads the documents once.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = "id long, item_id long, first_byte long, end_byte long, edits long"
    found = None
    for items in _passes(benchmark, item_column, item_text_column):
        index = Items(items)
        if index.stretches:
            part = rows.mapInArrow(_finder(index), schema)
            found = part if found is None else found.unionByName(part)
    return found if found is not None else docs.sparkSession.createDataFrame([], schema)
