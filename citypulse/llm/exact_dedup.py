"""Exact duplicates by full text, found in compressed radix tries.

Texts are compared without ``[\\x20\\x09-\\x0D]``.  Rows are dealt to owners
by length and content hash, so equal texts meet in one partition.  An owner
inserts whole byte strings into a Patricia trie whose terminal nodes keep the
preferred row (most code points in the original text, then smallest id) and
the number of rows.  Every map task first merges its own copies in such a
trie, so that a text with millions of copies is sent once per task.  A trie
that outgrows its memory moves its largest subtree to a scratch file and
continues with that file afterwards.
"""

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text one trie holds before it gives away subtrees.
TRIE_BYTES = 64 << 20
#: Bytes of text per batch sent on.
BATCH_BYTES = 4 << 20
NODE_BYTES = 300
HASH_BYTES = 8

SPACES = b" \t\n\v\f\r"
CLASS_FIELDS = "length long, hash long, text binary, points long, id long, size long"


def common_length(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def merged(a: tuple | None, b: tuple) -> tuple:
    """Terminal value of two entries with equal text: (-code points, id, rows)."""
    return b if a is None else (*min(a[:2], b[:2]), a[2] + b[2])


class Trie:
    """A compressed radix trie; a node is [edge, children by first byte, terminal value]."""

    def __init__(self) -> None:
        self.root: list = [b"", {}, None]
        self.held: dict[int | None, int] = {}

    def add(self, key: bytes, value: tuple) -> None:
        node, at, first = self.root, 0, key[0] if key else None
        while at < len(key):
            child = node[1].get(key[at])
            if child is None:
                node[1][key[at]] = [key[at:], {}, value]
                self.held[first] = self.held.get(first, 0) + len(key) - at + NODE_BYTES
                return
            edge = child[0]
            if not key.startswith(edge, at):
                shared = common_length(edge, key[at:at + len(edge)])
                fork = [edge[:shared], {edge[shared]: child}, None]
                child[0] = edge[shared:]
                node[1][key[at]] = child = fork
                self.held[first] += NODE_BYTES
            at += len(child[0])
            node = child
        node[2] = merged(node[2], value)

    def take(self, first: int | None = None) -> Iterator[tuple[bytes, tuple]]:
        """Remove and yield all entries, or those of the subtree at byte ``first``."""
        if first is None:
            stack, self.root, self.held = [(b"", self.root)], [b"", {}, None], {}
        else:
            stack = [(b"", self.root[1].pop(first))]
            del self.held[first]
        while stack:
            before, (edge, children, value) = stack.pop()
            key = before + edge
            if value is not None:
                yield key, value
            stack += [(key, child) for child in children.values()]


def _unpickled(file) -> Iterator[tuple[bytes, tuple]]:
    file.seek(0)
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def distinct(entries: Iterable[tuple[bytes, tuple]], budget: int = TRIE_BYTES, depth: int = 0) -> Iterator[tuple[bytes, tuple]]:
    """Each distinct key once, with its merged value.

    Keys start with their content hash, so subtrees are even, and all keys of
    one call share their first ``depth`` bytes.  Beyond
    ``budget`` bytes the largest subtree goes to a scratch file and is merged
    on its own, one byte deeper, at the end.
    """
    trie, spilled, prefix = Trie(), {}, b""
    for key, value in entries:
        prefix, rest = key[:depth], key[depth:]
        if depth < HASH_BYTES and rest[0] in spilled:
            pickle.dump((key, value), spilled[rest[0]])
            continue
        trie.add(rest, value)
        if depth < HASH_BYTES and sum(trie.held.values()) > budget:
            first = max(trie.held, key=trie.held.get)
            spilled[first] = tempfile.TemporaryFile()
            for tail, kept in trie.take(first):
                pickle.dump((prefix + tail, kept), spilled[first])
    yield from ((prefix + tail, value) for tail, value in trie.take())
    for file in spilled.values():
        with file:
            yield from distinct(_unpickled(file), budget, depth + 1)


def _squeezed(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, str, bytes]]:
    """(id, text, text without spaces) of every row."""
    for batch in batches:
        for row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            yield row, text or "", (text or "").encode().translate(None, SPACES)


def _keys(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bytes, tuple]]:
    for row, text, squeezed in _squeezed(batches):
        if row is not None:
            yield hashlib.sha256(squeezed).digest()[:HASH_BYTES] + squeezed, (-len(text), row, 1)


def _sent(entries: Iterable[tuple[bytes, tuple]]) -> Iterator[pa.RecordBatch]:
    rows, held = [], 0
    for key, (points, row, size) in entries:
        text = key[HASH_BYTES:]
        rows.append((len(text), int.from_bytes(key[:HASH_BYTES], "big", signed=True), text, -points, row, size))
        held += len(text) + NODE_BYTES
        if held > BATCH_BYTES:
            yield _batch(rows)
            rows, held = [], 0
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                           names=["length", "hash", "text", "points", "id", "size"])


def _map_side(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the copies within one task; a full trie is sent on and started anew."""
    trie = Trie()
    for key, value in _keys(batches):
        trie.add(key, value)
        if sum(trie.held.values()) > TRIE_BYTES:
            yield from _sent(trie.take())
    yield from _sent(trie.take())


def _owners(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct text of the partition: its digest, preferred row and size."""
    def entries():
        for batch in batches:
            hashes, texts, points, ids, sizes = (batch.column(k).to_pylist() for k in (1, 2, 3, 4, 5))
            for h, text, p, row, size in zip(hashes, texts, points, ids, sizes, strict=True):
                yield h.to_bytes(HASH_BYTES, "big", signed=True) + text, (-p, row, size)

    rows = []
    for key, (_, row, size) in distinct(entries()):
        rows.append((hashlib.sha256(key[HASH_BYTES:]).digest(), row, size))
        if len(rows) == 10_000:
            yield _classes(rows)
            rows = []
    if rows:
        yield _classes(rows)


def _classes(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.binary(), pa.int64(), pa.int64())
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                           names=["digest", "keep_id", "group_size"])


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = (hashlib.sha256(squeezed).digest() for _, _, squeezed in _squeezed([batch]))
        yield pa.record_batch([batch.column(0), pa.array(texts, pa.binary())], names=["id", "digest"])


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the row that stays of all rows with an equal text; a null
    text counts as empty.  Ids are long and expected to be unique: rows that
    repeat an id share its decision and each count in ``group_size``.  A row
    without an id forms no group: its ``keep_id`` is null or another row's,
    and it is not kept.  An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    classes = (
        rows.mapInArrow(_map_side, CLASS_FIELDS)
        .repartition("length", "hash")
        .mapInArrow(_owners, "digest binary, keep_id long, group_size long")
    )
    return rows.mapInArrow(_digests, "id long, digest binary").join(classes, "digest", "left").select(
        "id", "keep_id", F.coalesce("group_size", F.lit(0)).alias("group_size"),
        F.coalesce(F.col("id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
