"""Alignment of two tokenizers over a corpus, as Arrow columns.

Texts are encoded by a byte-level BPE and by a piece model.  A block of
documents becomes two lists of tokens, which are flattened; segmented sums of
the tokens' byte lengths give each token's end in its document.  An outer
join on (document, end) then cuts a text wherever a token of either side
ends, so that each row of the join is one overlap of two tokens, a link, and
rows with an end of both sides close a group.

How many documents hold a pair of ids linked is counted per block and summed
by Spark.  Each block then gets back the sums of its own pairs only, by which
its links are judged.
"""

import hashlib
import json
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.stored import stored
from citypulse.llm.text import text_chunks

#: Text bytes aligned at once; a longer single text is aligned on its own.
BLOCK_BYTES = 1 << 19

#: Words encoded at once, and words whose tokens a task remembers for its next blocks.
ENCODED, REMEMBERED = 4096, 100_000

#: Documents of a block in columns, its distinct pairs of linked ids with the number of its documents that hold
#: them, and all links as places in the list of pairs, packed as 32-bit integers.
BLOCK = ("block long, id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
         "groups_sha256 array<string>, pairs array<long>, holders array<long>, links binary")


def byte_level_table() -> dict[str, int]:
    """The byte for which each character of a byte-level vocabulary stands: printable ones for themselves, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


#: How a byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """A byte-level BPE whose ids follow the order of its merges, from its JSON file's text."""

    def __init__(self, definition: str):
        from tiktoken import Encoding

        definition = json.loads(definition)
        table, vocabulary = byte_level_table(), definition["model"]["vocab"]
        special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        ranks = {bytes(table[c] for c in token): k for token, k in vocabulary.items() if token not in special}
        self.tokens = [b""] * (1 + max([*ranks.values(), *special.values()]))
        for token, k in [*ranks.items(), *((t.encode(), k) for t, k in special.items())]:
            self.tokens[k] = token
        self.model = Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.model.encode_ordinary(t) for t in texts]


class PieceTokenizer:
    """A piece model, from its file's bytes; it puts a space before each text, so the one that is there is left out."""

    def __init__(self, definition: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=definition)
        pieces = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        self.tokens = [bytes([int(p[3:5], 16)]) if self.model.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode([t[1:] for t in texts], num_threads=1)


def word_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their tokens: before a space that follows no white space and is not the last byte.

    Neither tokenizer has a token with a space behind another character.
    Characters whose first byte white space has too count as white space.
    """
    cut = np.zeros(len(data), dtype=bool)
    before = data[2:-1]
    cut[3:] = (data[3:] == 0x20) & (before > 0x20) & (before != 0x7F) & (
        (before < 0x80) | ((data[1:-2] != 0xC2) & ~np.isin(data[:-3], (0xE1, 0xE2, 0xE3))))
    cut[offsets[1:] - 1] = False
    cut[offsets[:-1]] = True
    return np.append(np.flatnonzero(cut), len(data))


class Words:
    """Tokens of distinct words (as ``word_cuts`` finds them) on both sides, remembered from block to block."""

    def __init__(self, a: ByteTokenizer, b: PieceTokenizer):
        self.sides = a, b
        self.spelling = [pa.array(side.tokens, pa.binary()) for side in self.sides]
        self.lengths = [np.array([len(t) for t in side.tokens]) for side in self.sides]
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([], pa.binary())
        self.tokens = [pa.array([], pa.list_(pa.int32()))] * 2
        self.right = np.array([], dtype=bool)

    def look_up(self, words: pa.Array) -> np.ndarray:
        """Places of the words in ``tokens`` and in ``right``: whether the bytes of both sides' tokens give the word again."""
        if len(self.known) > REMEMBERED:
            self.forget()
        fresh = words.filter(pc.is_null(pc.index_in(words, value_set=self.known)))
        for k in range(0, len(fresh), ENCODED):
            self._encode(fresh.slice(k, ENCODED))
        self.known = pa.concat_arrays([self.known, fresh])
        return pc.index_in(words, value_set=self.known).to_numpy()

    def _encode(self, words: pa.Array) -> None:
        texts = [w.decode(errors="replace") for w in words.to_pylist()]
        right = np.ones(len(words), dtype=bool)
        for k, side in enumerate(self.sides):
            ids = pa.array(side.encode(texts), pa.list_(pa.int32()))
            spelled = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.spelling[k].take(ids.values)), b"")
            right &= pc.equal(spelled, words).to_numpy(zero_copy_only=False)
            self.tokens[k] = pa.concat_arrays([self.tokens[k], ids])
        self.right = np.concatenate([self.right, right])


def _ends(words: pa.Array, lengths: np.ndarray, doc: np.ndarray, starts: np.ndarray, name: str) -> pa.Table:
    """The tokens of all words (``name``) with their document and the byte at which they end in it."""
    owner, ids = doc[pc.list_parent_indices(words).to_numpy()], words.flatten()
    ends = np.cumsum(lengths[ids.to_numpy()])
    return pa.table({"doc": owner, "end": ends - starts[owner], name: ids})


def _joined(values: pa.Array, ends: np.ndarray, separator: str) -> pa.Array:
    """Strings joined per group; ``ends`` tells where groups end."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), values), separator)


def aligned(words: Words, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray | list]:
    """All of a block's columns but its ids; each text begins with the added space."""
    n = len(offsets) - 1
    cuts = word_cuts(data, offsets)
    found = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
    place = words.look_up(found.dictionary)[found.indices.to_numpy()]
    doc = np.searchsorted(offsets, cuts[:-1], side="right") - 1
    wrong = np.bincount(doc[~words.right[place]], minlength=n) > 0
    wrong |= np.diff(offsets) < 2
    place, doc = place[~wrong[doc]], doc[~wrong[doc]]
    sizes = np.where(wrong, 0, np.diff(offsets))
    starts = np.cumsum(sizes) - sizes
    left, right = (_ends(words.tokens[k].take(pa.array(place)), words.lengths[k], doc, starts, name) for k, name in enumerate("ab"))
    both = left.join(right, ["doc", "end"], join_type="full outer", use_threads=False).sort_by([("doc", "ascending"), ("end", "ascending")])

    owner, at_a, at_b = both["doc"].to_numpy(), both["a"].is_valid().to_numpy(), both["b"].is_valid().to_numpy()
    last = np.flatnonzero(at_a & at_b)
    groups = np.bincount(owner[last], minlength=n)
    spelled = [_joined(side.cast(pa.string()), np.cumsum(at)[last], ",") for side, at in ((left["a"].combine_chunks(), at_a), (right["b"].combine_chunks(), at_b))]
    texts = _joined(pc.binary_join_element_wise(*spelled, "|"), np.cumsum(groups), ";")
    pairs = pc.fill_null_backward(both["a"]).to_numpy().astype(np.int64) << 32 | pc.fill_null_backward(both["b"]).to_numpy()
    coded = pa.array(pairs).dictionary_encode()
    held = pa.table({"doc": owner, "pair": coded.indices}).group_by(["doc", "pair"], use_threads=False).aggregate([])
    held = held.group_by("pair", use_threads=False).aggregate([([], "count_all")]).sort_by("pair")
    return {
        "n_a": np.bincount(left["doc"].to_numpy(), minlength=n), "n_b": np.bincount(right["doc"].to_numpy(), minlength=n), "n_groups": groups,
        "n_links": np.bincount(owner, minlength=n),
        "groups_sha256": [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in texts.to_pylist()],
        "pairs": coded.dictionary, "holders": held["count_all"].combine_chunks(), "links": coded.indices,
    }


def _blocks(definitions) -> Callable:
    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(ByteTokenizer(definitions.value[0]), PieceTokenizer(definitions.value[1]))
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for ids, data, offsets in text_chunks(batch.column(0), batch.column(1), BLOCK_BYTES):
                row = {"block": number, "id": ids.to_pylist()} | aligned(words, np.insert(data, offsets[:-1], 0x20), offsets + np.arange(len(offsets)))
                number += 1
                lists = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v if isinstance(v, pa.Array) else pa.array(v)) for v in list(row.values())[1:-1]]
                yield pa.record_batch([pa.array([row["block"]]), *lists, pa.array([row["links"].to_numpy().tobytes()])], names=list(row))
        # The worker waits for its next task; meanwhile the memory is of use to others.
        words.forget()
        pa.default_memory_pool().release_unused()
    return blocks


def _judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document of a block: sums over its links."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(name)[k].values for name in batch.schema.names if name != "links"}
            sizes = row["n_links"].to_numpy()
            owner, links = np.repeat(np.arange(len(sizes)), sizes), np.frombuffer(batch.column("links")[k].as_buffer(), dtype=np.int32)
            count, best = (np.zeros(len(row["place"]), dtype=np.int64) for _ in range(2))
            count[row["place"].to_numpy()], best[row["place"].to_numpy()] = row["count"].to_numpy(), row["best"].to_numpy()
            sums = [np.zeros(len(sizes), dtype=np.int64) for _ in range(2)]
            for out, value in zip(sums, (best, count), strict=True):
                np.add.at(out, owner, value[links])
            names = ["id", "n_a", "n_b", "n_groups", "n_links"]
            yield pa.record_batch([*(row[x] for x in names), *map(pa.array, sums), row["groups_sha256"]], names=[*names, "n_best", "count_sum", "groups_sha256"])


def align_tokens(docs: DataFrame, byte_tokenizer: str | None = None, piece_tokenizer: str | None = None, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` of every row.

    ``a`` is the byte-level tokenizer (a JSON file), which gets each text with
    a space before it, ``b`` the piece model, which adds that space itself.
    Paths are the driver's own; by default the files are ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.  Strings of
    special tokens in texts are plain text.

    Tokens fall into groups where both sides end at the same byte; the digest
    is of ``a1,a2|b1;a3|b2,b3``, the ids of all groups.  Links are pairs of
    tokens that overlap, ``count_sum`` is the sum, over the links, of the
    number of rows that hold the same pair of ids, and ``n_best`` the number of
    links for which that is the highest of all pairs with the same id of ``a``.
    A text that is null, empty or not given back exactly by both sides has
    no tokens: zeros, and an empty string for the digest.  Repeated rows count
    each time.
    """
    spark = docs.sparkSession
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_tokenizer or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a:
        definition = a.read()
    with open(piece_tokenizer or os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        definitions = spark.sparkContext.broadcast((definition, b.read()))
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    blocks = stored(rows.mapInArrow(_blocks(definitions), BLOCK), "aligned-blocks")

    counts = blocks.select(F.explode(F.arrays_zip("pairs", "holders")).alias("of")).groupBy(F.col("of.pairs").alias("pair")).agg(
        F.sum("of.holders").alias("count"))
    counts = stored(counts.withColumn("a", F.shiftright("pair", 32)), "linked-pairs")
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    judged = counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).cast("int").alias("best"))
    known = blocks.select("block", F.posexplode("pairs").alias("place", "pair")).join(judged, "pair").groupBy("block").agg(
        F.collect_list(F.struct("place", "count", "best")).alias("known"))
    result = blocks.drop("pairs", "holders").join(known, "block", "left").select(
        *(c for c in blocks.columns if c not in ("block", "pairs", "holders")),
        *(F.coalesce(F.col(f"known.{c}"), F.array().cast(f"array<{t}>")).alias(c) for c, t in (("place", "int"), ("count", "long"), ("best", "int"))))
    return result.mapInArrow(_judged, "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
