"""Phrases whose words occur together more often than apart, mined from sorted count streams.

1. A first pass over the texts counts word n-grams by hash only, to find
   which may be frequent; a bit map of fixed size remembers them.  It can
   let rare n-grams through, never lose a frequent one.
2. A second pass writes those n-grams out with their counts per block of
   text, and their exact counts over the corpus form one stream per length.
3. Each stream is put in prefix order and in suffix order and merged there
   with the stream of phrases one word shorter.  The first merge gives the
   counts of a phrase's beginnings, the second those of its endings, and
   read the other way both give each phrase's most frequent extension.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.llm.stored import stored
from citypulse.llm.text import mix, run_hashes, text_chunks

#: Bits of the map of n-grams that may be frequent: 16 MB, whatever the corpus.  A full map costs time, not results.
MAP_BITS = 27

#: Text bytes counted at once.
BLOCK_BYTES = 8 << 20

_ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_ENDS_WORD = _ENDS_PIECE | np.isin(np.arange(256), list(b" \t"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Block:
    """The words of some texts and the hashes of their n-grams."""

    def __init__(self, langs: pa.Array, data: np.ndarray, offsets: np.ndarray):
        self.text = np.zeros(len(data) + 8, dtype=np.uint8)
        self.text[:len(data)] = _LOWER[data]
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = ~_ENDS_WORD[data]
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[offsets] = True
        self.starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        self.ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        cut[:-1] |= _ENDS_PIECE[data]
        self.piece = np.cumsum(cut, dtype=np.int32)[self.starts]
        coded = langs.dictionary_encode()
        self.langs = coded.dictionary
        self.lang = np.repeat(coded.indices.to_numpy(), np.diff(np.searchsorted(self.starts, offsets)))

    def ngrams(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(length, first words, hashes) of all n-grams within pieces; equal phrases of two languages differ."""
        words = run_hashes(self.text, self.starts, self.ends - self.starts)
        salts = run_hashes(*_joined(self.langs))
        first, hashes = np.arange(len(words)), mix(words + salts[self.lang])
        for n in range(1, longest + 1):
            if n > 1:
                whole = first + n - 1 < len(words)
                whole[whole] = self.piece[first[whole]] == self.piece[first[whole] + n - 1]
                first = first[whole]
                hashes = mix(hashes[whole] * np.uint64(5) + words[first + n - 1])
            yield n, first, hashes

    def phrases(self, first: np.ndarray, n: int) -> pa.Array:
        """The ``n`` words from each of the given ones on, joined by spaces."""
        edges = np.stack([self.starts, self.ends], axis=1).ravel().astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), max(0, len(edges) - 1), [None, pa.py_buffer(edges), pa.py_buffer(self.text)])
        return pc.binary_join_element_wise(*(words.take(pa.array(2 * (first + k))) for k in range(n)), b" ")


def _joined(values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, starts and lengths of some strings."""
    texts = [v.encode() for v in values.to_pylist()]
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    return np.frombuffer(b"".join(texts) + bytes(8), dtype=np.uint8), np.cumsum(lengths) - lengths, lengths


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for chunk in text_chunks(batch.column(0), batch.column(1), BLOCK_BYTES):
            yield Block(*chunk)


def _hashed(longest: int) -> Callable:
    """The first 56 bits of each n-gram's hash, followed by its count in a block of text, 255 at most."""
    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            for _, _, hashes in block.ngrams(longest):
                found, often = np.unique(hashes >> np.uint64(8), return_counts=True)
                packed = found << np.uint64(8) | np.minimum(often, 255).astype(np.uint64)
                yield pa.record_batch([pa.array(packed.view(np.int64))], names=["packed"])
    return hashed


def frequent_map(texts: DataFrame, longest: int, least: int) -> np.ndarray:
    """Bit map of the hashes of all n-grams that occur ``least`` times or more."""
    counts = texts.mapInArrow(_hashed(longest), "packed long").select(
        F.shiftrightunsigned("packed", 8).alias("hash"), F.col("packed").bitwiseAND(255).alias("many"))
    frequent = counts.repartition("hash").groupBy("hash").agg(F.sum("many").alias("many")).where(F.col("many") >= min(least, 255))
    place = frequent.select(F.shiftrightunsigned("hash", 56 - MAP_BITS).alias("place"))
    words = place.select(F.shiftright("place", 6).alias("word"), F.expr("shiftleft(1L, CAST(place & 63 AS INT))").alias("bits"))
    found = words.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(1 << (MAP_BITS - 6), dtype=np.int64)
    out[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return out.view(np.uint64)


def _counted(longest: int, frequent) -> Callable:
    """Counts, per block of text, of the n-grams in the map, and of all words as the phrase of no words."""
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = frequent.value
        for block in _blocks(batches):
            totals = np.bincount(block.lang, minlength=len(block.langs))
            yield pa.record_batch(
                [block.langs, pa.array(np.zeros(len(totals), np.int32)), pa.array([b""] * len(totals), pa.binary()), pa.array(totals)],
                names=["lang", "n", "phrase", "many"])
            for n, first, hashes in block.ngrams(longest):
                place = hashes >> np.uint64(64 - MAP_BITS)
                some = (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
                _, one, often = np.unique(hashes[some], return_index=True, return_counts=True)
                first = first[some][one]
                yield pa.record_batch(
                    [block.langs.take(pa.array(block.lang[first])), pa.array(np.full(len(first), n, np.int32)), block.phrases(first, n), pa.array(often)],
                    names=["lang", "n", "phrase", "many"])
    return counted


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang, n, phrase, a``: phrases of ``n`` words that occur ``a >= least`` times; with ``n = 0`` all words of a language."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_map(docs, longest, least))
    counts = docs.mapInArrow(_counted(longest, frequent), "lang string, n int, phrase binary, many long")
    return counts.groupBy("lang", "n", "phrase").agg(F.sum("many").alias("a")).where((F.col("a") >= least) | (F.col("n") == 0)).select(
        "lang", "n", F.col("phrase").cast("string").alias("phrase"), "a")


def _shorter(n: int, side: int) -> Column:
    """A phrase of ``n`` words without its last word (``side`` 1) or its first (-1)."""
    return F.substring_index("phrase", " ", side * (n - 1))


def _uncontained(phrases: DataFrame, longer: DataFrame, percent: int) -> DataFrame:
    """The phrases that no phrase with one word more holds at least ``percent`` percent as often.

    A phrase with several words more is no more frequent than one of these.
    """
    holders = longer.select("lang", F.col("head").alias("phrase"), F.col("a").alias("held")).union(longer.select("lang", "tail", "a"))
    most = holders.groupBy("lang", "phrase").agg(F.max("held").alias("held"))
    return phrases.join(most.hint("merge"), ["lang", "phrase"], "left").where(
        F.col("held").isNull() | (100 * F.col("held") < percent * F.col("a"))).select(*phrases.columns)


def collocations(docs: DataFrame, lang_column: str = "lang", text_column: str = "text", longest: int = 3, least: int = 10,
                 contained: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line ends,
    and into words at spaces and tabs.  A phrase has 2 to ``longest`` words of
    one piece and occurs ``a >= least`` times in its language; ``n`` counts
    all words of the language.  Cut after some word, its parts occur ``l`` and
    ``r`` times, and the cut with the lowest ``a * a / (l * r)`` gives the
    score, in millionths.  A phrase is dropped if a longer one that holds it
    occurs at least ``contained`` percent as often.  Ties of the score go to
    the more frequent phrase, then to the first in byte order.

    Null texts are empty, and a null language is ``und``.  Repeated rows count
    each time.  Counts are exact but for collisions of 64-bit hashes within
    a block of text, for up to 10^15 occurrences of a phrase.
    """
    docs = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    counts = stored(phrase_counts(docs, longest, least), "phrase-counts")
    none = F.array().cast("array<long>")
    shorter = counts.where("n = 1").select("lang", "phrase", "a", none.alias("heads"), none.alias("tails"))
    kept = []
    for n in range(2, longest + 1):
        # Frequencies of all beginnings (heads[k]: k + 1 words) and of what is left after them (tails[k]).
        begin = shorter.select("lang", F.col("phrase").alias("head"), F.concat("heads", F.array("a")).alias("heads"))
        end = shorter.select("lang", F.col("phrase").alias("tail"), F.concat(F.array("a"), "tails").alias("tails"))
        stream = counts.where(F.col("n") == n).select("lang", "phrase", "a", _shorter(n, 1).alias("head"), _shorter(n, -1).alias("tail"))
        stream = stored(stream.join(begin.hint("merge"), ["lang", "head"]).join(end.hint("merge"), ["lang", "tail"]), f"phrases-{n}")
        if n > 2:
            kept.append(_uncontained(shorter, stream, contained))
        shorter = stream.select(*shorter.columns)
    every = reduce(DataFrame.union, [*kept, shorter])
    exact = "CAST({} AS DECIMAL(19, 0))"
    cuts = (f"transform(heads, (l, k) -> struct((1000000 * {exact.format('a')} * {exact.format('a')}) div "
            f"({exact.format('l')} * {exact.format('tails[k]')}) AS score, k, l, tails[k] AS r))")
    scored = every.withColumn("cut", F.array_min(F.expr(cuts))).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    ranked = scored.selectExpr("*", "row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank").where(F.col("rank") <= top)
    words = counts.where("n = 0").select("lang", F.col("a").alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
