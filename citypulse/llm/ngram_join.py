"""Set-similarity join on word n-grams by vertical partitioning.

Two documents link when the Jaccard similarity of their sets of word n-grams
reaches a threshold.  The order of all n-grams (by hash) is cut into
fragments, and every fragment is handled on its own:

1. Each fragment counts in how many documents its n-grams occur, and per
   document how many of them it shares with any other.  Summed over the
   fragments this leaves only documents that share enough of their n-grams
   to have a link at all; their n-grams are then ordered from rare to common.
2. A linked pair must share an n-gram early in both orders, at places that
   the sizes of the two sets bound.  Each such n-gram pairs its documents
   with its first document only; documents that link to the same one are
   known to be connected.
3. Pairs are formed beyond that only between documents not yet connected, so
   a large group of copies never forms all its pairs, and no link between
   different groups is missed.

The overlap of a pair is counted per fragment of the order and summed.
Documents with equal sets are represented by one of them throughout.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.llm.packed import PACKED, dealt, received
from citypulse.llm.stored import stored
from citypulse.llm.text import mix, text_chunks, word_hashes, word_ngrams
from citypulse.operators.graph import connected_components

#: Fragments in which the overlap of a pair is counted.
OVERLAP_FRAGMENTS = 4

def _scatter(n: int, fragments: int) -> Callable:
    """Deal every document's n-grams to their fragments, and its set size to one of them."""
    def scatter(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data, offsets in text_chunks(batch.column(0), batch.column(1)):
                ids = ids.to_numpy(zero_copy_only=False).astype("<i8")
                sets = word_ngrams(*word_hashes(data, offsets), n)
                sizes = np.array([len(s) for s in sets], dtype="<i8")
                ngrams = np.concatenate(sets)
                fragment = ((ngrams >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int64)
                # N-grams are sorted within a document, so each of its fragments is one run.
                runs = np.flatnonzero(np.diff(np.repeat(np.arange(len(ids)), sizes) * fragments + fragment, prepend=-1))
                owner = np.searchsorted(np.cumsum(sizes), runs, side="right")
                yield dealt(
                    np.concatenate([ids % fragments, fragment[runs]]), fragments, np.concatenate([ids, ids[owner]]),
                    np.concatenate([sizes, np.full(len(runs), -1)]),
                    np.concatenate([np.zeros(len(ids), np.int64), np.diff(np.append(runs, len(ngrams)))]),
                    np.empty(0, np.int64), ngrams.view(np.int64))
    return scatter


def _shared(parts: int) -> Callable:
    """Send on, to the partitions of their documents, the n-grams of a fragment that occur in two documents or more."""
    def shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, counts, _, ngrams = received(batches)
        if not len(ids):
            return
        order = np.argsort(ngrams)
        starts = np.flatnonzero(np.diff(ngrams[order], prepend=ngrams[order[:1]] - 1))
        lengths = np.diff(np.append(starts, len(ngrams)))
        often = np.empty(len(ngrams), dtype=np.int64)
        often[order] = np.repeat(lengths, lengths)
        keep = often > 1
        counts = np.bincount(np.repeat(np.arange(len(ids)), counts)[keep], minlength=len(ids))
        some = (counts > 0) | (sizes >= 0)
        yield dealt((mix(ids.view(np.uint64)) % np.uint64(parts))[some], parts, ids[some], sizes[some], counts[some],
                     often[keep], ngrams[keep])
    return shared


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(values))


def _assembled(percent: int) -> Callable:
    """One row per document of a partition: set size and, if it can have a link, its shared n-grams from rare to common."""
    def assemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, n, have, often, ngrams = received(batches)
        docs, place = np.unique(ids, return_inverse=True)
        sizes = np.zeros(len(docs), dtype=np.int64)
        np.maximum.at(sizes, place, n)
        shared = np.bincount(place, weights=have, minlength=len(docs))
        able = (sizes > 0) & (shared * 100 >= sizes * percent)
        owner = np.repeat(place, have)
        keep = able[owner]
        owner, ngrams, often = owner[keep], ngrams[keep], often[keep]
        order = np.lexsort((ngrams, often, owner))
        owner, ngrams = owner[order], ngrams[order]
        fresh = np.ones(len(owner), dtype=bool)
        fresh[1:] = (owner[1:] != owner[:-1]) | (ngrams[1:] != ngrams[:-1])
        lengths = np.bincount(owner[fresh], minlength=len(docs))
        yield pa.record_batch([pa.array(docs), pa.array(sizes), _lists(ngrams[fresh], lengths)], names=["id", "n", "ngrams"])
    return assemble


def shared_ngrams(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``id, n, ngrams`` of every document (``id, text``): set size, and its shared n-grams if it can have a link."""
    fragments = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        docs.mapInArrow(_scatter(n, fragments), PACKED)
        .repartitionById(fragments, F.col("part"))
        .mapInArrow(_shared(fragments), PACKED)
        .repartitionById(fragments, F.col("part"))
        .mapInArrow(_assembled(percent), "id long, n long, ngrams array<long>")
    )


def _may_link(percent: int) -> Column:
    """Whether two sets can reach the threshold when an n-gram found in both is their first common one."""
    both = F.col("a.n") + F.col("b.n")
    return (100 + percent) * F.least("a.rest", "b.rest") >= percent * both


def _pairs(a: DataFrame, b: DataFrame, more: Column, percent: int) -> DataFrame:
    return (
        a.alias("a").join(b.alias("b"), (F.col("a.ngram") == F.col("b.ngram")) & (F.col("a.id") != F.col("b.id")) & more & _may_link(percent))
        .select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()
    )


def _fragment(k: int) -> Column:
    """A document's n-grams in one fragment of the order."""
    return F.filter("ngrams", lambda g: F.pmod(F.shiftright(g, 40), F.lit(OVERLAP_FRAGMENTS)) == k)


def links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a, b``) whose sets reach the threshold; overlaps are counted per fragment and summed."""
    parts = sets.select("id", "n", F.posexplode(F.array(*map(_fragment, range(OVERLAP_FRAGMENTS)))).alias("fragment", "part"))
    left = parts.select(F.col("id").alias("a"), F.col("n").alias("size_a"), "fragment", F.col("part").alias("part_a"))
    right = parts.select(F.col("id").alias("b"), F.col("n").alias("size_b"), "fragment", F.col("part").alias("part_b"))
    return (
        pairs.join(left, "a").join(right, ["b", "fragment"])
        .groupBy("a", "b", "size_a", "size_b")
        .agg(F.sum(F.size(F.array_intersect("part_a", "part_b"))).alias("common"))
        .where((100 + percent) * F.col("common") >= percent * (F.col("size_a") + F.col("size_b")))
        .select("a", "b")
    )


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", n: int = 5,
                      percent: int = 75) -> DataFrame:
    """``id, n_shingles, component_id`` of every document with an id.

    ``component_id`` is the smallest id reachable through links of Jaccard
    similarity ``percent / 100`` or more, the document's own included.  A
    text with fewer than ``n`` words is one n-gram; a null text or one
    without words has none and links with nothing.  Ids are long; rows that
    repeat an id count as one document with all their n-grams.  Similarities
    are exact but for collisions of 64-bit hashes.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    every = stored(shared_ngrams(docs, n, percent), "join-sets")
    able = every.where(F.size("ngrams") > 0)

    # Equal sets: all n-grams are shared, and the digests agree.
    digest = F.sha2(F.array_join(F.array_sort("ngrams"), ",").cast("binary"), 256)
    digests = stored(able.where("size(ngrams) = n").select("id", digest.alias("digest")), "join-digests")
    first = digests.groupBy("digest").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last")
    copies = digests.join(stored(first, "join-first"), "digest").where("id != b").select(F.col("id").alias("a"), "b")
    copies = stored(copies, "join-copies")
    sets = able.join(copies, able.id == copies.a, "left_anti")

    # N-grams early enough to be the first one that a linked pair has in common.
    alone = F.col("n") - F.size("ngrams")
    early = F.floor(F.col("n") * (100 - percent) / 100) + 1 - alone
    early_ngrams = stored(
        sets.select("id", "n", alone.alias("alone"), F.posexplode(F.slice("ngrams", 1, early.cast("int"))).alias("at", "ngram"))
        .select("id", "n", "ngram", (F.col("n") - F.col("alone") - F.col("at")).alias("rest")), "join-early")
    heads = early_ngrams.groupBy("ngram").agg(F.min(F.struct("id", "n", "rest")).alias("head"), F.count(F.lit(1)).alias("many"))
    heads = stored(heads.where("many > 1").select("ngram", "head.*"), "join-heads")
    near_first = stored(links(_pairs(early_ngrams, heads, F.lit(True), percent), sets, percent), "join-links")

    # The rest: pairs of documents not known to be connected, where one is outside the n-gram's main group.
    group = near_first.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("head"))
    grouped = early_ngrams.join(group, "id", "left").withColumn("head", F.coalesce("head", "id"))
    mains = (
        grouped.groupBy("ngram", "head").agg(F.count(F.lit(1)).alias("many"))
        .groupBy("ngram").agg(F.max(F.struct("many", "head")).alias("main"), F.count(F.lit(1)).alias("groups"))
        .where("groups > 1").select("ngram", F.col("main.head").alias("main"))
    )
    split = stored(grouped.join(stored(mains, "join-mains"), "ngram"), "join-split")
    others = _pairs(split.where("head != main"), split, F.col("a.head") != F.col("b.head"), percent)
    edges = copies.union(near_first).union(links(others, sets, percent))
    components = connected_components(edges)
    return every.select("id", "n").join(components, "id", "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
