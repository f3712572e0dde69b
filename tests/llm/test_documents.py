"""Operators on documents against brute-force versions on small rows made up for the tests."""

import hashlib
import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from citypulse.llm import context_mixing, decontaminate, exact_dedup, language_id, license_scan, ngram_join, source_mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, lang string, id string"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Random texts, near and exact copies, and odd rows: null, empty, blank, one word, very long."""
    rng = random.Random(3)
    words = ["river", "stone", "Été", "light", "under", "mit", "the", "license", "house", "of", "cc", "by", "nc", "éclair"]
    out = [None, "", " \n\t ", "alone", "Alone", "released under the MIT License.", "x " * 30_000]
    for _ in range(40):
        text = [rng.choice(words) + str(rng.randrange(40)) for _ in range(rng.randrange(1, 120))]
        out.append(" ".join(text))
        for _ in range(rng.randrange(4)):
            near = list(text)
            near[rng.randrange(len(near))] = "changed"
            out += [" ".join(near), "\n".join(text) + " "]
    return [(i * 7 % 1009, t, rng.choice(["a", "b", "c", None]), "en", "clash") for i, t in enumerate(out)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def test_exact_duplicates(docs, rows):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    got = {r.id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert got == want


def test_trie_spills_and_keeps_every_text():
    rng = random.Random(5)
    texts = [bytes(rng.choices(b"ab", k=rng.randrange(12))) for _ in range(3000)]
    entries = [(hashlib.sha256(t).digest()[:8] + t, (-1, n, 1)) for n, t in enumerate(texts)]
    got = {k[8:]: (row, size) for k, (_, row, size) in exact_dedup.distinct(iter(entries), budget=20_000)}
    assert got == {t: (texts.index(t), n) for t, n in Counter(texts).items()}


def test_similar_documents(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall(lower(text))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    low = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    got = {r.id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs).collect()}
    assert got == {i: (len(s), low[i]) for i, s in sets.items()}


def test_mix_comes_near_its_targets(docs, spark):
    sized = docs.selectExpr("doc_id AS id", "source", "length(text) AS size").fillna(0, ["size"])
    mix = source_mix.mix_sources(sized).toPandas()
    assert len(mix) == docs.count() and (mix.taken == mix.copies * mix["size"]).all() and mix.copies.max() <= 2
    for _, own in mix.groupby("source", dropna=False):
        assert abs(own.taken.sum() - own.target.iloc[0]) <= own["size"].max() / 2 + 1e-6
    assert math.isclose(mix.groupby("source", dropna=False).target.first().sum(), 1.5 * mix["size"].sum())
    again = source_mix.mix_sources(sized.repartition(3)).toPandas()
    assert dict(zip(mix.id, mix.copies, strict=True)) == dict(zip(again.id, again.copies, strict=True))


def test_rounding_keeps_expectations():
    sizes, parts = np.array([5, 3, 8, 2]), np.array([0.3, 0.6, 0.5, 0.9])
    total = np.zeros(4)
    for seed in range(4000):
        p = parts.copy()
        source_mix.pivot(sizes, p, np.random.default_rng(seed))
        assert math.isclose((p * sizes).sum(), (parts * sizes).sum())
        total += p
    assert np.allclose(total / 4000, parts, atol=0.03)


def test_leaks_are_found_with_edits(spark):
    rng = random.Random(11)
    item = " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(20))
    other = " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60))
    edited = item[:40] + "ZZ" + item[41:]
    texts = {1: f"{other} {item} {other}", 2: f"{other}\n\n{edited.upper()}", 3: other, 4: None, 5: "", 6: item[:60] + other}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item), (8, "tiny"), (7, None)], "item_id long, text string")
    found = {(r.id, r.item_id): r for r in decontaminate.benchmark_leaks(docs, benchmark).collect()}
    assert set(found) == {(1, 9), (2, 9)} and found[1, 9].edits == 0 and 0 < found[2, 9].edits <= 2
    assert texts[1].encode()[found[1, 9].first_byte:found[1, 9].end_byte].decode() == item
    assert decontaminate.benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_language_of_held_out_texts(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    test = language_id.fold("doc_id", 4) == 2
    found = language_id.identify_language(docs.where(test), language_id.learn_prototypes(docs.where(~test)))
    right = [r.lang == r.lang_pred for r in found.join(docs, found.id == docs.doc_id).collect()]
    assert sum(right) >= 0.97 * len(right)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3!")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language_id.identify_language(odd, {"en": [1.0] * language_id.DIMENSIONS}).collect()} == {("und", 0.0)}


def test_license_phrases(docs, rows):
    got = {r.id: r for r in license_scan.scan_licenses(docs).collect()}
    phrases = {t.label: t.text.split() for t in license_scan.TEMPLATES if t.phrase}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        at = [(k, label) for label, p in phrases.items() for k in range(len(words)) if words[k:k + len(p)] == p]
        r = got[i]
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(at), ",".join(sorted({x for _, x in at})))
        assert (r.first_word, r.last_word) == ((min(at)[0], max(at)[0]) if at else (None, None))


def test_notice_without_its_rarest_words(spark):
    # No file holds "foundation" or "software"; 13 of the notice's 16 words stand in place.
    notice = "Under the terms of the GNU General Public License as published by the FSF."
    texts = [notice, f"some words first. {notice}", notice.replace("GNU General", "GNU Lesser")]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [(r.labels, r.score) for r in found.orderBy("id").collect()] == [("gpl", 13 / 16), ("gpl", 13 / 16), ("", 0.0)]


def test_notices_with_words_added_and_left_out(spark):
    texts = {
        "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
        "// SPDX-License-Identifier: MIT": "mit",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided"
        " that the above copyright notice and this permission notice appear in all copies.": "isc",
        "Made available under the terms of the new Eclipse Public License 2.0": "epl-2",
        "The Eclipse Public License is one of many.": "",
        "with or without fee": "",
    }
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.labels for r in found.orderBy("id").collect()] == list(texts.values())


def test_scores(docs, rows):
    training = {i: zlib.crc32(str(i).encode()) % 3 != 0 for i, *_ in rows}
    counts = Counter(w for i, t, *_ in rows if training[i] for w in [*WORD.findall(lower(t)), None])
    total, kinds = sum(counts.values()), len(counts)
    got = context_mixing.score_documents(docs.select(F.col("doc_id").alias("id"), "text", (language_id.fold("doc_id", 3) != 0).alias("training")))
    got = {r.id: r for r in got.collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        tokens = [*WORD.findall(lower(text)), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in tokens)
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    assert all(r.score <= 0 for r in got.values())
    long_texts = [r.bits_per_byte for r in got.values() if r.n_tokens > 20]
    assert got[rows[6][0]].bits_per_byte == min(long_texts) < 8 / 4  # one word over and over


def scores(df):
    return {r.id: r for r in context_mixing.score_documents(df).collect()}


def test_word_order_counts_and_layout_does_not(spark, medium_dir):
    texts = spark.read.parquet(f"{medium_dir}/documents.parquet").selectExpr("doc_id AS id", "text", "doc_id % 5 > 0 AS training")
    # Texts that nothing was learnt from, with the same words in another order.
    mixed = "array_sort(transform(split(text, ' '), (w, i) -> struct(xxhash64(w, i) AS h, w)))"
    shuffled = texts.where("NOT training AND length(text) > 400").selectExpr(
        "-1 - id AS id", f"array_join(transform({mixed}, x -> x.w), ' ') AS text", "training")
    both = texts.union(shuffled)
    one, other = scores(both.repartition(1)), scores(both.repartition(7))
    assert len(one) == both.count()
    assert all(math.isclose(r.score, other[i].score, rel_tol=1e-9) for i, r in one.items())
    pairs = [(r.score, one[-1 - i].score) for i, r in one.items() if i < 0]
    assert len(pairs) > 50 and sum(a < b for a, b in pairs) > 0.8 * len(pairs)


def test_mixing_learns_from_every_training_text(spark, monkeypatch):
    """Texts made up for the test: every byte and end of the training texts counts, none of the other text."""
    learnt = []
    monkeypatch.setattr(context_mixing.Mixer, "learn", lambda self, cells, often: learnt.append(int(often.sum())))
    rows = [(k, f"t{k % 7} is", True) for k in range(500)] + [(500, "held out", False)]
    assert context_mixing.score_documents(spark.createDataFrame(rows, "id long, text string, training boolean")).count() == 501
    assert learnt == [500 * (len("t0 is") + 1) * 8]


def test_contexts_take_little_memory():
    """Words made up for the test; numpy reports to tracemalloc what its arrays take."""
    rng = np.random.default_rng(1)
    words = [bytes(rng.integers(97, 123, k % 9 + 2, dtype=np.uint8)) for k in range(30_000)]
    data = np.frombuffer(b" ".join(words[k] for k in (rng.random(300_000) ** 3 * len(words)).astype(int)), dtype=np.uint8)
    tracemalloc.start()
    try:
        found = context_mixing.find_contexts(data, np.array([0, len(data)]), 8)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found.often[found.pair].sum() == 300_000
    assert peak < 16 * len(data)


def test_distinct_hashes_that_differ_in_low_bits_only():
    values = np.array([7, 3, 7, 1, 1 << 63, 3], dtype=np.uint64)
    kinds, first, which = context_mixing._distinct(values)
    assert kinds.tolist() == [1, 3, 7, 1 << 63]
    assert (first.tolist(), which.tolist()) == ([3, 1, 0, 4], [2, 1, 2, 0, 3, 1])


def test_only_contexts_that_stand_elsewhere_are_worked_out(monkeypatch):
    """Answers equal plain counts; words made up for the test, most of which occur once."""
    text = b" ".join(b"%d" % (k * k * 7919) for k in range(300)) + b" the cat and the cow and the car"
    block = pa.record_batch([[0], [True], [[0]], [[0]], [[len(text)]], [pa.compress(text, "zstd", asbytes=True)]],
                            names=["block", "training", "rows", "ids", "ends", "text"])
    asked, worked, log = list(context_mixing._ask(1)([block])), [], np.log
    monkeypatch.setattr(np, "log", lambda x: worked.append(np.size(x)) or log(x))
    answers = pa.Table.from_batches(list(context_mixing._answer(asked)))
    guesses, seen, _ = context_mixing._answered(answers)

    found = context_mixing.find_contexts(np.frombuffer(text, np.uint8), np.array([0, len(text)]), 1)
    items = list(zip(found.keys.tolist(), found.often.tolist(), strict=True))
    counts = Counter()
    for key, often in items:
        counts.update({(k, key >> 8 - k): often for k in range(9)})
    for (key, _), said, often in zip(items, guesses.view(np.int8).reshape(-1, 8).tolist(), seen.tolist(), strict=True):
        left = [max(counts[k, key >> 8 - k] - 1, 0) for k in range(9)]
        assert said == [round(max(-32, min(32, 4 * math.log((b + 0.05) / (a - b + 0.05))))) for a, b in zip(left, left[1:], strict=False)]
        assert often == sum(left[0] >= x for x in (1, 2, 8))
    assert sum(worked) == 8 * sum(counts[0, key >> 8] > 1 for key, _ in items) < 8 * len(items)


def test_scores_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(context_mixing, "BLOCK_BYTES", 1000)
    rows = [(1, "a b", True)] * 3 + [(None, "a", True), (2, None, None), (3, "", True), (4, "one two three " * 1000, True), (5, "x" * 5000, False)]
    got = context_mixing.score_documents(spark.createDataFrame(rows, "id long, text string, training boolean")).collect()
    assert sorted((r.id or 0, r.n_tokens) for r in got) == [(0, 2), (1, 3), (1, 3), (1, 3), (2, 1), (3, 1), (4, 3001), (5, 2)]
    assert {r.train_tokens for r in got} == {3 * 3 + 2 + 1 + 3001}


def test_empty_tables(docs):
    none = docs.limit(0)
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert ngram_join.similar_documents(none).count() == 0
    assert source_mix.mix_sources(none.selectExpr("doc_id AS id", "source", "1 AS size")).count() == 0
    assert license_scan.scan_licenses(none).count() == 0
    assert language_id.learn_prototypes(none) == {}
    assert context_mixing.score_documents(none.selectExpr("doc_id AS id", "text", "true AS training")).count() == 0


def test_word_frequencies_cover_all_files(spark, monkeypatch):
    """Texts made up for the test."""
    seen, index = {}, license_scan.rare_word_index

    def watched(templates, frequencies, coverage):
        seen.update(frequencies)
        return index(templates, frequencies, coverage)

    monkeypatch.setattr(license_scan, "rare_word_index", watched)
    license_scan.scan_licenses(spark.range(2500).select(F.col("id").alias("doc_id"), F.lit("a mozilla page").alias("text")))
    assert seen == {"a": 2500, "mozilla": 2500}
