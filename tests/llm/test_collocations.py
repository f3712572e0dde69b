"""Collocations against a plain count of all phrases, on rows made up for the test."""

import random
import re
from collections import Counter, defaultdict

from citypulse.llm import collocations


def brute(rows, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[k:k + n]) for k in range(len(words) - n + 1))
    out = {}
    for lang, own in counts.items():
        total = sum(c for p, c in own.items() if len(p) == 1)
        frequent = {p: c for p, c in own.items() if len(p) > 1 and c >= 10}
        scored = []
        for p, a in frequent.items():
            if any(len(q) == 3 > len(p) and p in (q[:2], q[1:]) and 100 * c >= 50 * a for q, c in frequent.items()):
                continue
            score, k = min((1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out[lang, rank] = (phrase.decode(), -a, left, right, total, -score)
    return out


def test_phrases(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 3000)  # so that counts come from many blocks
    rng = random.Random(6)
    words = ["The", "river", "of", "stone", "Été", "était", "new", "york", "city", "\x1codd", "x" * 40, "a", "b"]
    rows = [("en", None), ("en", ""), (None, "ab cd. " * 30), ("xx", " .,\n"), ("zz", "lone words"), ("en", "long " * 20_000)]
    for _ in range(150):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", "\n"]) for _ in range(rng.randrange(90)))
        rows.append((rng.choice(["en", "fr", None]), text + rng.choice(["", "New  York City."])))
    rows += rows[20:40]
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(3)
    found = {(r.lang, r.rank): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in collocations.collocations(df, top=60).collect()}
    assert found == brute(rows, 60) and len(found) > 100
    assert collocations.collocations(df.limit(0)).count() == 0
