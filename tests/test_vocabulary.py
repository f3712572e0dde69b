"""Vocabulary tables of any size against trying every term on every text."""

import json
import random
from citypulse.operators.vocabulary import first_terms


def test_many_terms_with_priorities(spark):
    rng = random.Random(12)
    letters = "上海路abé\U0001f600 　"

    def text(longest):
        return "".join(rng.choices(letters, k=rng.randrange(longest)))

    terms = {"上海" + text(9) if rng.random() < 0.5 else text(8): rng.randrange(50) for _ in range(5000)}
    texts = [text(40) for _ in range(120)] + ["", "上", "no such term"]
    vocabulary = spark.createDataFrame([*((t, p, t[::-1]) for t, p in terms.items()), (None, 0, "none")], "term string, priority int, more string")
    found = first_terms(spark.createDataFrame([(t,) for t in [*texts, *texts, None]], "text string"), vocabulary)
    want = {}
    for t in texts:
        held = [(p, term.encode(), term) for term, p in terms.items() if term and term in t]
        if held:
            want[t] = (min(held)[2], min(held)[0], min(held)[2][::-1])
    rows = found.collect()
    assert {r.text: (r.term, r.priority, r.more) for r in rows} == want and len(rows) == len(want) > 50
