"""The corpus pipeline on a small folder of documents made up for the test."""

import random
from collections import Counter

import corpus_pipeline


def test_repeated_rows_and_missing_ids(spark, tmp_path):
    rng = random.Random(8)

    def text():
        return " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(40))

    repeated, same_id, nameless, plain = text(), [text(), text()], [text(), text()], [text() for _ in range(10)]
    rows = [(1, repeated)] * 6 + [(2, t) for t in same_id] + [(None, t) for t in nameless] + [(10 + i, t) for i, t in enumerate(plain)]
    rows = [(i, t, "web", "en") for i, t in [*rows, (None, None), (3, "")]]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, text()), (2, plain[0])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), name.replace(" ", "-"))
    assert Counter(r.text for r in docs.collect()) == Counter([repeated, *same_id, *nameless, *plain[1:]])

    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert mix.columns == ["doc_id", "text", "source", "lang", "copy"]
    taken = Counter((r.text, r.copy) for r in mix.collect())
    assert taken and set(taken.values()) == {1} and max(copy for _, copy in taken) <= 2


def test_columns_of_any_name(spark, tmp_path):
    names = ["copies", "copy", "kept_id", "_row", "id", "size", "chosen", "mixed", "numbers", "a.b", "Copy_"]
    rng = random.Random(9)
    rows = [(i, " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(40)), "web", "en", *(f"{n} {i}" for n in names)) for i in range(12)]
    schema = "doc_id long, text string, source string, lang string, " + ", ".join(f"`{n}` string" for n in names)
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "too short")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert mix.columns == ["doc_id", "text", "source", "lang", *names, "copy__"]
    assert {tuple(r)[:-1] for r in mix.collect()} == set(rows)
