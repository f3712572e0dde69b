"""Licence notices in texts, found through a positional index of rare words.

A template is a notice with a label and a key phrase, which must stand in every
match exactly.  The rarest word of the key phrase (the highest inverse document
frequency) is posted with its place, and so are the notice's rarest other words:
one more than a match may lack, so that each match has at least one of them.  A
file's words vote, each by its own place, for where a notice would begin.  Where
the key phrase's word and another posted word agree, the notice is compared word
by word.  Words added or left out may move the others by ``SHIFT`` places.

How rare words are is counted over all files.

Words are runs of characters outside ``[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]``
after A-Z are lower-cased.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places by which a word may be moved within a notice.
SHIFT = 2
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A notice, the words that must stand in it exactly, and whether it is a plain phrase, whose places are counted."""

    label: str
    text: str
    key: str
    phrase: bool = False


TEMPLATES = (
    Template("mit", "under the mit license", "under the mit license", phrase=True),
    Template("apache-2", "apache license version 2", "apache license version 2", phrase=True),
    Template("cc-by-nc", "cc by nc", "cc by nc", phrase=True),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Template("gpl", "under the terms of the gnu general public license as published by the free software foundation", "gnu general public license"),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Template("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Template("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation", "gnu lesser general public license"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies", "with or without fee"),
    Template("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work", "waived all copyright"),
    Template("epl-2", "made available under the terms of the eclipse public license 2 0", "eclipse public license"),
    Template("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "apache license version 2"),
    Template("mit", "spdx license identifier mit", "spdx license identifier mit"),
    Template("apache-2", "spdx license identifier apache 2 0", "spdx license identifier apache 2"),
    Template("gpl-2", "spdx license identifier gpl 2 0", "spdx license identifier gpl 2"),
    Template("gpl-3", "spdx license identifier gpl 3 0", "spdx license identifier gpl 3"),
    Template("bsd", "spdx license identifier bsd 3 clause", "spdx license identifier bsd"),
)


def words(text: Column) -> Column:
    """The words of a text; none for a null text."""
    return F.coalesce(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"({WORD})"), F.lit(1)), F.array().cast("array<string>"))


def file_frequencies(files: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """Number of files (column ``words``) with each word of the vocabulary."""
    found = files.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).alias("word"))
    return {r.word: r["count"] for r in found.groupBy("word").count().collect()}


def key_place(template: Template) -> int:
    """Where in the template's words its key phrase begins."""
    tokens, key = template.text.split(), template.key.split()
    return next(i for i in range(len(tokens)) if tokens[i:i + len(key)] == key)


def rare_word_index(templates: tuple[Template, ...], frequencies: dict[str, int], coverage: float) -> list[tuple]:
    """``(word, template number, its place, other posted words)`` of each template's key phrase.

    The other words are ``(word, place)`` pairs outside the key phrase, one
    more than a match may lack; none if the notice has too few.
    """
    index = []
    for number, template in enumerate(templates):
        tokens, begin, size = template.text.split(), key_place(template), len(template.key.split())
        order = sorted(range(len(tokens)), key=lambda k, t=tokens: (frequencies.get(t[k], 0), -len(t[k]), k))
        inside = [k for k in order if begin <= k < begin + size]
        others = [k for k in order if k not in inside]
        needed = int((1 - coverage) * len(tokens)) + 1
        index.append((tokens[inside[0]], number, inside[0], [(tokens[k], k) for k in others[:needed]] if len(others) >= needed else []))
    return index


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, id_column: str = "doc_id",
                  text_column: str = "text", coverage: float = 0.75) -> DataFrame:
    """One row per row of ``docs``.

    ``id, n_words``; ``n_base, first_word, last_word, base_labels`` of the
    places where a plain phrase stands (``first_word`` and ``last_word`` are
    the first and last place, null without one); ``labels`` also of longer
    notices of which at least ``coverage`` of the words stand in place;
    ``score`` is the best such share, 0 without any.  Null and empty texts
    have no words.  Ids need not be unique, and an empty table gives none.
    """
    vocabulary = sorted({w for t in templates for w in t.text.split()})
    files = docs.select(F.col(id_column).alias("id"), words(F.col(text_column)).alias("words"))
    index = rare_word_index(templates, file_frequencies(files, vocabulary), coverage)
    longest = max(len(t.text.split()) for t in templates) + SHIFT
    rare = sorted({word for word, *_ in index})

    # Each rare word of a file with the words around it, enough for any template.
    near = F.transform(
        F.filter(F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("word"))), lambda x: x.word.isin(rare)),
        lambda x: F.struct(x.at.alias("at"), x.word.alias("word"), F.greatest(x.at - longest, F.lit(0)).alias("from"),
                           F.slice("words", F.greatest(x.at - longest, F.lit(0)) + 1, 2 * longest + 1).alias("around")))
    near = F.when(F.arrays_overlap("words", F.array(*map(F.lit, rare))), near)

    def places(x: Column, word: str, number: int, k: int, others: list[tuple[str, int]]) -> Column:
        """The template's match at the place that one occurrence votes for, or null."""
        template = templates[number]
        tokens, key = template.text.split(), template.key.split()
        begin = x.at - k

        def standing(posted: list[tuple[str, int]]) -> Column:
            """Those of some ``(word, place)`` pairs that stand about where they should."""
            def stands(p: Column) -> Column:
                first = begin - x["from"] + p.place - SHIFT
                return F.array_contains(F.slice(x.around, F.greatest(first, F.lit(0)) + 1, F.greatest(F.least(first, F.lit(0)) + 2 * SHIFT + 1, F.lit(0))), p.word)
            return F.filter(F.array(*(F.struct(F.lit(w).alias("word"), F.lit(i).alias("place")) for w, i in posted)), stands)

        phrase = F.slice(x.around, F.greatest(begin + key_place(template) - x["from"], F.lit(0)) + 1, len(key)) == F.array(*map(F.lit, key))
        fits = (x.word == word) & (x.at >= k - key_place(template)) & phrase
        same = F.lit(1.0)
        if tokens != key:
            fits = fits & (F.size(standing(others)) > 0) if others else fits
            same = F.size(standing([(w, i) for i, w in enumerate(tokens)])) / len(tokens)
            fits = fits & (same >= coverage)
        return F.when(fits, F.struct(
            F.lit(number).alias("template"), begin.cast("long").alias("begin"), same.alias("same"),
            F.lit(template.label).alias("label"), F.lit(template.phrase).alias("base")))

    found = F.array_distinct(F.flatten(F.transform(
        F.coalesce("near", F.array()), lambda x: F.array_compact(F.array(*(places(x, *entry) for entry in index))))))
    base = F.filter("found", lambda m: m.base)

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m.label))), ",")

    return (
        files.select("id", F.size("words").cast("long").alias("n_words"), near.alias("near"))
        .withColumn("found", found).withColumn("base", base)
        .select("id", "n_words", F.size("base").cast("long").alias("n_base"),
                F.array_min(F.transform("base", lambda m: m.begin)).alias("first_word"),
                F.array_max(F.transform("base", lambda m: m.begin)).alias("last_word"),
                labels(F.col("base")).alias("base_labels"), labels(F.col("found")).alias("labels"),
                F.coalesce(F.array_max(F.transform("found", lambda m: m.same)), F.lit(0.0)).alias("score"))
    )
