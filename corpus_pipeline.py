"""The corpus pipeline: from raw documents to a weighted training mix.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, data_dir)``
and returns the documents that it keeps, with all their columns; the last
one returns the mix itself, a row for every copy of a document.  ``run``
writes each stage's result to the cluster's shared folder and passes it on
read back, so that a lost executor costs tasks of one stage only.

Ids may be missing or repeated, so the first stage gives each row a key of its
own, by which all stages tell documents apart.  It is the last column until the
mix, which comes without it.  Documents can have further columns of any name;
the columns added here take names that are free.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm import decontaminate, exact_dedup, language_id, ngram_join, source_mix
from citypulse.llm.stored import stored
from citypulse.sources.tables import read_table


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _chosen(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """The rows of ``docs`` whose key is among the ids of ``rows`` (``left_semi``), or is not (``left_anti``)."""
    ids = rows.select(F.col("id").alias("chosen"))
    return docs.join(ids, docs[docs.columns[-1]] == ids["chosen"], how)


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: without text or letters."""
    # Written before use: computed anew, the keys could differ between the decision and the join.
    docs = stored(docs.withColumn(free_name(docs, "_row"), F.monotonically_increasing_id()), "numbered-documents")
    prototypes = language_id.learn_prototypes(docs)
    found = language_id.identify_language(docs, prototypes, docs.columns[-1])
    return _chosen(docs, found.where(F.col("lang_pred") != language_id.UNKNOWN), "left_semi") if prototypes else docs


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return _chosen(docs, exact_dedup.exact_duplicates(docs, docs.columns[-1]).where("kept"), "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return _chosen(docs, ngram_join.similar_documents(docs, docs.columns[-1]).where("id = component_id"), "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontaminate.benchmark_leaks(docs, read_table(spark, data_dir, "benchmark"), docs.columns[-1])
    return _chosen(docs, leaks, "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: each document as often as its source's weight asks, its copies numbered in the last column, ``copy``."""
    *columns, key = [docs[f"`{c.replace('`', '``')}`"] for c in docs.columns]
    taken = source_mix.mix_sources(docs.select(key.alias("id"), "source", source_mix.word_count(F.col("text")).alias("size")))
    taken = taken.where("copies > 0").select(F.col("id").alias("mixed"), F.sequence(F.lit(1), "copies").alias("numbers"))
    return docs.join(taken, key == taken["mixed"]).select(*columns, F.explode(taken["numbers"]).alias(free_name(docs, "copy")))


STAGES = [
    ("language ID", identify_language),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
