"""Queries over the tables of a folder; each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm import (
    collocations, context_mixing, decontaminate, exact_dedup, language_id, lattice_join, license_scan, ngram_join, source_mix,
    token_alignment,
)
from citypulse.sources.tables import read_table


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return ngram_join.similar_documents(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def source_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix takes from every document."""
    docs = read_table(spark, data_dir, "documents").select(
        F.col("doc_id").alias("id"), "source", source_mix.word_count(F.col("text")).alias("size"))
    return source_mix.mix_sources(docs).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "copies")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays for every document, by equal text."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their spans."""
    return decontaminate.benchmark_leaks(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three of four crc32 folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = language_id.fold("doc_id", 4) == 2
    prototypes = language_id.learn_prototypes(docs.where(~held_out))
    found = language_id.identify_language(docs, prototypes).withColumnRenamed("id", "doc_id")
    return found.withColumn("held_out", held_out).select("doc_id", "held_out", "lang_pred", "score")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document, learnt from nine of ten crc32 folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = language_id.fold("doc_id", 10) == 0
    found = context_mixing.score_documents(docs.select(F.col("doc_id").alias("id"), "text", (~held_out).alias("training")))
    return found.withColumnRenamed("id", "doc_id").withColumn("held_out", held_out)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding with a cosine of 0.9 or more to another."""
    return lattice_join.similar_vectors(read_table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token groups and links of two tokenizers in every document."""
    return token_alignment.align_tokens(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
