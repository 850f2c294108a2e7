"""The text operators applied to the tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (decontamination, exact_dedup, importance_sampling, jaccard_join, language_id, language_model,
                            packing, quality, secret_scan, sharding, toxicity, vector_codes, vector_graph)
from ledgerline.llm.language_model import remainder
from ledgerline.llm.tables import read_table


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontamination.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. Of each three documents one, on average, is held out of the labels learned from."""
    docs, held_out = read_table(spark, folder, "documents"), remainder(F.col("doc_id"), 3) == 1
    labels = read_table(spark, folder, "labels").where(~held_out)
    return _judged(toxicity.score_toxicity(docs, docs, labels), held_out)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document. Of each four documents one, on average, is held out of the labels learned from."""
    docs, held_out = read_table(spark, folder, "documents"), remainder(F.col("doc_id"), 4) == 2
    labels = read_table(spark, folder, "labels").where(~held_out)
    return _judged(quality.score_quality(docs, docs, labels), held_out)


def _judged(scores: DataFrame, held_out) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their word triples, directly or through others."""
    return jaccard_join.find_near_copies(read_table(spark, folder, "documents"), width=3, percent=90).drop("first")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document by a language model that learns from nine tenths of them."""
    held_out = remainder(F.col("doc_id"), 10) == 0
    scores = language_model.score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page."""
    return language_id.identify_languages(read_table(spark, folder, "pages"), read_table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.find_secrets(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of equal row counts and the same mixture of sources."""
    placed = sharding.assign_shards(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts and which of each group stays."""
    return exact_dedup.find_copies(read_table(spark, folder, "documents"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more, directly or through others."""
    return vector_graph.find_near_vectors(read_table(spark, folder, "embeddings"))


def vector_codes_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a code of 16 bytes."""
    return vector_codes.compress(read_table(spark, folder, "embeddings"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the benchmark."""
    return importance_sampling.draw_like(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
