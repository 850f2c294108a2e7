"""Samples of labelled documents that classifiers learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(text, label) of up to ``most`` documents that ``labels`` (doc_id and ``label``, 0 or 1) covers.

    The choice follows a hash of doc_id, so it is random with respect to the texts and the same in every run. Rows
    without a doc_id or a label of 0 or 1 are left out.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
              .select(F.col("doc_id").alias("chosen_id"), "label"))
    # At most ``most`` rows of two numbers, so their size is bounded.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen_id")).select(
        F.coalesce("text", F.lit("")).alias("text"), "label")
