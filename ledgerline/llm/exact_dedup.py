"""Exact duplicates: a tree merge of sorted digest runs.

Every input partition forms a run of text digests. Neighbouring runs merge, ``fan_in`` at a time, in rounds, until
one run is left; it is itself spread over the cluster by digest. Each merge keeps the smallest identifier of a
digest and adds up its rows, so a text that makes up a third of the table costs one entry per run, never one task.
Two entries merge only when the SHA-256 digest, the length and a second hash of their texts all agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import SharedTables

TEXT_KEYS = ["digest", "bytes", "second_hash"]


def normal_text(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null as empty."""
    # Single spaces, the usual case, don't match and so aren't rewritten.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")


def merged_runs(runs: DataFrame, n_runs: int, fan_in: int) -> DataFrame:
    """Merge ``runs`` (run, text keys, first, copies) into one: the smallest ``first`` and all copies of each text."""
    while n_runs > 1:
        runs = (runs.withColumn("run", F.floor(F.col("run") / fan_in))
                .groupBy("run", *TEXT_KEYS).agg(F.min("first").alias("first"), F.sum("copies").alias("copies")))
        n_runs = -(-n_runs // fan_in)
    return runs.drop("run")


def find_copies(docs: DataFrame, fan_in: int = 16) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after white space is normalised; a null text is an empty one. Of equal
    texts the row with the smallest doc_id stays, a null doc_id counting as the largest. Rows that repeat both
    doc_id and text stay once. Other columns are not read. An empty table gives no rows.
    """
    shared = SharedTables(docs.sparkSession, "exact-dedup")
    text = docs.select("doc_id", normal_text(F.col("text")).alias("text"))
    digests = shared.write(text.select(
        "doc_id", F.sha2("text", 256).alias("digest"), F.octet_length("text").alias("bytes"),
        F.xxhash64("text").alias("second_hash"), F.spark_partition_id().alias("run"),
        F.monotonically_increasing_id().alias("row")), "digests")
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    runs = digests.groupBy("run", *TEXT_KEYS).agg(F.min(first).alias("first"), F.count("*").alias("copies"))
    n_runs = digests.agg(F.max("run")).first()[0] or 0
    texts = shared.write(merged_runs(runs, n_runs + 1, fan_in), "texts")
    return digests.join(texts, TEXT_KEYS).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, fan_in: int = 16) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    found = SharedTables(docs.sparkSession, "first-copies").write(find_copies(docs, fan_in), "found")
    first = found.where("kept").select(F.col("doc_id").alias("first_id"), F.col("text_sha256").alias("first_text"))
    left = docs.join(first, docs["doc_id"].eqNullSafe(first["first_id"])
                     & (F.sha2(normal_text(docs["text"]), 256) == first["first_text"]), "left_semi")
    repeated = found.where(~F.col("kept") & F.col("doc_id").eqNullSafe(F.col("keep_id")))
    if repeated.isEmpty():
        return left
    # Some rows repeat an identifier and its text; the join above keeps them all.
    text = F.sha2(normal_text(F.col("text")), 256)
    name = "text digest of " + " ".join(docs.columns)
    return left.withColumn(name, text).dropDuplicates(["doc_id", name]).drop(name)
