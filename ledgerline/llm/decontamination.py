"""Benchmark items inside documents: containment search by size-partitioned MinHash sketches.

Benchmark items are short and documents long, so their resemblance says little; what counts is the share of an
item's word shingles that a document contains. Items are partitioned by size, and each keeps the shingles with the
smallest hashes: as many as its partition needs for at least one of them to be in every document that contains the
wanted share. Documents meet only these sketches. An exact comparison of shingle texts then settles each document
that holds a sketched shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import SharedTables


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits, so that punctuation, case and spacing don't hide a passage."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles(table: DataFrame, key: str, width: int, as_text: bool) -> DataFrame:
    """(``key``, shingle) for each place of ``width`` words in the words of ``table``; as text or as its hash."""
    last = F.size("words") - width
    at = table.select(key, "words", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("at"))
    parts = [F.col("words")[F.col("at") + i] for i in range(width)]
    return at.select(key, (F.concat_ws(" ", *parts) if as_text else F.xxhash64(*parts)).alias("shingle"))


def sketch(item_shingles: DataFrame, containment: float) -> DataFrame:
    """The smallest hashes of each item (item, shingle), enough for its size partition.

    A document with the share ``containment`` of n shingles lacks at most (1 - containment) * n of them, so one more
    can't all be missing. Partitions double in size; the largest n of an item's partition decides.
    """
    by_hash = Window.partitionBy("item").orderBy("shingle")
    largest = F.pow(2, F.floor(F.log2("item_shingles")) + 1) - 1
    return (item_shingles.withColumn("rank", F.row_number().over(by_hash))
            .where(F.col("rank") <= F.floor(largest * (1 - containment) + 1e-9) + 1).select("item", "shingle"))


def find_passages(docs: DataFrame, benchmark: DataFrame, containment: float = 0.8, width: int = 5) -> DataFrame:
    """Pairs of a document and a benchmark item (item_id, text) of whose shingles it contains ``containment`` or more.

    Returns doc_id, item_id, shared_shingles, item_shingles and containment, one row per pair. Items with fewer than
    ``width`` words count as one shingle of all their words; items and documents without words match nothing. Rows
    that share a doc_id, null included, count as one document, as do benchmark rows that share an item_id. Benchmark
    rows without an item_id are one item for each sequence of words. Only the columns named here are read.
    """
    shared = SharedTables(docs.sparkSession, "decontamination")
    unnamed = F.when(F.col("item_id").isNull(), F.sha2(F.concat_ws(" ", "words"), 256))
    items = (benchmark.select("item_id", words_of(F.col("text")).alias("words"))
             .select(F.struct("item_id", unnamed.alias("unnamed")).alias("item"), "words")
             .withColumn("width", F.least(F.size("words"), F.lit(width))).where("width > 0"))
    items = shared.write(items, "items")
    words = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    found = None
    for (size,) in sorted(items.select("width").distinct().collect()):  # at most ``width`` values
        same_size = items.where(F.col("width") == size)
        texts = shingles(same_size, "item", size, as_text=True).distinct()
        counted = texts.groupBy("item").agg(F.count("*").alias("item_shingles"))
        hashed = shingles(same_size, "item", size, as_text=False).distinct().join(counted, "item")
        sketches = shared.write(sketch(hashed, containment), f"sketches-{size}")
        near = shingles(words, "doc_id", size, as_text=False).join(sketches, "shingle")
        near = shared.write(near.select(F.col("doc_id").alias("near_id")).distinct(), f"near-{size}")
        likely = docs.join(near, docs["doc_id"].eqNullSafe(near["near_id"]), "left_semi")
        likely = likely.select("doc_id", words_of(F.col("text")).alias("words"))
        texts = shared.write(texts.join(counted, "item"), f"shingles-{size}")
        pairs = (shingles(likely, "doc_id", size, as_text=True).join(texts, "shingle").distinct()
                 .groupBy("doc_id", "item", "item_shingles").agg(F.count("*").alias("shared_shingles"))
                 .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
                 .where(F.col("containment") >= containment))
        found = pairs if found is None else found.unionByName(pairs)
    if found is None:
        empty = "doc_id long, item_id long, shared_shingles long, item_shingles long, containment double"
        return docs.sparkSession.createDataFrame([], empty)
    return found.select("doc_id", "item.item_id", "shared_shingles", "item_shingles", "containment")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, containment: float = 0.8, width: int = 5) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item, all columns unchanged."""
    found = find_passages(docs, benchmark, containment, width).select(F.col("doc_id").alias("found_id")).distinct()
    found = SharedTables(docs.sparkSession, "contaminated").write(found, "found")
    return docs.join(found, docs["doc_id"].eqNullSafe(found["found_id"]), "left_anti")
