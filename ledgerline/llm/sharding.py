"""Shards that all hold the same mixture of sources: proportional stratified interleaving.

The rows of each source are shuffled by a seeded hash and ranked. Sorting all rows by fractional rank, (rank + a seeded
share of 1) / rows of the source, interleaves the sources in proportion, and cutting that order into equal runs gives
every shard its share of every source. The seeded share spreads many small sources over all shards. Ranks come from counts of small buckets of the hash, so neither a source that holds a
third of all rows nor the order as a whole is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import SharedTables

BUCKET_ROWS = 10_000


def _ranked(rows: DataFrame, keys: list[str], bucket: Column, order: list[str], name: str) -> DataFrame:
    """``rows`` with their rank from 0 among equal ``keys``; ``bucket`` must rise with ``order``."""
    rows = rows.withColumn("bucket", bucket)
    counts = rows.groupBy(*keys, "bucket").agg(F.count("*").alias("in_bucket"))
    before = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*[F.col(k).alias(f"start_{k}") for k in keys], F.col("bucket").alias("at"),
                           F.coalesce(F.sum("in_bucket").over(before), F.lit(0)).alias("before"))
    same = F.col("bucket") == F.col("at")
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"start_{key}"))
    within = F.row_number().over(Window.partitionBy(*keys, "bucket").orderBy(*order)) - 1
    return (rows.withColumn("within", within).join(starts, same)
            .withColumn(name, F.col("before") + F.col("within"))
            .drop("bucket", "within", "at", "before", "in_bucket", *[f"start_{k}" for k in keys]))


def assign_shards(docs: DataFrame, n_shards: int = 16, seed: int = 17) -> DataFrame:
    """One row per row of ``docs``: doc_id, size, text_crc32, source, shard (0 to ``n_shards`` - 1) and slot in it.

    Shards differ by one row at most, and so do each source's rows in them but for rounding where sources meet.
    size is the UTF-8 length of the text plus 1; a null text is empty. A null source is a source of its own. Rows
    that repeat a doc_id keep a place each. Columns other than doc_id, text and source are not read; without a
    source column all rows are one source. With fewer rows than shards the last shards stay empty.
    """
    shared = SharedTables(docs.sparkSession, "sharding")
    text = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    source = F.col("source").cast("string") if "source" in docs.columns else F.lit("")
    rows = shared.write(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        source.alias("source"), F.monotonically_increasing_id().alias("row"))
        .withColumn("mixed", F.xxhash64(F.lit(seed), F.coalesce("doc_id", "row"))), "rows")
    n = rows.count()
    buckets = n // BUCKET_ROWS + 1
    sizes = rows.groupBy("source").agg(F.count("*").alias("of_source")).withColumnRenamed("source", "named")
    rows = rows.join(sizes, rows["source"].eqNullSafe(sizes["named"])).drop("named")
    share = F.col("mixed") / F.lit(2.0 ** 64) + 0.5
    ranked = _ranked(rows, ["source"], F.floor(share * buckets), ["mixed", "row"], "rank")
    # Below 1, so that the next row's fraction is larger.
    within = F.shiftrightunsigned(F.xxhash64("mixed"), 12) / F.lit(2.0 ** 52)
    ranked = shared.write(ranked.withColumn("fraction", (F.col("rank") + within) / F.col("of_source")), "ranked")
    placed = _ranked(ranked.withColumn("all", F.lit(0)), ["all"], F.floor(F.col("fraction") * buckets),
                     ["fraction", "mixed", "row"], "place")
    # The first place p of shard s is the least with p * n_shards >= s * n.
    shard = F.expr(f"(place * {n_shards}) div {max(n, 1)}")
    start = F.expr(f"(shard * {n} + {n_shards - 1}) div {n_shards}")
    return (placed.withColumn("shard", shard).withColumn("slot", F.col("place") - start)
            .select("doc_id", "size", "text_crc32", "source", F.col("shard").cast("int"), "slot"))


def write_shards(docs: DataFrame, path: str, n_shards: int = 16, seed: int = 17) -> None:
    """Write ``docs`` to ``path`` as one folder per shard, in slot order. Needs unique doc_ids."""
    places = assign_shards(docs, n_shards, seed).select(F.col("doc_id").alias("placed_id"), "shard", "slot")
    (docs.join(places, docs["doc_id"].eqNullSafe(places["placed_id"])).drop("placed_id")
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
