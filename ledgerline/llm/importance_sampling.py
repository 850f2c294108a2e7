"""Documents drawn so that their words resemble those of a target collection: importance resampling.

Words are hashed to buckets. A bucket's gain tells how much more often the target uses it than all documents do, and a
document's weight is the sum of the gains of its words. Random noise is added to each weight (Gumbel noise, so taking
the highest sums draws without replacement in proportion to the exponential weights). The lowest sum that is still
drawn is found by bisection: each job counts the rows above some thresholds in a written table of two numbers a row,
so nothing is sorted but the rows drawn.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.hashing import chunks
from ledgerline.llm.tables import SharedTables
from ledgerline.operators.sequencing import global_sequence

BUCKETS = 10_000
#: Thresholds that one job counts at; the range left shrinks to one in so many and one more.
CUTS = 15
#: Bytes of words (0-9, a-z and everything beyond ASCII) stay, A-Z become lower case and all others spaces.
TO_WORDS = bytes(c if chr(c).isdigit() or 97 <= c <= 122 or c > 127 else 32 for c in bytes(range(256)).lower())


def bucketed(texts: list[bytes], longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all features in order, how many features each text has, and how many words."""
    features: list[bytes] = []
    n_features, n_words = np.empty(len(texts), np.int64), np.empty(len(texts), np.int64)
    for i, text in enumerate(texts):
        words, before = text.translate(TO_WORDS).split(), len(features)
        features += words
        for width in range(2, longest + 1):
            features += map(b" ".join, zip(*(words[at:] for at in range(width))))
        n_features[i], n_words[i] = len(features) - before, len(words)
    if not features:
        return np.empty(0, np.int64), n_features, n_words
    places, distinct = pd.factorize(np.array(features, dtype=object))
    return np.fromiter((zlib.crc32(x) % BUCKETS for x in distinct), np.int64, len(distinct))[places], n_features, n_words


def bucket_counts(texts: DataFrame, longest: int) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in chunks(batch["text"].to_pylist()):
                counts += np.bincount(bucketed(part, longest)[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], ["bucket", "times"])

    found = texts.select("text").mapInArrow(count, "bucket long, times long").groupBy("bucket").agg(F.sum("times"))
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, times in found.collect():  # at most BUCKETS rows
        counts[bucket] = times
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that in the documents, rounded down."""
    ratio = ((target + 1.0) * (documents.sum() + BUCKETS)) / ((documents + 1.0) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigher(gains: np.ndarray, longest: int):
    """A function for mapInArrow: each document's number of features and of words, and its weight."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for part in chunks(batch["text"].to_pylist()):
                buckets, n_features, n_words = bucketed(part, longest)
                sums = np.concatenate([[0], np.cumsum(gains[buckets])])
                ends = np.cumsum(n_features)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(part)), pa.array(n_features), pa.array(n_words),
                     pa.array(sums[ends] - sums[ends - n_features])], ["doc_id", "n_features", "n_words", "weight"])
                first += len(part)

    return weigh


def least_reaching(rows: DataFrame, value: Column, wanted: int) -> int:
    """The least whole number that ``wanted`` of the rows' values (long, not null) don't exceed."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        cuts = sorted({low + (high - low) * i // (CUTS + 1) for i in range(CUTS + 1)})
        counts = rows.agg(*[F.count_if(value <= cut) for cut in cuts]).first()
        reached = [cut for cut, count in zip(cuts, counts) if count >= wanted]
        low = max([low, *(cut + 1 for cut, count in zip(cuts, counts) if count < wanted)])
        high = min([high, *reached])
    return low


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
              seed: int = 2024) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_features, weight, score and rank, all long.

    Features are all runs of 1 to ``longest`` words. ``percent`` of the documents with ``least_words`` words or more
    are drawn, the highest scores first and smaller doc_ids first among equals; rank numbers them from 1 and is null
    for all others. Null texts have no words and weight 0. A row without a doc_id is drawn like one with the smallest.
    Rows that repeat a doc_id are rows of their own. An empty target makes rare words count. Only doc_id and text of
    ``docs`` and text of ``target`` are read.
    """
    shared = SharedTables(docs.sparkSession, "importance-sampling")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    gains = bucket_gains(bucket_counts(texts, longest), bucket_counts(target, longest))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    scores = shared.write(
        texts.mapInArrow(weigher(gains, longest), "doc_id long, n_features long, n_words long, weight long")
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "scores")
    enough, key = F.col("n_words") >= least_words, F.coalesce("doc_id", F.lit(-(2**63)))
    able = scores.where(enough)
    wanted = able.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scores.select(*columns, F.lit(None).cast("long").alias("rank"))
    last = -least_reaching(able, -F.col("score"), wanted)
    tied = able.where(F.col("score") == last)
    last_id = least_reaching(tied, key, wanted - able.where(F.col("score") > last).count())
    drawn = enough & ((F.col("score") > last) | (F.col("score") == last) & (key <= last_id))
    ranked = global_sequence(scores.where(drawn).select(columns), [F.desc("score"), F.asc_nulls_first("doc_id")], "rank")
    # Rows that repeat the last doc_id drawn may be more than are wanted.
    rank = F.when(F.col("rank") <= wanted, F.col("rank"))
    return ranked.select(*columns, rank.alias("rank")).unionByName(
        scores.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))
