"""Global order and running totals without a single-partition window.

A window with no partition key moves every row into one task. These helpers
get the same answers from distributed steps instead:

* ``global_sequence`` numbers rows 1..N in a total order: a range-partitioned
  sort (which splits a hot key across tasks), per-task counts, a prefix sum
  over the small table of counts, and a join back.
* ``running_sum`` adds up values in sequence order, optionally per key: rows
  fall into fixed-width sequence blocks, each block is summed, block totals
  are accumulated over the small table of blocks, and the in-block running
  sum is added. A key that holds a large share of the rows is thereby spread
  over many blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage

BLOCK_ROWS = 100_000
_LOW_BITS = (1 << 33) - 1


def global_sequence(df: DataFrame, order: list[Column], name: str = "seq",
                    spark: SparkSession | None = None, label: str = "sequence") -> DataFrame:
    """``df`` with ``name`` = 1..N following ``order``, which must be a total order.

    The sorted rows are materialised before numbering so that the partition
    layout, and hence every number, is fixed even if a task is rerun.
    """
    spark = spark or df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    tagged = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .withColumn("_mono", F.monotonically_increasing_id()))
    tagged = cut_lineage(tagged, spark, label)
    tagged = tagged.withColumn("_pid", F.shiftright("_mono", 33)).withColumn(
        "_pos", F.col("_mono").bitwiseAND(F.lit(_LOW_BITS)))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_pos") + 1).cast("bigint"))
            .drop("_pid", "_pos", "_off", "_mono"))


def running_sum(df: DataFrame, seq: str, values: dict[str, Column], key: str | None = None,
                inclusive: bool = True, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add, for each output name in ``values``, the sum of that value over rows
    with a smaller ``seq`` (and, with ``inclusive``, the same ``seq``), within
    ``key`` when given.

    ``seq`` is a whole number; rows may share a ``seq`` (lines of one order).
    """
    keys = [key] if key else []
    base = df.withColumn("_block", F.floor(F.col(seq) / F.lit(block_rows)).cast("bigint"))
    for name, v in values.items():
        base = base.withColumn(f"_v_{name}", v)
    frame = (Window.partitionBy(*keys, "_block").orderBy(F.col(seq))
             .rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    inner = base
    for name in values:
        inner = inner.withColumn(f"_in_{name}", F.sum(f"_v_{name}").over(frame))
    block_totals = base.groupBy(*keys, "_block").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = block_totals.select(*keys, "_block", *[F.sum(f"_t_{n}").over(before).alias(f"_o_{n}")
                                                           for n in values])
    out = inner.join(block_offsets, [*keys, "_block"], "left")
    for name in values:
        zero = F.lit(0).cast(base.schema[f"_v_{name}"].dataType)
        out = out.withColumn(name, F.coalesce(F.col(f"_o_{name}"), zero) + F.coalesce(F.col(f"_in_{name}"), zero))
    return out.drop("_block", *[c for n in values for c in (f"_v_{n}", f"_in_{n}", f"_o_{n}")])
