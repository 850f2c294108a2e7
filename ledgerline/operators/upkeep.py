"""Upkeep of the ledger: fold old entries into totals and correct misspelt item names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ledger import COUNTED_LEDGER_SQL, _as_of_lit, signed_units

#: Runs of white space, non-breaking and other Unicode spaces included.
SPACES = "[\\t-\\r \u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"


def compact_entries(counted: DataFrame, cutoff) -> DataFrame:
    """Counted entries with those up to ``cutoff`` folded into one row per item name and type.

    Stock, cash, valuation and sales as of ``cutoff`` or later come out the same from these rows. The folded rows' ids
    follow from their group and the date, so a rerun gives the same ones. ``entry_count`` says how many entries a row
    stands for.
    """
    old = F.col("entry_date") <= _as_of_lit(cutoff)
    group = F.to_json(F.struct("item_name", "transaction_type", "entry_date"))
    folded = (counted.where(old).groupBy("item_name", "transaction_type")
              .agg(F.sum("units").alias("units"), F.sum("price").alias("price"), F.count("*").alias("entry_count"))
              .withColumn("entry_date", _as_of_lit(cutoff)).withColumn("id", F.concat(F.lit("carried-"), F.md5(group))))
    return folded.unionByName(counted.where(~old).withColumn("entry_count", F.lit(1).cast("bigint"))).select(
        "id", "item_name", "transaction_type", "units", F.col("price").cast("decimal(38,2)").alias("price"),
        "entry_date", "entry_count")


def _plain(name: str) -> Column:
    return F.btrim(F.lower(F.regexp_replace(name, SPACES, " ")))


def misspelt_names(ledger: DataFrame, counted: DataFrame, inventory: DataFrame) -> DataFrame:
    """Ledger names that miss one stocked item only by case or white space, with what counts under them.

    Names that could mean several stocked items are left alone.
    """
    stocked = inventory.select("item_name", _plain("item_name").alias("plain"))
    single = stocked.groupBy("plain").agg(F.min("item_name").alias("item_name"), F.count("*").alias("n")).where("n = 1")
    unknown = (ledger.select("item_name").where("item_name is not null").distinct()
               .join(stocked, "item_name", "left_anti").select(F.col("item_name").alias("ledger_name"),
                                                                _plain("item_name").alias("plain")))
    entries = counted.groupBy(F.col("item_name").alias("ledger_name")).agg(
        F.count("*").alias("entry_count"), F.sum(signed_units()).alias("net_units"))
    return unknown.join(single, "plain").join(entries, "ledger_name", "left").select(
        "ledger_name", "item_name", F.coalesce("entry_count", F.lit(0)).cast("bigint").alias("entry_count"),
        F.coalesce("net_units", F.lit(0)).cast("bigint").alias("net_units"))


def correct_names(ledger: DataFrame, names: DataFrame) -> DataFrame:
    """Every ledger row, with the item names that ``names`` lists replaced."""
    names = names.select("ledger_name", F.col("item_name").alias("_right"))
    return (ledger.join(names, F.col("item_name") == F.col("ledger_name"), "left")
            .withColumn("item_name", F.coalesce("_right", "item_name")).select(ledger.columns))


COMPACT_LEDGER_SQL = "WITH " + COUNTED_LEDGER_SQL + r"""
SELECT item_name, transaction_type, sum(units)::BIGINT AS units, sum(price)::DECIMAL(38,2) AS price,
  DATE '2026-06-30' AS entry_date, count(*)::BIGINT AS entry_count
FROM counted WHERE entry_date <= DATE '2026-06-30' GROUP BY item_name, transaction_type
UNION ALL
SELECT item_name, transaction_type, units, price, entry_date, 1 FROM counted WHERE entry_date > DATE '2026-06-30'
"""

MISSPELT_NAMES_SQL = "WITH " + COUNTED_LEDGER_SQL + rf""",
stocked AS (SELECT item_name, trim(lower(regexp_replace(item_name, '{SPACES}', ' ', 'g'))) AS plain FROM inventory),
single AS (SELECT plain, min(item_name) AS item_name FROM stocked GROUP BY plain HAVING count(*) = 1),
missing AS (
  SELECT DISTINCT item_name AS ledger_name, trim(lower(regexp_replace(item_name, '{SPACES}', ' ', 'g'))) AS plain
  FROM ledger WHERE item_name IS NOT NULL AND item_name NOT IN (SELECT item_name FROM inventory))
SELECT ledger_name, s.item_name,
  (SELECT count(*) FROM counted c WHERE c.item_name = ledger_name)::BIGINT AS entry_count,
  (SELECT coalesce(sum(CASE WHEN transaction_type = 'sales' THEN -units ELSE units END), 0)
   FROM counted c WHERE c.item_name = ledger_name)::BIGINT AS net_units
FROM missing JOIN single s USING (plain)
"""
