"""Price list, inventory and opening ledger.

The catalog is the price list with one accepted row per trimmed product
name; names that occur twice are ambiguous and set aside rather than
guessed. A stand-in inventory can be drawn from it by seeded hashing (no
random state, so every run and every partitioning gives the same rows), and
the opening ledger books the opening cash and each item's opening stock.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import md5_int, strip_ws

OPENING_CASH = Decimal("50000.00")
OPENING_DATE = dt.date(2025, 1, 1)
DEFAULT_SEED = 137
DEFAULT_COVERAGE = 0.8


def list_inventory_items(inventory: DataFrame) -> DataFrame:
    """Stocked items without the opening stock column, which is only the day-one figure."""
    return inventory.select("item_name", "category", "unit_price", "min_stock_level")


def load_catalog(products: DataFrame) -> DataFrame:
    """Every price-list row with its trimmed name and a verdict.

    Duplicate names are found by counting per trimmed name and joining the
    counts back: partial counts are combined before the shuffle, so a name
    repeated many times costs one row per task.
    """
    named = products.select(strip_ws(F.col("item_name")).alias("item_name"), "category", "unit_price")
    counts = named.groupBy("item_name").agg(F.count(F.lit(1)).alias("_n"))
    reason = (F.when(F.col("_n") > 1, F.lit("duplicate name"))
              .when(F.col("category").isNull(), F.lit("missing category"))
              .when(F.col("unit_price").isNull() | (F.col("unit_price") <= 0), F.lit("missing price")))
    return (named.join(counts, "item_name", "left")
            .select("item_name", "category", "unit_price", reason.alias("reason"))
            .withColumn("accepted", F.col("reason").isNull())
            .select("item_name", "category", "unit_price", "accepted", "reason"))


def _salted(seed: int, salt: str) -> Column:
    return F.concat(F.lit(f"{seed}:{salt}:"), F.col("item_name"))


def sample_inventory(catalog: DataFrame, seed: int = DEFAULT_SEED, coverage: float = DEFAULT_COVERAGE) -> DataFrame:
    """Exactly floor(coverage x N) catalog items, chosen by the smallest seeded MD5.

    The catalog is the fixed price list (its size does not grow with
    business volume), so keeping the first k rows of a sort is a bounded
    top-k. Opening stock and minimum level come from further seeded hashes.
    """
    accepted = catalog.where("accepted").select("item_name", "category", "unit_price")
    n = accepted.count()
    k = int(coverage * n)
    picked = accepted.withColumn("_pick", F.md5(_salted(seed, "pick"))).orderBy("_pick").limit(k)
    return picked.select(
        "item_name", "category", "unit_price",
        (F.lit(200) + F.pmod(md5_int(_salted(seed, "stock")), F.lit(600))).cast("bigint").alias("current_stock"),
        (F.lit(50) + F.pmod(md5_int(_salted(seed, "min")), F.lit(100))).cast("bigint").alias("min_stock_level"))


def opening_ledger(inventory: DataFrame, cash: Decimal = OPENING_CASH, on: dt.date = OPENING_DATE) -> DataFrame:
    """Opening cash as a sale without an item, plus one purchase of each item's opening stock.

    Ids are MD5 hashes of the entry's role and item, so rerunning gives the
    same ids and no two rows share one.
    """
    purchases = inventory.select(
        F.md5(F.concat(F.lit("opening:stock:"), F.col("item_name"))).alias("id"),
        "item_name", F.lit("stock_orders").alias("transaction_type"),
        F.col("current_stock").cast("bigint").alias("units"),
        F.round(F.col("current_stock") * F.col("unit_price"), 2).cast("decimal(18,2)").alias("price"),
        F.lit(on).alias("transaction_date"))
    spark = inventory.sparkSession
    cash_row = spark.range(1).select(
        F.md5(F.lit("opening:cash")).alias("id"), F.lit(None).cast("string").alias("item_name"),
        F.lit("sales").alias("transaction_type"), F.lit(None).cast("bigint").alias("units"),
        F.lit(cash).cast("decimal(18,2)").alias("price"), F.lit(on).alias("transaction_date"))
    return cash_row.unionByName(purchases)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

LIST_INVENTORY_ITEMS_SQL = "SELECT item_name, category, unit_price, min_stock_level FROM inventory"

LOAD_CATALOG_SQL = r"""
WITH named AS (SELECT regexp_replace(item_name, '^\s+|\s+$', '', 'g') AS item_name, category, unit_price
               FROM products),
verdict AS (
  SELECT n.*, CASE WHEN count(*) OVER (PARTITION BY item_name) > 1 THEN 'duplicate name'
                   WHEN category IS NULL THEN 'missing category'
                   WHEN unit_price IS NULL OR unit_price <= 0 THEN 'missing price' END AS reason
  FROM named n)
SELECT item_name, category, unit_price, reason IS NULL AS accepted, reason FROM verdict
"""

SAMPLE_INVENTORY_SQL = r"""
WITH named AS (SELECT regexp_replace(item_name, '^\s+|\s+$', '', 'g') AS item_name, category, unit_price
               FROM products),
cat AS (
  SELECT * FROM (SELECT n.*, count(*) OVER (PARTITION BY item_name) AS n FROM named n)
  WHERE n = 1 AND category IS NOT NULL AND unit_price > 0),
picked AS (
  SELECT * FROM cat ORDER BY md5('137:pick:' || item_name)
  LIMIT (SELECT floor(0.8 * count(*))::BIGINT FROM cat))
SELECT item_name, category, unit_price,
  (200 + ('0x' || substr(md5('137:stock:' || item_name), 1, 8))::BIGINT % 600)::BIGINT AS current_stock,
  (50 + ('0x' || substr(md5('137:min:' || item_name), 1, 8))::BIGINT % 100)::BIGINT AS min_stock_level
FROM picked
"""

OPENING_LEDGER_SQL = r"""
SELECT md5('opening:cash') AS id, NULL::VARCHAR AS item_name, 'sales' AS transaction_type, NULL::BIGINT AS units,
  50000.00::DECIMAL(18,2) AS price, DATE '2025-01-01' AS transaction_date
UNION ALL
SELECT md5('opening:stock:' || item_name), item_name, 'stock_orders', current_stock,
  round(current_stock * unit_price, 2)::DECIMAL(18,2), DATE '2025-01-01'
FROM inventory
"""

INIT_STORE_SQL = r"""
WITH named AS (SELECT regexp_replace(item_name, '^\s+|\s+$', '', 'g') AS item_name, category, unit_price
               FROM products),
cat AS (SELECT * FROM (SELECT n.*, count(*) OVER (PARTITION BY item_name) AS n FROM named n)
        WHERE n = 1 AND category IS NOT NULL AND unit_price > 0)
SELECT 'catalog' AS table_name, (SELECT count(*) FROM cat)::BIGINT AS row_count
UNION ALL SELECT 'inventory', (SELECT count(*) FROM inventory)::BIGINT
UNION ALL SELECT 'transactions', (SELECT count(*) + 1 FROM inventory)::BIGINT
UNION ALL SELECT 'quote_requests', (SELECT count(DISTINCT request_id) FROM request_history)::BIGINT
UNION ALL SELECT 'quotes', (SELECT count(*) FROM (SELECT DISTINCT * FROM past_quotes))::BIGINT
"""
