"""What each stocked item earns, how much of it will sell next, and what sells along with it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import floor_div
from ledgerline.operators.ledger import COUNTED_LEDGER_SQL, _as_of_lit

#: Days that a forecast covers.
FORECAST_DAYS = 30
#: Numbers of past periods whose median may serve as the forecast.
SPANS = (1, 3, 6, 12)
#: Past periods that are forecast from those before them, to choose among SPANS.
TRIALS = 6


def item_margins(counted: DataFrame, inventory: DataFrame) -> DataFrame:
    """Units sold, revenue, cost and margin of every inventory item.

    A unit costs what the item's purchases cost on average. Entries without a price or a positive number of units are
    left out. Cost and margin are null for items never bought. The cost is rounded once, from exact whole cents.
    """
    sold, bought = (F.col("transaction_type") == kind for kind in ("sales", "stock_orders"))
    total = lambda which, column, kind: F.coalesce(F.sum(F.when(which, F.col(column))), F.lit(0)).cast(kind)
    per_item = (counted.where("price is not null and units > 0").groupBy("item_name")
                .agg(total(sold, "units", "bigint").alias("units_sold"),
                     total(sold, "price", "decimal(38,2)").alias("revenue"),
                     total(bought, "units", "decimal(20,0)").alias("_bought"),
                     (total(bought, "price", "decimal(30,2)") * 100).cast("decimal(32,0)").alias("_cents")))
    twice = F.abs("_cents").cast("decimal(38,0)") * F.col("units_sold") * 2 + F.col("_bought")
    cents = floor_div(twice, F.when(F.col("_bought") > 0, F.col("_bought") * 2)) * F.signum("_cents").cast("int")
    return (inventory.select("item_name").join(per_item, "item_name", "left")
            .withColumn("cost_of_sales", (cents.cast("decimal(36,0)") * F.lit("0.01").cast("decimal(2,2)"))
                        .cast("decimal(38,2)"))
            .select("item_name", F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
                    F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"), "cost_of_sales",
                    (F.col("revenue") - F.col("cost_of_sales")).cast("decimal(38,2)").alias("margin")))


def _median(values: Column, first: int, length: int) -> Column:
    ordered = F.array_sort(F.slice(values, first, length))
    return (F.element_at(ordered, (length + 1) // 2) + F.element_at(ordered, length // 2 + 1)) / 2


def demand_forecast(counted: DataFrame, inventory: DataFrame, as_of) -> DataFrame:
    """Units of every inventory item expected to sell in the FORECAST_DAYS after ``as_of``.

    The forecast is the item's median over the latest periods of that length, which rare bulk sales don't move. How
    many periods to look at is what would have forecast the TRIALS latest ones with the smallest total error.
    ``counted`` holds entries up to ``as_of``.
    """
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    periods = TRIALS + max(SPANS)
    ago = F.floor(F.datediff(_as_of_lit(as_of), "entry_date") / FORECAST_DAYS)
    sales = (counted.where((F.col("transaction_type") == "sales") & (ago < periods)).groupBy("item_name")
             .agg(*[F.sum(F.when(ago == i, F.col("units"))).alias(f"_{i}") for i in range(periods)]))
    past = inventory.select("item_name").join(sales, "item_name", "left").select("item_name", F.array(
        *[F.greatest(F.coalesce(f"_{i}", F.lit(0)), F.lit(0)).cast("double") for i in range(periods)]).alias("past"))
    errors = past.agg(*[F.sum(sum(F.abs(F.col("past")[i] - _median(F.col("past"), i + 2, span))
                                  for i in range(TRIALS))) for span in SPANS]).first()
    best = min(zip(errors, SPANS), key=lambda x: (x[0] or 0, x[1]))[1]
    return past.select("item_name", _median(F.col("past"), 1, best).alias("forecast_units"))


def items_bought_together(order_lines: DataFrame, inventory: DataFrame) -> DataFrame:
    """Pairs of inventory items that an order holds both of, and how much more often than chance (``lift``).

    Orders become sets of items in one shuffle, so a repeated line adds nothing and no set outgrows the inventory. Each
    set counts once as a whole, once for each item and once for each pair, in one further aggregation.
    """
    baskets = (order_lines.join(inventory.select("item_name"), "item_name", "left_semi")
               .groupBy("order_id").agg(F.array_sort(F.collect_set("item_name")).alias("items")))
    pairs = F.expr("""flatten(transform(items, (a, i) ->
        transform(slice(items, i + 1, size(items)), b -> struct(a AS item_a, b AS item_b))))""")
    whole = F.struct(*[F.lit(None).cast("string").alias(x) for x in ("item_a", "item_b")])
    counts = (baskets.select(F.explode(F.concat(F.array(whole), pairs)).alias("held")).groupBy("held.item_a", "held.item_b")
              .agg(F.count("*").alias("order_count")))
    single = counts.where("item_a = item_b")
    orders = counts.where("item_a is null").select(F.col("order_count").alias("orders"))
    return (counts.where("item_a != item_b")
            .join(single.select("item_a", F.col("order_count").alias("orders_a")), "item_a")
            .join(single.select("item_b", F.col("order_count").alias("orders_b")), "item_b")
            .join(F.broadcast(orders))  # one row
            .select("item_a", "item_b", "order_count", "orders_a", "orders_b",
                    (F.col("order_count").cast("double") * F.col("orders")
                     / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


ITEMS_BOUGHT_TOGETHER_SQL = r"""
WITH held AS (SELECT DISTINCT order_id, item_name FROM order_lines WHERE item_name IN (SELECT item_name FROM inventory)),
items AS (SELECT item_name, count(*) AS orders FROM held GROUP BY item_name),
pairs AS (
  SELECT a.item_name AS item_a, b.item_name AS item_b, count(*) AS order_count
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.item_name < b.item_name GROUP BY ALL)
SELECT item_a, item_b, order_count, a.orders AS orders_a, b.orders AS orders_b,
  order_count::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs JOIN items a ON a.item_name = item_a JOIN items b ON b.item_name = item_b
"""

ITEM_MARGINS_SQL = "WITH " + COUNTED_LEDGER_SQL + r""",
totals AS (
  SELECT item_name,
    coalesce(sum(units) FILTER (transaction_type = 'sales'), 0)::HUGEINT AS sold,
    coalesce(sum(price) FILTER (transaction_type = 'sales'), 0) AS revenue,
    coalesce(sum(units) FILTER (transaction_type = 'stock_orders'), 0)::HUGEINT AS bought,
    (coalesce(sum(price) FILTER (transaction_type = 'stock_orders'), 0) * 100)::HUGEINT AS cents
  FROM counted WHERE entry_date <= DATE '2026-06-30' AND price IS NOT NULL AND units > 0 GROUP BY item_name),
costs AS (
  SELECT *, CASE WHEN bought > 0 THEN
    (sign(cents) * ((2 * abs(cents) * sold + bought) // (2 * bought)))::DECIMAL(36,0) * 0.01 END AS cost FROM totals)
SELECT i.item_name, coalesce(sold, 0)::BIGINT AS units_sold, coalesce(revenue, 0)::DECIMAL(38,2) AS revenue,
  cost::DECIMAL(38,2) AS cost_of_sales, (revenue - cost)::DECIMAL(38,2) AS margin
FROM inventory i LEFT JOIN costs USING (item_name)
"""
