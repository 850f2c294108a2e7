"""Stock, cash and valuation derived from the counted ledger.

All of these are one partial-plus-final hash aggregation over the ledger:
the map side sums per item before the shuffle, so even a product holding a
large share of the rows sends one partial row per task, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import iso_prefix_date
from ledgerline.operators.ledger import (COUNTED_LEDGER_SQL, ENTRY_TYPES, LEDGER_COLUMNS, _as_of_lit, signed_cash,
                                        signed_units, text_bound)


def net_stock(counted: DataFrame) -> DataFrame:
    """Net units per exact item name (null name included) over the given entries."""
    return counted.groupBy("item_name").agg(F.sum(signed_units()).alias("stock"))


def stock_snapshot(counted: DataFrame) -> DataFrame:
    """Items with positive stock; zero, negative and unnamed entries are left out."""
    return (net_stock(counted.where(F.col("item_name").isNotNull()))
            .where(F.col("stock") > 0).select("item_name", F.col("stock").cast("bigint")))


def stock_level(counted: DataFrame, inventory: DataFrame, as_of) -> DataFrame:
    """Stock of every inventory item: 0 without entries, possibly negative.

    Ledger names outside the inventory drop out at the join; the net-stock
    side is already aggregated to one row per name, so the join is small.
    """
    stock = net_stock(counted.where(F.col("item_name").isNotNull()))
    return (inventory.select("item_name").join(stock, "item_name", "left")
            .select("item_name", _as_of_lit(as_of).alias("as_of_date"),
                    F.coalesce(F.col("stock"), F.lit(0)).cast("bigint").alias("stock")))


def cash_balance(counted: DataFrame, as_of) -> DataFrame:
    """One row: sales income less stock purchases, opening cash included; 0.00 when empty."""
    return counted.agg(
        F.coalesce(F.sum(signed_cash()), F.lit(0)).cast("decimal(38,2)").alias("cash_balance")
    ).select(_as_of_lit(as_of).alias("as_of_date"), "cash_balance")


def inventory_valuation(counted: DataFrame, inventory: DataFrame) -> DataFrame:
    """Stock times list price for every inventory item, exactly, zero and negative stock included."""
    stock = net_stock(counted.where(F.col("item_name").isNotNull()))
    return (inventory.select("item_name", "unit_price").join(stock, "item_name", "left")
            .select("item_name", F.coalesce(F.col("stock"), F.lit(0)).cast("bigint").alias("stock"),
                    "unit_price")
            .withColumn("value", (F.col("stock") * F.col("unit_price")).cast("decimal(38,4)")))


def stock_aging(counted: DataFrame, inventory: DataFrame, as_of) -> DataFrame:
    """What is left of each day's purchases of every inventory item in stock, the oldest goods having left first.

    Stock beyond all purchases, as after returns, has a null ``purchase_date``. The ledger is summed up per item and
    day before the window runs, so a window partition is bounded by days, not by the entries of a popular item.
    """
    bought = F.when((F.col("transaction_type") == "stock_orders") & (F.col("units") > 0), F.col("units"))
    days = (counted.join(inventory.select("item_name"), "item_name", "left_semi").groupBy("item_name", "entry_date")
            .agg(F.coalesce(F.sum(bought), F.lit(0)).alias("bought"), F.sum(signed_units()).alias("moved")))
    item = Window.partitionBy("item_name")
    latest_first = item.orderBy(F.col("entry_date").desc())
    layers = days.select(
        "item_name", "entry_date", "bought", F.row_number().over(latest_first).alias("place"),
        (F.sum("moved").over(item) - F.sum("bought").over(latest_first) + F.col("bought")).alias("left"))
    beyond = F.when(F.col("place") == 1, F.struct(
        F.lit(None).cast("date").alias("purchase_date"), (F.col("left") - F.col("all_bought")).alias("units_left")))
    return (layers.withColumn("all_bought", F.sum("bought").over(item))
            .select("item_name", F.explode(F.array(
                F.struct(F.col("entry_date").alias("purchase_date"), F.least("bought", "left").alias("units_left")),
                beyond)).alias("layer"))
            .where("layer.units_left > 0")
            .select("item_name", "layer.purchase_date", F.col("layer.units_left").cast("bigint").alias("units_left"),
                    F.datediff(_as_of_lit(as_of), "layer.purchase_date").alias("age_days")))


def top_sellers(counted: DataFrame, k: int = 5, include_opening_cash: bool = True) -> DataFrame:
    """The ``k`` item names with the highest sales revenue, ties by name.

    The opening cash is booked as a sale without an item, so the null name is
    a group of its own and competes, as it does in the desk's own report;
    ``include_opening_cash=False`` leaves sales without an item out.
    """
    sales = counted.where(F.col("transaction_type") == "sales")
    if not include_opening_cash:
        sales = sales.where(F.col("item_name").isNotNull())
    per_item = (sales.groupBy("item_name")
                .agg(F.sum("units").cast("bigint").alias("total_units"),
                     F.sum("price").cast("decimal(38,2)").alias("total_revenue")))
    order = [F.col("total_revenue").desc_nulls_last(), F.col("item_name").asc_nulls_first()]
    top = per_item.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "item_name", "total_units", "total_revenue")


def daily_movements(counted: DataFrame) -> DataFrame:
    """Units in and out per exact item name and entry date."""
    u = F.coalesce(F.col("units"), F.lit(0).cast("bigint"))
    return (counted.where(F.col("item_name").isNotNull())
            .groupBy("item_name", "entry_date")
            .agg(F.sum(F.when(F.col("transaction_type") == "stock_orders", u).otherwise(0)).alias("units_in"),
                 F.sum(F.when(F.col("transaction_type") == "sales", u).otherwise(0)).alias("units_out")))


def daily_stock_positions(counted: DataFrame) -> DataFrame:
    """Per item and day with movements: units in, units out and closing stock.

    The running total is a window per item over its days, after the
    per-day aggregation, so a window partition holds one row per day with
    movements rather than the item's ledger rows.
    """
    daily = daily_movements(counted)
    w = Window.partitionBy("item_name").orderBy("entry_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "item_name", "entry_date", F.col("units_in").cast("bigint"), F.col("units_out").cast("bigint"),
        F.sum(F.col("units_in") - F.col("units_out")).over(w).cast("bigint").alias("closing_stock"))


def reorder_candidates(levels: DataFrame, inventory: DataFrame) -> DataFrame:
    """Inventory items whose stock is strictly below their minimum level."""
    return (levels.join(inventory.select("item_name", "min_stock_level"), "item_name")
            .where(F.col("stock") < F.col("min_stock_level"))
            .select("item_name", "stock", "min_stock_level",
                    (F.col("min_stock_level") - F.col("stock")).cast("bigint").alias("shortfall")))


def stock_on_dates(counted: DataFrame, probes: DataFrame) -> DataFrame:
    """As-of join: stock of ``item_name`` at the end of ``as_of_date`` for each probe pair.

    ``probes`` holds distinct (item_name, as_of_date) pairs. Each item's daily
    net movements and its probes are merged into one date-ordered run; a
    running sum over it gives the stock, and the probes are kept. Because the
    input is one row per item-day, a window partition stays as small as the
    number of days, however many order lines ask about a popular item.
    """
    daily = (counted.where(F.col("item_name").isNotNull())
             .groupBy("item_name", F.col("entry_date").alias("as_of_date"))
             .agg(F.sum(signed_units()).alias("delta"))
             .withColumn("is_probe", F.lit(False)))
    asks = probes.select("item_name", "as_of_date", F.lit(0).cast("bigint").alias("delta"),
                         F.lit(True).alias("is_probe"))
    w = (Window.partitionBy("item_name").orderBy("as_of_date", "is_probe")
         .rowsBetween(Window.unboundedPreceding, 0))
    return (daily.unionByName(asks)
            .withColumn("stock", F.sum("delta").over(w).cast("bigint"))
            .where("is_probe").select("item_name", "as_of_date", "stock"))


STOCK_SNAPSHOT_SQL = "WITH " + COUNTED_LEDGER_SQL + r"""
SELECT item_name, sum(d_units)::BIGINT AS stock FROM signed
WHERE entry_date <= DATE '2026-06-30' AND item_name IS NOT NULL
GROUP BY item_name HAVING sum(d_units) > 0
"""

STOCK_LEVEL_SQL = "WITH " + COUNTED_LEDGER_SQL + r"""
SELECT i.item_name, DATE '2026-06-30' AS as_of_date, coalesce(s.stock, 0)::BIGINT AS stock
FROM inventory i LEFT JOIN (
  SELECT item_name, sum(d_units) AS stock FROM signed
  WHERE entry_date <= DATE '2026-06-30' GROUP BY item_name) s USING (item_name)
"""

CASH_BALANCE_SQL = "WITH " + COUNTED_LEDGER_SQL + r"""
SELECT DATE '2026-06-30' AS as_of_date, coalesce(sum(d_cash), 0)::DECIMAL(38,2) AS cash_balance
FROM signed WHERE entry_date <= DATE '2026-06-30'
"""

INVENTORY_VALUATION_SQL = "WITH " + COUNTED_LEDGER_SQL + r"""
SELECT i.item_name, coalesce(s.stock, 0)::BIGINT AS stock, i.unit_price,
  (coalesce(s.stock, 0) * i.unit_price)::DECIMAL(38,4) AS value
FROM inventory i LEFT JOIN (
  SELECT item_name, sum(d_units) AS stock FROM signed
  WHERE entry_date <= DATE '2026-06-30' GROUP BY item_name) s USING (item_name)
"""

TOP_SELLERS_SQL = "WITH " + COUNTED_LEDGER_SQL + r"""
SELECT rank, item_name, total_units, total_revenue FROM (
  SELECT row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, item_name ASC NULLS FIRST)::INT AS rank, *
  FROM (SELECT item_name, sum(units)::BIGINT AS total_units, sum(price)::DECIMAL(38,2) AS total_revenue
        FROM counted WHERE transaction_type = 'sales' AND entry_date <= DATE '2026-06-30'
        GROUP BY item_name))
WHERE rank <= 5
"""

DAILY_STOCK_POSITIONS_SQL = "WITH " + COUNTED_LEDGER_SQL + r"""
SELECT item_name, entry_date, units_in::BIGINT AS units_in, units_out::BIGINT AS units_out,
  (sum(units_in - units_out) OVER (PARTITION BY item_name ORDER BY entry_date))::BIGINT AS closing_stock
FROM (SELECT item_name, entry_date,
        sum(CASE WHEN transaction_type = 'stock_orders' THEN coalesce(units, 0) ELSE 0 END) AS units_in,
        sum(CASE WHEN transaction_type = 'sales' THEN coalesce(units, 0) ELSE 0 END) AS units_out
      FROM counted WHERE item_name IS NOT NULL GROUP BY item_name, entry_date)
"""

REORDER_CANDIDATES_SQL = "WITH " + COUNTED_LEDGER_SQL + r"""
SELECT item_name, stock, min_stock_level, (min_stock_level - stock)::BIGINT AS shortfall FROM (
  SELECT i.item_name, coalesce(s.stock, 0)::BIGINT AS stock, i.min_stock_level
  FROM inventory i LEFT JOIN (
    SELECT item_name, sum(d_units) AS stock FROM signed
    WHERE entry_date <= DATE '2026-06-30' GROUP BY item_name) s USING (item_name))
WHERE stock < min_stock_level
"""


def top_sellers_bounded(ledger: DataFrame, as_of, k: int = 5, max_rounds: int = 20) -> DataFrame:
    """The top ``k`` sellers of ``top_sellers`` without de-duplicating the whole ledger.

    De-duplication shuffles every ledger row, while the ranking only needs
    the few items that can reach the top. Each item first gets an upper
    bound on its revenue from one map-side aggregation of the raw rows
    (copies included, negative prices counted as 0). Exact totals are then
    computed only for the ``m`` items with the highest bounds; when the next
    bound falls below the k-th exact revenue, no other item can enter and the
    answer is final. Otherwise ``m`` grows fourfold. The candidate list is a
    ``limit(m)``, so its broadcast has a proven size.
    """
    sales = (ledger.where((F.col("transaction_type") == "sales")
                          & (F.col("transaction_date") < F.lit(text_bound(as_of))))
             .withColumn("entry_date", iso_prefix_date(F.col("transaction_date")))
             .where(F.col("entry_date").isNotNull() & (F.col("entry_date") <= _as_of_lit(as_of))))
    bounds = sales.groupBy("item_name").agg(
        F.sum(F.greatest(F.coalesce(F.col("price"), F.lit(0)), F.lit(0))).alias("upper"))
    order = [F.col("upper").desc(), F.col("item_name").asc_nulls_first()]
    groups = bounds.count()
    m = k
    for _ in range(max_rounds):
        cand = bounds.orderBy(*order).limit(m).select("item_name")
        rows = sales.join(F.broadcast(cand), sales["item_name"].eqNullSafe(cand["item_name"]), "left_semi")
        with_id = rows.where(F.col("id").isNotNull()).dropDuplicates(LEDGER_COLUMNS)
        counted = with_id.unionByName(rows.where(F.col("id").isNull()))
        top = top_sellers(counted.where(F.col("transaction_type").isin(ENTRY_TYPES)), k)
        if m >= groups:
            return top
        ranked = top.collect()
        nxt = bounds.orderBy(*order).offset(m).limit(1).collect()
        if len(ranked) == k and nxt and ranked[-1]["total_revenue"] is not None and \
                nxt[0]["upper"] < ranked[-1]["total_revenue"]:
            return top
        m *= 4
    raise RuntimeError("top sellers did not settle")


def monthly_cash_flow(counted: DataFrame) -> DataFrame:
    """Per calendar month of entry date: sales income, purchase spend and net cash flow.

    The opening cash counts as income of its month, as it does in the balance.
    """
    month = F.trunc("entry_date", "month").alias("month")
    price = F.coalesce(F.col("price"), F.lit(0).cast("decimal(18,2)"))
    return counted.groupBy(month).agg(
        F.sum(F.when(F.col("transaction_type") == "sales", price).otherwise(0)).cast("decimal(38,2)").alias("income"),
        F.sum(F.when(F.col("transaction_type") == "stock_orders", price).otherwise(0)).cast("decimal(38,2)")
        .alias("spend"),
        F.count(F.lit(1)).alias("entry_count")).withColumn(
        "net", (F.col("income") - F.col("spend")).cast("decimal(38,2)"))


MONTHLY_CASH_FLOW_SQL = "WITH " + COUNTED_LEDGER_SQL + r"""
SELECT date_trunc('month', entry_date)::DATE AS month,
  sum(CASE WHEN transaction_type = 'sales' THEN coalesce(price, 0) ELSE 0 END)::DECIMAL(38,2) AS income,
  sum(CASE WHEN transaction_type = 'stock_orders' THEN coalesce(price, 0) ELSE 0 END)::DECIMAL(38,2) AS spend,
  count(*)::BIGINT AS entry_count,
  (sum(CASE WHEN transaction_type = 'sales' THEN coalesce(price, 0) ELSE 0 END)
   - sum(CASE WHEN transaction_type = 'stock_orders' THEN coalesce(price, 0) ELSE 0 END))::DECIMAL(38,2) AS net
FROM counted GROUP BY 1
"""

STOCK_AGING_SQL = "WITH " + COUNTED_LEDGER_SQL + r""",
entries AS (
  SELECT * FROM signed WHERE entry_date <= DATE '2026-06-30' AND item_name IN (SELECT item_name FROM inventory)),
stock AS (SELECT item_name, sum(d_units) AS stock FROM entries GROUP BY item_name),
purchases AS (
  SELECT item_name, entry_date, sum(units) AS bought FROM entries
  WHERE transaction_type = 'stock_orders' AND units > 0 GROUP BY item_name, entry_date),
layers AS (
  SELECT item_name, entry_date AS purchase_date, least(bought, stock - coalesce(
    (SELECT sum(l.bought) FROM purchases l WHERE l.item_name = p.item_name AND l.entry_date > p.entry_date), 0)) AS units
  FROM purchases p JOIN stock USING (item_name)
  UNION ALL
  SELECT item_name, NULL, stock - coalesce((SELECT sum(bought) FROM purchases p WHERE p.item_name = s.item_name), 0)
  FROM stock s)
SELECT item_name, purchase_date, units::BIGINT AS units_left,
  (DATE '2026-06-30' - purchase_date)::INTEGER AS age_days FROM layers WHERE units > 0
"""
