"""Financial reports: cash, inventory value and total assets as of dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.intake import _REQUEST_DATE_SQL
from ledgerline.operators.ledger import COUNTED_LEDGER_SQL, _as_of_lit, signed_cash, signed_units

_SUMMARY = "struct<item_name:string,stock:bigint,unit_price:decimal(18,4),value:decimal(38,4)>"
_TOP = "struct<item_name:string,total_units:bigint,total_revenue:decimal(38,2)>"


def item_totals(counted: DataFrame) -> DataFrame:
    """One row per exact item name (null included): net units, net cash, units sold and sales revenue.

    A single partial-plus-final aggregation over the ledger; every part of the
    financial report is derived from this small table.
    """
    sale = F.col("transaction_type") == "sales"
    return counted.groupBy("item_name").agg(
        F.sum(signed_units()).alias("stock"),
        F.sum(signed_cash()).alias("cash"),
        F.sum(F.when(sale, F.col("units"))).cast("bigint").alias("total_units"),
        F.sum(F.when(sale, F.col("price"))).cast("decimal(38,2)").alias("total_revenue"),
        F.max(sale.cast("int")).alias("has_sales"))


def financial_report(counted: DataFrame, inventory: DataFrame, as_of, k: int = 5) -> DataFrame:
    """One record with cash, inventory value, total assets, per-item stock and top sellers.

    The ledger is read and de-duplicated once, into ``item_totals``, which is
    full-outer-joined to the inventory (both are one row per name) and folded
    by a single global aggregation: cash over every name, value over stocked
    names and the sorted inventory summary, a list bounded by the inventory.
    The top ``k`` sellers are picked within the tasks first, so that names
    which only the ledger knows never meet in one task.
    """
    per_item = item_totals(counted)
    inv = inventory.select("item_name", "unit_price", F.lit(True).alias("_stocked"))
    joined = per_item.join(inv, "item_name", "full").withColumn(
        "_stock", F.coalesce(F.col("stock"), F.lit(0)).cast("bigint"))
    value = (F.col("_stock") * F.col("unit_price")).cast("decimal(38,4)")
    summary = F.struct(F.col("item_name"), F.col("_stock").alias("stock"), F.col("unit_price"),
                       value.alias("value")).cast(_SUMMARY)
    rank = [F.col("total_revenue").desc_nulls_last(), F.col("item_name").asc_nulls_first()]
    sellers = per_item.where("has_sales = 1").orderBy(*rank).limit(k)
    # Sort key: revenue descending with nulls last, then name ascending with null first.
    seller = F.struct(F.col("total_revenue").isNull().alias("k1"), (-F.col("total_revenue")).alias("k2"),
                      F.col("item_name").isNotNull().alias("k3"), F.col("item_name").alias("k4"),
                      F.struct("item_name", "total_units", "total_revenue").cast(_TOP).alias("top"))
    top = sellers.agg(F.sort_array(F.collect_list(seller)).alias("_top"))
    report = joined.agg(
        F.coalesce(F.sum("cash"), F.lit(0)).cast("decimal(38,2)").alias("cash_balance"),
        F.coalesce(F.sum(F.when(F.col("_stocked"), value)), F.lit(0)).cast("decimal(38,4)").alias("inventory_value"),
        F.sort_array(F.collect_list(F.when(F.col("_stocked"), summary))).alias("inventory_summary"))
    return report.crossJoin(top).select(
        _as_of_lit(as_of).alias("as_of_date"), "cash_balance", "inventory_value",
        (F.col("cash_balance") + F.col("inventory_value")).cast("decimal(38,4)").alias("total_assets"),
        "inventory_summary",
        F.transform("_top", lambda x: x["top"]).alias("top_selling_products"))


def balances_on_dates(counted: DataFrame, inventory: DataFrame, points: list[tuple[str, dt.date]]) -> DataFrame:
    """Cash and inventory value at each of a few named dates, in one pass over the ledger.

    Each date becomes a pair of conditional sums in one aggregation per item;
    the per-item partials are then priced against the inventory and summed.
    """
    cuts = [(name, F.lit(d)) for name, d in points]
    per_item = counted.groupBy("item_name").agg(
        *[F.sum(F.when(F.col("entry_date") <= c, signed_units()).otherwise(0)).alias(f"u_{i}")
          for i, (_, c) in enumerate(cuts)],
        *[F.sum(F.when(F.col("entry_date") <= c, signed_cash()).otherwise(0)).alias(f"c_{i}")
          for i, (_, c) in enumerate(cuts)])
    priced = per_item.join(inventory.select("item_name", "unit_price"), "item_name", "left")
    totals = priced.agg(
        *[F.coalesce(F.sum(f"c_{i}"), F.lit(0)).cast("decimal(38,2)").alias(f"cash_{i}") for i in range(len(cuts))],
        *[F.coalesce(F.sum(F.col(f"u_{i}") * F.col("unit_price")), F.lit(0)).cast("decimal(38,4)")
          .alias(f"value_{i}") for i in range(len(cuts))])
    rows = F.array(*[F.struct(F.lit(name).alias("point"), F.lit(d).alias("as_of_date"),
                              F.col(f"cash_{i}").alias("cash_balance"), F.col(f"value_{i}").alias("inventory_value"))
                     for i, (name, d) in enumerate(points)])
    return totals.select(F.explode(rows).alias("r")).select("r.*")


def financial_report_series(counted: DataFrame, inventory: DataFrame) -> DataFrame:
    """Cash, inventory value and total assets at the end of every day the ledger spans.

    The ledger is first reduced to one row per day and item, priced, and then
    to one row per day; a calendar of every day between the first and the last
    entry is joined to it and running sums give the end-of-day balances. The
    running window is over days, a table whose size is the date span.
    """
    per_day_item = counted.groupBy("entry_date", "item_name").agg(
        F.sum(signed_units()).alias("d_units"), F.sum(signed_cash()).alias("d_cash"))
    per_day = (per_day_item.join(inventory.select("item_name", "unit_price"), "item_name", "left")
               .groupBy("entry_date")
               .agg(F.sum("d_cash").alias("d_cash"),
                    F.sum(F.coalesce(F.col("d_units") * F.col("unit_price"), F.lit(0))).alias("d_value")))
    calendar = (per_day.agg(F.min("entry_date").alias("lo"), F.max("entry_date").alias("hi"))
                .where(F.col("lo").isNotNull())
                .select(F.explode(F.sequence("lo", "hi")).alias("as_of_date")))
    w = Window.orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, 0)
    series = (calendar.join(per_day.withColumnRenamed("entry_date", "as_of_date"), "as_of_date", "left")
              .select("as_of_date",
                      F.sum(F.coalesce("d_cash", F.lit(0))).over(w).cast("decimal(38,2)").alias("cash_balance"),
                      F.sum(F.coalesce("d_value", F.lit(0))).over(w).cast("decimal(38,4)").alias("inventory_value")))
    return series.withColumn("total_assets",
                             (F.col("cash_balance") + F.col("inventory_value")).cast("decimal(38,4)"))


FINANCIAL_REPORT_SERIES_SQL = "WITH " + COUNTED_LEDGER_SQL + r""",
per_day AS (
  SELECT entry_date, sum(d_cash) AS d_cash, sum(coalesce(d_units * i.unit_price, 0)) AS d_value
  FROM signed s LEFT JOIN inventory i USING (item_name) GROUP BY entry_date),
cal AS (SELECT unnest(generate_series(min(entry_date), max(entry_date), INTERVAL 1 DAY))::DATE AS as_of_date
        FROM counted HAVING count(*) > 0)
SELECT as_of_date, cash_balance, inventory_value, (cash_balance + inventory_value)::DECIMAL(38,4) AS total_assets
FROM (SELECT c.as_of_date,
        (sum(coalesce(p.d_cash, 0)) OVER (ORDER BY c.as_of_date))::DECIMAL(38,2) AS cash_balance,
        (sum(coalesce(p.d_value, 0)) OVER (ORDER BY c.as_of_date))::DECIMAL(38,4) AS inventory_value
      FROM cal c LEFT JOIN per_day p ON p.entry_date = c.as_of_date)
"""

FINANCIAL_REPORT_SQL = "WITH " + COUNTED_LEDGER_SQL + r""",
cut AS (SELECT * FROM signed WHERE entry_date <= DATE '2026-06-30'),
val AS (
  SELECT i.item_name, coalesce(s.stock, 0)::BIGINT AS stock, i.unit_price,
    (coalesce(s.stock, 0) * i.unit_price)::DECIMAL(38,4) AS value
  FROM inventory i LEFT JOIN (SELECT item_name, sum(d_units) AS stock FROM cut GROUP BY item_name) s
  USING (item_name)),
top AS (
  SELECT * FROM (
    SELECT row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, item_name ASC NULLS FIRST) AS rank, *
    FROM (SELECT item_name, sum(units)::BIGINT AS total_units, sum(price)::DECIMAL(38,2) AS total_revenue
          FROM cut WHERE transaction_type = 'sales' GROUP BY item_name))
  WHERE rank <= 5),
cash AS (SELECT coalesce(sum(d_cash), 0)::DECIMAL(38,2) AS cash_balance FROM cut),
inv AS (SELECT coalesce(sum(value), 0)::DECIMAL(38,4) AS inventory_value FROM val)
SELECT DATE '2026-06-30' AS as_of_date, cash.cash_balance, inv.inventory_value,
  (cash.cash_balance + inv.inventory_value)::DECIMAL(38,4) AS total_assets,
  (SELECT list({'item_name': item_name, 'stock': stock, 'unit_price': unit_price, 'value': value}
               ORDER BY item_name) FROM val) AS inventory_summary,
  (SELECT list({'item_name': item_name, 'total_units': total_units, 'total_revenue': total_revenue}
               ORDER BY rank) FROM top) AS top_selling_products
FROM cash, inv
"""


def _period_report_sql() -> str:
    return "WITH " + COUNTED_LEDGER_SQL + r""",
d AS (SELECT min(rd) AS lo, max(rd) AS hi FROM (SELECT """ + _REQUEST_DATE_SQL + r""" AS rd FROM incoming_requests)),
pts AS (SELECT 'first' AS point, lo AS as_of_date FROM d WHERE lo IS NOT NULL
        UNION ALL SELECT 'last', hi FROM d WHERE hi IS NOT NULL),
led AS (SELECT s.entry_date, s.d_cash, coalesce(s.d_units * i.unit_price, 0) AS d_value
        FROM signed s LEFT JOIN inventory i USING (item_name))
SELECT p.point, p.as_of_date,
  (SELECT coalesce(sum(d_cash), 0) FROM led WHERE entry_date <= p.as_of_date)::DECIMAL(38,2) AS cash_balance,
  (SELECT coalesce(sum(d_value), 0) FROM led WHERE entry_date <= p.as_of_date)::DECIMAL(38,4) AS inventory_value
FROM pts p
"""


PERIOD_REPORT_SQL = _period_report_sql()
