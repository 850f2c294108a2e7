"""Order admission jobs over a folder of input tables.

Orders are judged independently against the ledger as it stands: each line
sees the stock on its order's request date, and the cash check uses the
cash over the whole ledger. First-come-first-served admission, where orders
see what earlier orders took, is in ``settlement_jobs``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import admission as A
from ledgerline.operators import ledger as L
from ledgerline.operators import sales
from ledgerline.sources.store import replace_table
from ledgerline.sources.tables import read_table


def ledger_cash(counted: DataFrame):
    """Cash over the given counted entries, as one exact decimal literal.

    A single global sum: every task adds up its share and only one partial
    per task reaches the final step, so this stays cheap at any ledger size.
    """
    value = counted.agg(F.coalesce(F.sum(L.signed_cash()), F.lit(0)).cast("decimal(38,2)")).first()[0]
    return F.lit(value).cast("decimal(38,2)")


def decided_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of valid orders with their stock, due date, arrival date and outcome."""
    lines = A.valid_lines(read_table(spark, folder, "order_lines"))
    counted = L.counted_entries(read_table(spark, folder, "ledger"))
    return A.decide_lines(A.line_stock(lines, counted), read_table(spark, folder, "inventory"))


def verdicts(spark: SparkSession, folder: str, decided: DataFrame | None = None, cash_as_of=None) -> DataFrame:
    """Verdict per valid order; the cash check uses the whole ledger, or entries up to ``cash_as_of``."""
    decided = decided if decided is not None else decided_lines(spark, folder)
    cash = ledger_cash(L.counted_entries(read_table(spark, folder, "ledger"), cash_as_of))
    return A.order_verdicts(decided, cash)


def validate_orders(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Verdict per order; refused orders go to the ``refused_orders`` table with their reason."""
    result = A.validate_orders(read_table(spark, folder, "order_lines"))
    replace_table(result.where(~F.col("is_valid")), "refused_orders", store)
    return result


def unknown_items(spark: SparkSession, folder: str) -> DataFrame:
    return A.unknown_items(read_table(spark, folder, "order_lines"), read_table(spark, folder, "inventory"))


def lookup_items(spark: SparkSession, folder: str) -> DataFrame:
    return A.lookup_items(read_table(spark, folder, "order_lines"), read_table(spark, folder, "inventory"))


def stock_at_order_date(spark: SparkSession, folder: str) -> DataFrame:
    counted = L.counted_entries(read_table(spark, folder, "ledger"))
    return A.stock_at_order_date(read_table(spark, folder, "order_lines"), counted)


def supplier_delivery_dates(spark: SparkSession, folder: str, undated: dt.date | None = None) -> DataFrame:
    return A.supplier_delivery_dates(read_table(spark, folder, "order_lines"), undated)


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Goods that customers order together, refused orders included, to suggest additions and bundles."""
    return sales.items_bought_together(read_table(spark, folder, "order_lines"), read_table(spark, folder, "inventory"))


def restock_decisions(spark: SparkSession, folder: str) -> DataFrame:
    counted = L.counted_entries(read_table(spark, folder, "ledger"))
    return A.restock_decisions(read_table(spark, folder, "order_lines"), read_table(spark, folder, "inventory"),
                               counted)


def restock_cash_check(spark: SparkSession, folder: str, cash_as_of=None) -> DataFrame:
    return A.restock_cash_check(verdicts(spark, folder, cash_as_of=cash_as_of))


def restock_delivery_check(spark: SparkSession, folder: str) -> DataFrame:
    return A.restock_delivery_check(verdicts(spark, folder))


def admit_orders(spark: SparkSession, folder: str, cash_as_of=None) -> DataFrame:
    return A.admit_orders(verdicts(spark, folder, cash_as_of=cash_as_of))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return A.order_totals(read_table(spark, folder, "order_lines"))


def restock_plan(spark: SparkSession, folder: str) -> DataFrame:
    decided = decided_lines(spark, folder)
    return A.restock_plan(decided, verdicts(spark, folder, decided))


def order_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    headers = A.order_headers(A.distinct_lines(read_table(spark, folder, "order_lines")))
    return A.order_outcome_summary(headers, verdicts(spark, folder))
