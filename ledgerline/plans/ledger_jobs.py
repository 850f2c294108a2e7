"""Ledger and reporting jobs over a folder of input tables.

Every job takes the Spark session and the folder holding the tables; the
parameters default to the desk's usual values (cut-off 2026-06-30).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import request_date
from ledgerline.operators import ledger as L
from ledgerline.operators import reports as R
from ledgerline.operators import sales
from ledgerline.operators import stock as S
from ledgerline.operators import upkeep
from ledgerline.sources.store import read_stored, replace_table
from ledgerline.sources.tables import read_table


def validate_transactions(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Flag every ledger row; invalid rows go to the ``ledger_quarantine`` table with their reason."""
    flagged = L.flag_transactions(read_table(spark, folder, "ledger"))
    replace_table(flagged.where(~F.col("is_valid")), "ledger_quarantine", store)
    return flagged


def deduplicate_ledger(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Remove retried-append copies and store the cleaned ledger as ``ledger_clean``."""
    replace_table(L.deduplicate(read_table(spark, folder, "ledger")), "ledger_clean", store)
    return read_stored(spark, "ledger_clean", store)


def ledger_as_of(spark: SparkSession, folder: str, as_of=L.DEFAULT_AS_OF) -> DataFrame:
    """Counted ledger entries dated on or before ``as_of``."""
    return L.counted_entries(read_table(spark, folder, "ledger"), as_of)


def stock_snapshot(spark: SparkSession, folder: str, as_of=L.DEFAULT_AS_OF) -> DataFrame:
    return S.stock_snapshot(L.counted_entries(read_table(spark, folder, "ledger"), as_of))


def stock_level(spark: SparkSession, folder: str, as_of=L.DEFAULT_AS_OF) -> DataFrame:
    counted = L.counted_entries(read_table(spark, folder, "ledger"), as_of)
    return S.stock_level(counted, read_table(spark, folder, "inventory"), as_of)


def cash_balance(spark: SparkSession, folder: str, as_of=L.DEFAULT_AS_OF) -> DataFrame:
    return S.cash_balance(L.counted_entries(read_table(spark, folder, "ledger"), as_of), as_of)


def inventory_valuation(spark: SparkSession, folder: str, as_of=L.DEFAULT_AS_OF) -> DataFrame:
    counted = L.counted_entries(read_table(spark, folder, "ledger"), as_of)
    return S.inventory_valuation(counted, read_table(spark, folder, "inventory"))


def top_sellers(spark: SparkSession, folder: str, as_of=L.DEFAULT_AS_OF, k: int = 5,
                include_opening_cash: bool = True) -> DataFrame:
    sold = L.counted_entries(read_table(spark, folder, "ledger"), as_of, ["sales"])
    return S.top_sellers(sold, k, include_opening_cash)


def financial_report(spark: SparkSession, folder: str, as_of=L.DEFAULT_AS_OF) -> DataFrame:
    counted = L.counted_entries(read_table(spark, folder, "ledger"), as_of)
    return R.financial_report(counted, read_table(spark, folder, "inventory"), as_of)


def period_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cash and inventory value on the first and the last valid request date."""
    dates = read_table(spark, folder, "incoming_requests").select(request_date(F.col("request_date")).alias("d"))
    lo, hi = dates.agg(F.min("d"), F.max("d")).first()
    counted = L.counted_entries(read_table(spark, folder, "ledger"))
    inventory = read_table(spark, folder, "inventory")
    if lo is None:
        # No readable request date: the same columns, no rows.
        return R.balances_on_dates(counted, inventory, [("first", L.DEFAULT_AS_OF)]).where(F.lit(False))
    return R.balances_on_dates(counted, inventory, [("first", lo), ("last", hi)])


def financial_report_series(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Daily balances over the ledger's span, stored as the ``daily_balances`` table."""
    counted = L.counted_entries(read_table(spark, folder, "ledger"))
    series = R.financial_report_series(counted, read_table(spark, folder, "inventory"))
    replace_table(series, "daily_balances", store)
    return read_stored(spark, "daily_balances", store)


def daily_stock_positions(spark: SparkSession, folder: str) -> DataFrame:
    return S.daily_stock_positions(L.counted_entries(read_table(spark, folder, "ledger")))


def reorder_candidates(spark: SparkSession, folder: str, as_of=L.DEFAULT_AS_OF) -> DataFrame:
    inventory = read_table(spark, folder, "inventory")
    levels = S.stock_level(L.counted_entries(read_table(spark, folder, "ledger"), as_of), inventory, as_of)
    return S.reorder_candidates(levels, inventory)


def approx_top_sellers(spark: SparkSession, folder: str, as_of=L.DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """Top sellers for a very large ledger, de-duplicating only the rows of items that can rank."""
    return S.top_sellers_bounded(read_table(spark, folder, "ledger"), as_of, k)


def monthly_cash_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Income, spend and net cash per month over the counted ledger."""
    return S.monthly_cash_flow(L.counted_entries(read_table(spark, folder, "ledger")))


def item_margins(spark: SparkSession, folder: str, as_of=L.DEFAULT_AS_OF) -> DataFrame:
    """Gross margin of every inventory item up to ``as_of``, to see which goods earn money."""
    return sales.item_margins(L.counted_entries(read_table(spark, folder, "ledger"), as_of),
                              read_table(spark, folder, "inventory"))


def stock_aging(spark: SparkSession, folder: str, as_of=L.DEFAULT_AS_OF) -> DataFrame:
    """Units on the shelf on ``as_of`` by the day they were bought, to find stock that doesn't move."""
    counted = L.counted_entries(read_table(spark, folder, "ledger"), as_of)
    return S.stock_aging(counted, read_table(spark, folder, "inventory"), as_of)


def demand_forecast(spark: SparkSession, folder: str, as_of=L.DEFAULT_AS_OF) -> DataFrame:
    """Units of every inventory item that will sell in the 30 days after ``as_of``, to restock in time."""
    return sales.demand_forecast(L.counted_entries(read_table(spark, folder, "ledger"), as_of),
                                 read_table(spark, folder, "inventory"), as_of)


def compact_ledger(spark: SparkSession, folder: str, cutoff=L.DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Store the ledger with old entries folded as ``ledger_compact``, and rows that are invalid as ``ledger_invalid``."""
    ledger = read_table(spark, folder, "ledger")
    replace_table(L.flag_transactions(ledger).where(~F.col("is_valid")), "ledger_invalid", store)
    replace_table(upkeep.compact_entries(L.counted_entries(ledger), cutoff), "ledger_compact", store)
    return read_stored(spark, "ledger_compact", store)


def repair_item_names(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Names corrected in the ledger, which is stored as ``ledger_repaired``."""
    ledger = read_table(spark, folder, "ledger")
    names = upkeep.misspelt_names(ledger, L.counted_entries(ledger), read_table(spark, folder, "inventory"))
    replace_table(names, "repaired_names", store)
    names = read_stored(spark, "repaired_names", store)
    replace_table(upkeep.correct_names(ledger, names), "ledger_repaired", store)
    return names
