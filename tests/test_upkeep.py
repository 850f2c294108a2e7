"""Margins, forecasts, the folded ledger and corrected item names."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import ledger as L
from ledgerline.operators import sales, stock, upkeep
from ledgerline.plans import ledger_jobs
from ledgerline.sources.store import read_stored
from ledgerline.sources.tables import read_table
from tests.oracle import assert_matches, rows_of_spark

CUTOFF = L.DEFAULT_AS_OF


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_margins(spark, folder):
    assert_matches(ledger_jobs.item_margins(spark, folder), folder, sales.ITEM_MARGINS_SQL)


def test_folded_ledger_gives_the_same_figures(spark, folder, store):
    compact = ledger_jobs.compact_ledger(spark, folder, store=store)
    assert_matches(compact.drop("id"), folder, upkeep.COMPACT_LEDGER_SQL)
    folded = compact.where(F.col("entry_date") == F.lit(CUTOFF))
    assert folded.where("id is null").isEmpty() and folded.count() == folded.select("id").distinct().count()
    inventory = read_table(spark, folder, "inventory")
    for day in (CUTOFF, CUTOFF + dt.timedelta(days=45)):
        full = L.counted_entries(read_table(spark, folder, "ledger"), day)
        short = compact.where(F.col("entry_date") <= F.lit(day))
        for figure in (lambda x: stock.stock_level(x, inventory, day), lambda x: stock.cash_balance(x, day),
                       stock.top_sellers):
            assert rows_of_spark(figure(full)) == rows_of_spark(figure(short))


def test_corrected_names(spark, folder, store):
    assert_matches(ledger_jobs.repair_item_names(spark, folder, store=store), folder, upkeep.MISSPELT_NAMES_SQL)
    ledger, inventory = read_stored(spark, "ledger_repaired", store), read_table(spark, folder, "inventory")
    assert ledger.count() == read_table(spark, folder, "ledger").count()
    assert upkeep.misspelt_names(ledger, L.counted_entries(ledger), inventory).isEmpty()


def test_forecast_is_no_worse_than_repeating_the_last_month(spark, folder):
    found = {r.item_name: r.forecast_units for r in ledger_jobs.demand_forecast(spark, folder).collect()}

    def sold(first, last):
        entries = L.counted_entries(read_table(spark, folder, "ledger")).where("transaction_type = 'sales'")
        return {r[0]: r[1] or 0 for r in entries.where(F.col("entry_date").between(first, last))
                .groupBy("item_name").agg(F.sum("units")).collect()}

    day = dt.timedelta(days=1)
    before, after = sold(CUTOFF - 29 * day, CUTOFF), sold(CUTOFF + day, CUTOFF + 30 * day)
    assert set(found) == {r[0] for r in read_table(spark, folder, "inventory").select("item_name").collect()}
    assert min(found.values()) >= 0
    assert sum(abs(x - after.get(i, 0)) for i, x in found.items()) <= sum(
        abs(before.get(i, 0) - after.get(i, 0)) for i in found)
