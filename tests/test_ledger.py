"""Ledger counting, stock, cash and reports, compared with their SQL on real and odd tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import ledger as L
from ledgerline.operators import reports as R
from ledgerline.operators import stock as S
from ledgerline.plans import ledger_jobs as J
from tests.oracle import assert_matches

CASES = [
    (J.validate_transactions, L.VALIDATE_TRANSACTIONS_SQL, True),
    (J.deduplicate_ledger, L.DEDUPLICATE_LEDGER_SQL, True),
    (J.ledger_as_of, L.LEDGER_AS_OF_SQL, False),
    (J.stock_snapshot, S.STOCK_SNAPSHOT_SQL, False),
    (J.stock_level, S.STOCK_LEVEL_SQL, False),
    (J.cash_balance, S.CASH_BALANCE_SQL, False),
    (J.inventory_valuation, S.INVENTORY_VALUATION_SQL, False),
    (J.top_sellers, S.TOP_SELLERS_SQL, False),
    (J.financial_report_series, R.FINANCIAL_REPORT_SERIES_SQL, True),
    (J.daily_stock_positions, S.DAILY_STOCK_POSITIONS_SQL, False),
    (J.reorder_candidates, S.REORDER_CANDIDATES_SQL, False),
]


@pytest.mark.parametrize("job,sql,stores", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_matches_sql(spark, store, job, sql, stores, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    df = job(spark, folder, store=store) if stores else job(spark, folder)
    assert_matches(df, folder, sql)


def test_financial_report_picks_top_sellers_within_tasks(spark, sf001, capsys):
    J.financial_report(spark, sf001).explain()
    assert "TakeOrderedAndProject(limit=5" in capsys.readouterr().out


def test_financial_report_parts_agree(spark, sf001):
    report = J.financial_report(spark, sf001).first()
    cash = J.cash_balance(spark, sf001).first()["cash_balance"]
    val = J.inventory_valuation(spark, sf001).collect()
    assert report["cash_balance"] == cash
    assert report["inventory_value"] == sum(r["value"] for r in val)
    assert report["total_assets"] == report["cash_balance"] + report["inventory_value"]
    assert [r["item_name"] for r in report["inventory_summary"]] == sorted(r["item_name"] for r in val)
    top = J.top_sellers(spark, sf001).orderBy("rank").collect()
    assert [t["item_name"] for t in report["top_selling_products"]] == [t["item_name"] for t in top]


def test_period_report_matches_two_reports(spark, sf001):
    rows = {r["point"]: r for r in J.period_report(spark, sf001).collect()}
    assert set(rows) == {"first", "last"}
    for r in rows.values():
        rep = J.financial_report(spark, sf001, r["as_of_date"]).first()
        assert r["cash_balance"] == rep["cash_balance"]
        assert r["inventory_value"] == rep["inventory_value"]


def test_counting_rules_on_made_up_rows(spark):
    # Made-up ledger rows covering copies, bad types, bad dates and time parts.
    rows = [
        ("a", "Pens", "stock_orders", 10, "5.00", "2025-01-01T00:00:00"),
        ("a", "Pens", "stock_orders", 10, "5.00", "2025-01-01T00:00:00"),
        (None, "Pens", "sales", 3, "9.00", "2025-01-02"),
        (None, "Pens", "sales", 3, "9.00", "2025-01-02"),
        ("b", "Pens", "Sales", 1, "1.00", "2025-01-02"),
        ("c", "Pens", "sales", 1, "1.00", "2025-02-30"),
        ("d", "Pens", "sales", 1, "1.00", " 2025-01-03T10:00 "),
        ("e", None, "sales", None, "100.00", "2025-01-01"),
    ]
    df = spark.createDataFrame(rows, "id string, item_name string, transaction_type string, units bigint, "
                                     "price string, transaction_date string")
    df = df.withColumn("price", F.col("price").cast("decimal(18,2)"))
    counted = L.counted_entries(df, dt.date(2025, 1, 3))
    assert counted.count() == 5
    stock = {r["item_name"]: r["stock"] for r in S.stock_snapshot(counted).collect()}
    assert stock == {"Pens": 10 - 3 - 3 - 1}
    assert S.cash_balance(counted, "2025-01-03").first()["cash_balance"] == 100 + 9 + 9 + 1 - 5
    flagged = {r["id"]: r["reason"] for r in L.flag_transactions(df).collect() if r["id"]}
    assert flagged["b"] == "invalid transaction_type" and flagged["c"] == "invalid transaction_date"
    assert flagged["d"] is None


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_bounded_top_sellers_equal_exact(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    assert_matches(J.approx_top_sellers(spark, folder), folder, S.TOP_SELLERS_SQL)


def test_bounded_top_sellers_with_few_groups(spark):
    # Made-up ledger with three sellers and a copy that must count once.
    rows = [("a", "X", "sales", 1, "5.00", "2025-01-01"), ("a", "X", "sales", 1, "5.00", "2025-01-01"),
            ("b", "Y", "sales", 2, "7.00", "2025-01-02"), (None, None, "sales", None, "9.00", "2025-01-01")]
    df = spark.createDataFrame(rows, "id string, item_name string, transaction_type string, units bigint, "
                                     "price string, transaction_date string").withColumn(
        "price", F.col("price").cast("decimal(18,2)"))
    got = [(r.item_name, r.total_revenue) for r in S.top_sellers_bounded(df, "2025-12-31").orderBy("rank").collect()]
    assert got == [(None, 9), ("Y", 7), ("X", 5)]


def test_top_sellers_without_opening_cash(spark, sf001):
    names = [r.item_name for r in J.top_sellers(spark, sf001, include_opening_cash=False).collect()]
    assert len(names) == 5 and None not in names


def test_stock_aging_of_made_up_entries(spark):
    """Sales take the oldest goods; returned units that no purchase explains have no date."""
    inventory = spark.createDataFrame([("pens",), ("cups",), ("bags",)], "item_name string")
    day = lambda n: dt.date(2026, 1, n)
    rows = [("pens", "stock_orders", 10, day(1)), ("pens", "stock_orders", 5, day(3)), ("pens", "sales", 12, day(2)),
            ("cups", "stock_orders", 4, day(1)), ("cups", "sales", -3, day(2)), ("bags", "sales", 1, day(1)),
            ("mugs", "stock_orders", 9, day(1))]
    counted = spark.createDataFrame(rows, "item_name string, transaction_type string, units long, entry_date date")
    found = S.stock_aging(counted, inventory, day(11)).collect()
    assert {tuple(r) for r in found} == {("pens", day(3), 3, 8), ("cups", day(1), 4, 10), ("cups", None, 3, None)}
    assert len(found) == 3


def test_jobs_scan_the_ledger_once(spark, sf001, capsys):
    for job in (J.cash_balance, J.stock_snapshot, J.ledger_as_of, J.stock_aging):
        job(spark, sf001).explain("simple")
        scans = [x for x in capsys.readouterr().out.splitlines() if "FileScan" in x and "transaction_date" in x]
        assert len(scans) == 1, job.__name__
