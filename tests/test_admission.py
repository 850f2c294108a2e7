"""Order validation and admission, compared with their SQL and with hand-worked cases."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import admission as A
from ledgerline.operators import ledger as L
from ledgerline.plans import order_jobs as J
from tests.oracle import assert_matches

CASES = [
    (J.validate_orders, A.VALIDATE_ORDERS_SQL, True),
    (J.unknown_items, A.UNKNOWN_ITEMS_SQL, False),
    (J.lookup_items, A.LOOKUP_ITEMS_SQL, False),
    (J.stock_at_order_date, A.STOCK_AT_ORDER_DATE_SQL, False),
    (J.supplier_delivery_dates, A.SUPPLIER_DELIVERY_DATES_SQL, False),
    (J.restock_decisions, A.RESTOCK_DECISIONS_SQL, False),
    (J.restock_cash_check, A.RESTOCK_CASH_CHECK_SQL, False),
    (J.restock_delivery_check, A.RESTOCK_DELIVERY_CHECK_SQL, False),
    (J.admit_orders, A.ADMIT_ORDERS_SQL, False),
    (J.order_totals, A.ORDER_TOTALS_SQL, False),
    (J.restock_plan, A.RESTOCK_PLAN_SQL, False),
    (J.order_outcome_summary, A.ORDER_OUTCOME_SUMMARY_SQL, False),
]


@pytest.mark.parametrize("job,sql,stores", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_matches_sql(spark, store, job, sql, stores, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    df = job(spark, folder, store=store) if stores else job(spark, folder)
    assert_matches(df, folder, sql)


def test_lead_time_boundaries(spark):
    df = spark.createDataFrame([(q,) for q in [-1, 0, 10, 11, 100, 101, 1000, 1001]], "q bigint")
    got = [r[0] for r in df.orderBy("q").select(A.lead_days(df.q)).collect()]
    assert got == [0, 0, 0, 1, 1, 4, 4, 7]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "order_id string, line_no int, request_id bigint, request_date date, "
                                       "expected_delivery_date date, item_name string, quantity bigint, "
                                       "unit_price decimal(18,4)")


def test_hand_worked_orders(spark):
    # Made-up stock and orders: every outcome and every error message once.
    d = dt.date
    inventory = spark.createDataFrame(
        [("Glossy paper", "paper", Decimal("0.2"), 587, 100), ("Cardstock", "paper", Decimal("0.15"), 595, 100)],
        "item_name string, category string, unit_price decimal(18,4), current_stock bigint, min_stock_level bigint")
    ledger = spark.createDataFrame(
        [("o1", "Glossy paper", "stock_orders", 587, Decimal("117.40"), "2025-01-01T00:00:00"),
         ("o2", "Cardstock", "stock_orders", 595, Decimal("89.25"), "2025-01-01T00:00:00"),
         (None, None, "sales", None, Decimal("100.00"), "2025-01-01T00:00:00")],
        "id string, item_name string, transaction_type string, units bigint, price decimal(18,2), "
        "transaction_date string")
    lines = _lines(spark, [
        ("a", 1, 1, d(2025, 4, 1), d(2025, 4, 15), "Glossy paper", 200, Decimal("0.2")),
        ("b", 1, 2, d(2025, 4, 7), d(2025, 4, 15), "Glossy paper", 2000, Decimal("0.2")),
        ("c", 1, 3, d(2025, 4, 7), d(2025, 4, 16), "Glossy paper", 2000, Decimal("0.2")),
        ("e", 1, 4, d(2025, 4, 7), d(2025, 4, 8), "Cardstock", 500, Decimal("0.15")),
        ("f", 1, 5, d(2025, 4, 7), None, "Nope", 5, Decimal("1")),
        ("g", 1, 6, d(2025, 4, 7), None, "Cardstock", 10, Decimal("0.15")),
        ("g", 2, 6, d(2025, 4, 7), None, "Glossy paper", 500, Decimal("0.2")),
    ])
    counted = L.counted_entries(ledger)
    decided = A.decide_lines(A.line_stock(A.valid_lines(lines), counted), inventory)
    outcomes = {(r.order_id, r.line_no): r.outcome for r in decided.collect()}
    assert outcomes == {("a", 1): "from_stock", ("b", 1): "insufficient_stock", ("c", 1): "restock",
                        ("e", 1): "top_up", ("f", 1): "unknown_item", ("g", 1): "from_stock",
                        ("g", 2): "top_up"}
    verdicts = {r.order_id: r for r in A.order_verdicts(decided, F.lit(Decimal("100.00"))).collect()}
    assert verdicts["a"].is_accepted and verdicts["a"].restock_items == []
    assert verdicts["b"].error == "Insufficient stock for item Glossy paper: requested 2000, available 587."
    assert verdicts["c"].error == "Insufficient cash to fulfill the order: required 400.00, available 100.00."
    assert verdicts["e"].error == ("The order for item 'Cardstock' will arrive on 2025-04-11. "
                                   "This is later than your expected delivery date: 2025-04-08.")
    assert verdicts["f"].error == "Unknown inventory item: Nope"
    assert verdicts["g"].is_accepted
    assert [(r.item_name, r.quantity) for r in verdicts["g"].restock_items] == [("Glossy paper", 500)]


def test_undated_lines_count_from_a_given_day(spark):
    day = dt.date(2026, 3, 1)
    lines = spark.createDataFrame([("a", 1, 50, None), ("b", 1, 50, dt.date(2026, 2, 1))],
                                  "order_id string, line_no int, quantity long, request_date date")
    arrivals = lambda **given: {r.order_id: r.arrival_date for r in A.supplier_delivery_dates(lines, **given).collect()}
    assert arrivals() == {"a": None, "b": dt.date(2026, 2, 2)}
    assert arrivals(undated=day) == {"a": dt.date(2026, 3, 2), "b": dt.date(2026, 2, 2)}
