"""Sequencing, shared-stock admission, postings and balances, against SQL and a serial model."""

import csv
import datetime as dt
import glob
import os
import tempfile
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F
from ledgerline.operators.sequencing import global_sequence, running_sum
from ledgerline.plans import ledger_jobs
from ledgerline.plans import settlement_jobs as J
from ledgerline.session import place_for


def test_sequence_and_running_sum_split_blocks(spark):
    # Made-up rows: one hot key over many small blocks, with ties on seq.
    df = spark.range(0, 2000).select(
        (F.col("id") % 7 == 0).cast("string").alias("k"), F.col("id").alias("v"),
        F.floor(F.col("id") / 2).cast("bigint").alias("s"))
    got = running_sum(df, "s", {"r": F.col("v")}, key="k", inclusive=False, block_rows=13).collect()
    rows = df.collect()
    for g in got:
        want = sum(r.v for r in rows if r.k == g.k and r.s < g.s)
        assert g.r == want
    seq = global_sequence(df, [F.col("s").desc(), F.col("v")], label="t").orderBy("seq").collect()
    assert [r.seq for r in seq] == list(range(1, 2001))
    assert [(r.s, r.v) for r in seq] == sorted(((r.s, r.v) for r in rows), key=lambda x: (-x[0], x[1]))


def _serial_allocation(decided_rows, seq):
    """Plain-Python model: judge orders one at a time, consuming stock as they are accepted.

    Gives each order's error, or None, and the lines that it restocks.
    """
    by_order = defaultdict(list)
    for r in decided_rows:
        by_order[r.order_id].append(r)
    used = defaultdict(int)
    out = {}
    for oid in sorted(by_order, key=lambda o: seq[o]):
        lines = sorted(by_order[oid], key=lambda r: r.line_no)
        outcomes = []
        for r in lines:
            s = r.stock - used[r.item_name]
            if r.min_stock_level is None:
                o = "unknown_item"
            elif s < r.quantity and r.arrival_date + dt.timedelta(days=1) < r.due_date:
                o = "restock"
            elif s < r.quantity:
                o = "insufficient_stock"
            elif s - r.quantity < r.min_stock_level:
                o = "top_up"
            else:
                o = "from_stock"
            outcomes.append((r, o, s))
        errors = [f"Unknown inventory item: {r.item_name}" if o == "unknown_item" else
                  f"Insufficient stock for item {r.item_name}: requested {r.quantity}, available {s}."
                  for r, o, s in outcomes if o in ("unknown_item", "insufficient_stock")]
        errors += [f"The order for item '{r.item_name}' will arrive on {r.arrival_date}. This is later than your "
                   f"expected delivery date: {r.due_date}."
                   for r, o, _ in outcomes if o in ("restock", "top_up") and r.arrival_date > r.due_date]
        if not errors:
            for r, o, _ in outcomes:
                if o == "from_stock":
                    used[r.item_name] += r.quantity
        out[oid] = errors[0] if errors else None, [r for r, o, _ in outcomes if o in ("restock", "top_up")]
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_allocate_stock_equals_serial_model(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    run = J.Settlement(spark, folder)
    seq = {r.order_id: r.seq for r in run.seq.collect()}
    want = _serial_allocation(run.decided.collect(), seq)
    got = {r.order_id: r for r in J.allocate_stock(spark, folder).collect()}
    assert set(got) == set(want)
    assert {o: r.error for o, r in got.items()} == {o: error for o, (error, _) in want.items()}
    assert all((r.error is None) == r.is_accepted for r in got.values())
    assert [got[o].seq for o in sorted(got, key=lambda o: seq[o])] == sorted(seq.values())


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_fulfilled_orders_share_stock_and_cash(spark, folder_name, store):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    run = J.Settlement(spark, folder)
    seq = {r.order_id: r.seq for r in run.seq.collect()}
    want = _serial_allocation(run.decided.collect(), seq)
    sold = defaultdict(Decimal)
    booked_lines = run.decided.select("order_id", "line_no")  # a line without a date of its own isn't booked
    for r in run.pricing()[1].join(booked_lines, ["order_id", "line_no"], "left_semi").collect():
        sold[r.order_id] += r.line_amount
    got = {r.order_id: r for r in J.fulfil_orders(spark, folder, store=store).collect()}
    assert got.keys() == want.keys()
    cash = ledger_jobs.cash_balance(spark, folder, None).first().cash_balance
    for oid in sorted(want, key=seq.get):
        (error, restocked), r = want[oid], got[oid]
        costs = [] if error else [x.quantity * x.unit_price for x in restocked]
        short = error is None and sum(costs) > cash
        assert (r.seq, r.is_accepted, r.error, r.restock_cost, r.cash_before, r.cash_short) == (
            seq[oid], error is None, error, sum(costs), cash, short)
        if error is None:
            cash += sold[oid] - sum(x.quantize(Decimal("0.01"), ROUND_HALF_UP) for x in costs)
        assert r.cash_after == cash
    target = place_for(spark, "fulfilled_postings", folder, store)
    booked = spark.read.parquet(target).count()
    assert {r.order_id: r for r in J.fulfil_orders(spark, folder, store=store).collect()} == got
    assert spark.read.parquet(target).count() == booked


def test_postings_and_balances_hold_invariants(spark, sf001):
    run = J.Settlement(spark, sf001)
    posted = run.postings()
    quotes = {r.order_id: r for r in run.quotes()[0].collect()}
    sales = defaultdict(Decimal)
    for r in posted.where("transaction_type = 'sales'").collect():
        sales[r.order_id] += r.price
    assert set(sales) == set(quotes)
    for oid, q in quotes.items():
        assert sales[oid] == q.discounted_total.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
    ids = [r.id for r in posted.select("id").collect()]
    assert len(ids) == len(set(ids))
    hist = {r.order_id: r for r in run.balances(posted).collect()}
    accepted = {r.order_id for r in run.verdicts.where("is_accepted").collect()}
    ordered = sorted(hist.values(), key=lambda r: r.seq)
    for prev, cur in zip(ordered, ordered[1:]):
        if cur.order_id not in accepted and prev.request_date == cur.request_date:
            assert (cur.cash_balance, cur.inventory_value) == (prev.cash_balance, prev.inventory_value)


def test_settle_orders_writes_once_and_reads_back(spark, sf001):
    base = tempfile.mkdtemp(prefix="settle-")
    store, target, path = f"{base}/store", f"{base}/ledger", f"{base}/results"
    first = J.settle_orders(spark, sf001, target, path, store)
    rows = first.collect()
    n_ledger = spark.read.parquet(target).count()
    again = J.settle_orders(spark, sf001, target, f"{base}/results2", store).collect()
    assert spark.read.parquet(target).count() == n_ledger
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    back = J.read_results_csv(spark, path).collect()
    by_id = {(r.request_id, r.response) for r in rows}
    assert {(r.request_id, r.response) for r in back} == by_id
    in_file_order = []
    for part in sorted(glob.glob(f"{path}/part-*.csv")):
        with open(part, newline="") as f:
            reader = csv.reader(f)
            assert next(reader) == J.RESULT_COLUMNS
            in_file_order.extend(row[1] for row in reader)
    assert len(in_file_order) == len(rows) and in_file_order == sorted(in_file_order)
