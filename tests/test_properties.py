"""Invariants over generated inputs, and plan checks."""

import os
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators import quoting as Q
from ledgerline.plans import ledger_jobs, order_jobs

line = st.tuples(st.integers(min_value=1, max_value=20000),
                 st.decimals(min_value=Decimal("0.0001"), max_value=Decimal("50"), places=4))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(line, min_size=1, max_size=6),
       policy=st.sampled_from([("PERCENTAGE", 10), ("PERCENTAGE", 37), ("ROUND_DOWN", None), ("NO_DISCOUNT", None)]))
def test_line_amounts_add_up_to_the_quoted_total(spark, lines, policy):
    # Generated order lines; the invariant holds for any quantities and prices.
    rows = [("o", i + 1, "item", q, p) for i, (q, p) in enumerate(lines)]
    df = spark.createDataFrame(rows, "order_id string, line_no int, item_name string, quantity bigint, "
                                     "unit_price decimal(18,4)")
    totals = df.groupBy("order_id").agg(
        F.sum((F.col("quantity") * F.col("unit_price")).cast("decimal(38,4)")).cast("decimal(38,4)")
        .alias("list_total"))
    policies = spark.createDataFrame([("o", policy[0], policy[1])], "order_id string, policy string, percent int")
    disc = Q.apply_discounts(totals, policies)
    d = disc.first()
    assert d.discounted_total <= d.list_total and d.discounted_total >= 0
    alloc = Q.allocate_discounts(df, disc).collect()
    cents = d.discounted_total.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
    assert sum(r.line_amount for r in alloc) == cents
    assert all(r.line_amount >= 0 for r in alloc)


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_admission_does_not_depend_on_partitioning(spark, sf001, parts):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        got = sorted(tuple(r) for r in order_jobs.admit_orders(spark, sf001)
                     .select("order_id", "is_accepted", "error").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    want = sorted(tuple(r) for r in order_jobs.admit_orders(spark, sf001)
                  .select("order_id", "is_accepted", "error").collect())
    assert got == want


def test_as_of_cut_off_reaches_the_scan(spark, sf001):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        df = ledger_jobs.cash_balance(spark, sf001, "2025-03-31")
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    assert "LessThan(transaction_date,2025-04-01)" in plan
