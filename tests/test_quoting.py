"""Quote history, search and pricing, compared with their SQL and with worked examples."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import history as H
from ledgerline.operators import quoting as Q
from ledgerline.plans import quote_jobs as J
from tests.oracle import assert_matches

CASES = [
    (J.unpack_quote_metadata, H.UNPACK_QUOTE_METADATA_SQL, False),
    (J.read_quote_history, H.READ_QUOTE_HISTORY_SQL, True),
    (J.read_request_history, H.READ_REQUEST_HISTORY_SQL, True),
    (J.quote_history, H.QUOTE_HISTORY_SQL, False),
    (J.search_quotes, Q.search_quotes_sql(J.DEFAULT_TERMS), False),
    (J.similar_quotes, Q.SIMILAR_QUOTES_SQL, False),
    (J.choose_discount_policy, Q.CHOOSE_DISCOUNT_POLICY_SQL, False),
    (J.apply_discounts, Q.APPLY_DISCOUNTS_SQL, False),
    (J.allocate_discounts, Q.ALLOCATE_DISCOUNTS_SQL, False),
    (J.build_quotes, Q.BUILD_QUOTES_SQL, False),
    (J.discount_policy_mix, Q.DISCOUNT_POLICY_MIX_SQL, False),
]


@pytest.mark.parametrize("job,sql,stores", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_matches_sql(spark, store, job, sql, stores, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    df = job(spark, folder, store=store) if stores else job(spark, folder)
    assert_matches(df, folder, sql)


def test_metadata_literals(spark):
    # Made-up metadata strings in every shape the parser must handle.
    rows = [("{'job_type': 'a', 'order_size': 'b', 'event_type': 'c'}", ("a", "b", "c")),
            ('{"job_type": "a", "order_size": "b"}', ("a", "b", "")),
            ("{'job_type': 'a', 'order_size': 'b', 'event_type': None}", ("a", "b", None)),
            ("{}", ("", "", "")),
            ("{'job_type': 'cut", ("", "", "")),
            (None, ("", "", ""))]
    df = spark.createDataFrame([(1, m) for m, _ in rows], "request_id bigint, request_metadata string")
    got = [tuple(r[k] for k in H.METADATA_KEYS) for r in H.unpack_metadata(df).collect()]
    assert got == [w for _, w in rows]


@pytest.mark.parametrize("total,policy,percent,want", [
    ("87.50", "PERCENTAGE", 10, "79"), ("162.50", "PERCENTAGE", 10, "146"), ("145.00", "PERCENTAGE", 10, "131"),
    ("64.00", "ROUND_DOWN", None, "60"), ("82.00", "ROUND_DOWN", None, "80"), ("0.40", "ROUND_DOWN", None, "0.40"),
    ("12.34", "NO_DISCOUNT", None, "12.34"), ("0.30", "PERCENTAGE", 10, "0.30")])
def test_discounted_total(spark, total, policy, percent, want):
    df = spark.createDataFrame([(Decimal(total), policy, percent)], "l decimal(38,4), p string, pct int")
    assert df.select(Q.discounted_total(F.col("l"), F.col("p"), F.col("pct"))).first()[0] == Decimal(want)


def test_explanation_policy(spark):
    texts = ["A 15% discount applied.", "We ROUNDED the total down.", "around 100% discount", "5 %discount",
             "no mention", None, "x12% Discount", "1005% discount"]
    df = spark.createDataFrame([(t,) for t in texts], "e string")
    got = [(r[0]["policy"], r[0]["percent"]) if r[0] else None
           for r in df.select(Q.explanation_policy(F.col("e"))).collect()]
    assert got == [("PERCENTAGE", 15), ("ROUND_DOWN", None), None, None, None, None, ("PERCENTAGE", 12), None]


def test_rendered_quotes_contain_their_figures(spark, sf001):
    quotes = {r.order_id: r for r in J.build_quotes(spark, sf001).collect()}
    texts = {r.order_id: r.customer_quote for r in J.render_quote_text(spark, sf001).collect()}
    assert quotes and set(quotes) == set(texts)
    for oid, q in quotes.items():
        text = texts[oid]
        for item in q.quote_items:
            assert item.item_name in text and str(item.quantity) in text
            assert f"{item.discounted_price:.3f}" in text
        two = q.discount_amount.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
        total = q.discounted_total.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
        assert f"{two}" in text and f"{total}" in text


def test_search_options(spark, sf001):
    plain = J.search_quotes(spark, sf001, ["copy_paper"]).count()
    wild = J.search_quotes(spark, sf001, ["copy_paper"], wildcards=True).count()
    assert plain == 0 and wild > 0
    assert J.search_quotes(spark, sf001, [], limit=7).count() == 7


def test_caller_policy_overrides_history(spark, sf001):
    rows = J.apply_discounts(spark, sf001, policy=("NO_DISCOUNT", None)).collect()
    assert rows and all(r.discounted_total == r.list_total and r.policy == "NO_DISCOUNT" for r in rows)


def test_responses_follow_the_verdicts(spark, sf001):
    from ledgerline.plans import order_jobs
    verdicts = {r.order_id: r for r in order_jobs.admit_orders(spark, sf001).collect()}
    quotes = {r.order_id: r for r in J.build_quotes(spark, sf001).collect()}
    responses = J.render_responses(spark, sf001).collect()
    assert {r.order_id for r in responses} == set(verdicts)
    for r in responses:
        v = verdicts[r.order_id]
        assert r.is_success == v.is_accepted
        if v.is_accepted:
            total, rest = r.response.split(", ", 1)
            assert total == str(int(quotes[r.order_id].discounted_total))
            assert rest.endswith('{"job_type":"","order_size":"","event_type":""}')
        else:
            assert r.response == "Ordering Error: " + v.error
