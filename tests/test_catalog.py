"""Catalog, sampled inventory, opening ledger, store set-up and idempotent appends."""

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import catalog as C
from ledgerline.operators import ledger as L
from ledgerline.plans import catalog_jobs as J
from ledgerline.sources.tables import read_table
from tests.oracle import assert_matches, duck

CASES = [
    (J.list_inventory_items, C.LIST_INVENTORY_ITEMS_SQL, False),
    (J.load_catalog, C.LOAD_CATALOG_SQL, True),
    (J.sample_inventory, C.SAMPLE_INVENTORY_SQL, False),
    (J.opening_ledger, C.OPENING_LEDGER_SQL, False),
]


@pytest.mark.parametrize("job,sql,stores", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_matches_sql(spark, store, job, sql, stores, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    df = job(spark, folder, store=store) if stores else job(spark, folder)
    assert_matches(df, folder, sql)


def test_opening_assets_equal_opening_cash(spark, sf001):
    rows = J.opening_ledger(spark, sf001).collect()
    ids = [r.id for r in rows]
    assert len(set(ids)) == len(ids) and all(ids)
    cash = [r for r in rows if r.item_name is None]
    assert len(cash) == 1 and cash[0].price == C.OPENING_CASH


def test_init_store_rerun_gives_same_counts(spark, odd, store):
    first = {r.table_name: r.row_count for r in J.init_store(spark, odd, store).collect()}
    second = {r.table_name: r.row_count for r in J.init_store(spark, odd, store).collect()}
    assert first == second and set(first) == set(J.STORED)
    con = duck(odd)
    assert first["inventory"] == con.sql("SELECT count(*) FROM inventory").fetchall()[0][0]
    assert first["transactions"] == first["inventory"] + 1


def test_append_is_valid_unique_and_replay_safe(spark, odd):
    target = tempfile.mkdtemp(prefix="ledger-target-") + "/ledger"
    store = tempfile.mkdtemp(prefix="ledgerline-store-")
    written = J.append_transactions(spark, odd, target, store)
    rows = written.collect()
    ids = [r.id for r in rows]
    assert all(ids) and len(ids) == len(set(ids))
    con = duck(odd)
    want = con.sql("WITH " + L.COUNTED_LEDGER_SQL.replace("counted AS", "c AS", 1).split(",\nsigned AS")[0]
                   + " SELECT count(*) FROM c").fetchall()[0][0]
    assert len(rows) == want
    again = J.append_transactions(spark, odd, target, store)
    assert again.count() == 0
    assert spark.read.parquet(target).count() == len(rows)
    own = {r.id for r in read_table(spark, odd, "ledger").where(F.col("id").isNotNull()).select("id").collect()}
    assert len(own & set(ids)) > 0


LEDGER = "id string, item_name string, transaction_type string, units long, price decimal(18,2), transaction_date string"


def test_a_later_entry_with_a_used_id_is_kept(spark, store):
    # Made-up entries: "a" names one in the first batch and others later on.
    entry = lambda id, units: (id, "cover card", "sales", units, Decimal(units), "2025-03-01")
    target = f"{store}/target"
    append = lambda *entries: J.append_batch(spark, spark.createDataFrame(entries, LEDGER), target, store).collect()
    assert [r.id for r in append(entry("a", 1), entry("b", 2), entry("a", 1))] in (["a", "b"], ["b", "a"])
    later = append(entry("a", 3), entry("a", 1), entry("a", 4), entry("c", 5))
    assert {r.units for r in later} == {3, 4, 5}
    ids = {r.units: r.id for r in later}
    assert ids[5] == "c" and len({*ids.values(), "a", "b"}) == 5
    assert append(entry("a", 4)) == append(entry("a", 3), entry("a", 1), entry("a", 4), entry("c", 5)) == []
    assert spark.read.parquet(target).count() == 5
