"""Catalog, inventory and store set-up jobs over a folder of input tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import catalog as C
from ledgerline.operators import ledger as L
from ledgerline.plans import quote_jobs
from ledgerline.session import store_root
from ledgerline.sources.store import append_once, read_stored, read_target, replace_table
from ledgerline.sources.tables import read_table


def list_inventory_items(spark: SparkSession, folder: str) -> DataFrame:
    return C.list_inventory_items(read_table(spark, folder, "inventory"))


def load_catalog(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Verdict per price-list row; accepted rows become the ``catalog`` table, the rest ``catalog_rejects``."""
    verdicts = C.load_catalog(read_table(spark, folder, "products"))
    replace_table(verdicts.where("accepted").select("item_name", "category", "unit_price"), "catalog", store)
    replace_table(verdicts.where(~F.col("accepted")), "catalog_rejects", store)
    return verdicts


def sample_inventory(spark: SparkSession, folder: str, seed: int = C.DEFAULT_SEED,
                     coverage: float = C.DEFAULT_COVERAGE) -> DataFrame:
    return C.sample_inventory(C.load_catalog(read_table(spark, folder, "products")), seed, coverage)


def opening_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return C.opening_ledger(read_table(spark, folder, "inventory"))


STORED = ["catalog", "inventory", "transactions", "quote_requests", "quotes"]


def init_store(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Create or replace the five stored tables and report their row counts.

    Each table is replaced as a whole (a new version folder, then the
    pointer), so a rerun leaves the same tables and the counts do not grow.
    """
    catalog = C.load_catalog(read_table(spark, folder, "products"))
    inventory = read_table(spark, folder, "inventory")
    tables = {
        "catalog": catalog.where("accepted").select("item_name", "category", "unit_price"),
        "inventory": inventory,
        "transactions": C.opening_ledger(inventory),
        "quote_requests": quote_jobs.request_history(spark, folder),
        "quotes": quote_jobs.quotes(spark, folder),
    }
    for name, df in tables.items():
        replace_table(df, name, store)
    counts = None
    for name in STORED:
        c = read_stored(spark, name, store).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def append_transactions(spark: SparkSession, folder: str, target: str | None = None,
                        store: str | None = None) -> DataFrame:
    """Append the ledger table as one batch to ``target`` and return the entries written.

    Invalid rows are set aside in the ``append_rejects`` table. Without a
    target, a new empty ledger folder under the store is used.
    """
    return append_batch(spark, read_table(spark, folder, "ledger"), target, store)


def append_batch(spark: SparkSession, batch: DataFrame, target: str | None = None, store: str | None = None) -> DataFrame:
    """Append the ledger rows ``batch`` to ``target``; entries that it holds already are not written again."""
    replace_table(L.flag_transactions(batch).where(~F.col("is_valid")), "append_rejects", store)
    target = target or f"{store_root(spark, store)}/ledger_appends/{uuid.uuid4().hex}"
    return append_once(L.entries_to_append(batch, read_target(spark, target)), target, ["id"])
