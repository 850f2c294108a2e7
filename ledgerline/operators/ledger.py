"""Ledger hygiene and counting rules.

The ledger is append-only and event-sourced: a ``stock_orders`` row adds units
and spends cash, a ``sales`` row removes units and brings cash in. Stock, cash
and value on any date are derived from it. Before anything is summed the rows
are checked (only the two entry types and a readable ISO date count) and the
copies that retried appends left behind (same non-null id, equal in every
column) are collapsed to one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import iso_prefix_date

LEDGER_COLUMNS = ["id", "item_name", "transaction_type", "units", "price", "transaction_date"]
ENTRY_TYPES = ["sales", "stock_orders"]
DEFAULT_AS_OF = dt.date(2026, 6, 30)


def _as_of_lit(as_of) -> Column:
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def flag_transactions(ledger: DataFrame) -> DataFrame:
    """Every ledger row with its normalised ``entry_date`` and a verdict.

    ``reason`` names the first failed rule ('invalid transaction_type', then
    'invalid transaction_date'); ``is_valid`` is true when nothing failed.
    Nulls in other columns are not a reason: a null item is the opening cash.
    """
    entry_date = iso_prefix_date(F.col("transaction_date"))
    type_ok = F.coalesce(F.col("transaction_type").isin(ENTRY_TYPES), F.lit(False))
    reason = (F.when(~type_ok, F.lit("invalid transaction_type"))
              .when(entry_date.isNull(), F.lit("invalid transaction_date")))
    return (ledger.select(*LEDGER_COLUMNS, entry_date.alias("entry_date"))
            .withColumn("reason", reason)
            .withColumn("is_valid", F.col("reason").isNull())
            .select(*LEDGER_COLUMNS, "entry_date", "is_valid", "reason"))


def deduplicate(ledger: DataFrame) -> DataFrame:
    """Collapse copies left by retried appends, counting how many each row stands for.

    Rows with a non-null id that agree in every column become one row; rows
    without an id cannot be told apart from a second real entry and are all
    kept. The aggregation shuffles on the full row, whose hash spreads evenly
    even when one product dominates the ledger.
    """
    return (ledger.select(*LEDGER_COLUMNS, _own_row()).groupBy(*LEDGER_COLUMNS, "_own_row")
            .agg(F.count(F.lit(1)).alias("copies")).drop("_own_row"))


def _own_row() -> Column:
    """A number of its own for each row without an id, null for the others.

    Grouping by it as well keeps rows without an id apart, so one scan serves both kinds.
    """
    return F.when(F.col("id").isNull(), F.monotonically_increasing_id()).alias("_own_row")


def text_bound(as_of) -> str:
    """ISO text of the day after ``as_of``: every entry dated on or before ``as_of`` has a
    date text below it (ISO dates sort as text, and leading white space sorts lower still),
    so ``transaction_date < text_bound`` is a safe filter for Parquet to push to the scan
    and skip row groups by their min/max statistics."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return (as_of + dt.timedelta(days=1)).isoformat()


def counted_entries(ledger: DataFrame, as_of=None, kinds: list[str] = ENTRY_TYPES) -> DataFrame:
    """The entries that count: valid type and date, retried copies once.

    With ``as_of`` only entries dated on or before it are kept, and only those
    of the given ``kinds``. Both filters run before the de-duplication shuffle
    (copies share their date and type), so they shrink the shuffle too.
    """
    entry_date = iso_prefix_date(F.col("transaction_date"))
    rows = ledger.where(F.col("transaction_type").isin(kinds))
    if as_of is not None:
        rows = rows.where(F.col("transaction_date") < F.lit(text_bound(as_of)))
    valid = rows.withColumn("entry_date", entry_date).where(F.col("entry_date").isNotNull())
    if as_of is not None:
        valid = valid.where(F.col("entry_date") <= _as_of_lit(as_of))
    return valid.select(*LEDGER_COLUMNS, "entry_date", _own_row()).distinct().select(
        "id", "item_name", "transaction_type", "units", "price", "entry_date")


ENTRY_COLUMNS = ["id", "transaction_type", "item_name", "units", "price", "entry_date"]


def entries_to_append(ledger: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Valid, de-duplicated entries of a batch, each with an id that is unique and stable.

    ``existing`` (ENTRY_COLUMNS) are the entries already in the target. An entry
    whose id belongs to a different one there gets the id that it would have
    got beside that one in a single batch. An entry that is there already,
    under its own or such an id, is left out.

    A row keeps its own id unless another distinct row carries the same id;
    then the first of them (by content) keeps it and the others get an id
    derived from id and content. Rows without an id get one derived from
    their content and their occurrence number among identical rows, so a
    replay of the same batch yields the same ids. Both windows are keyed by
    an id or by the whole row, groups that hold a handful of rows.
    """
    valid = flag_transactions(ledger).where("is_valid")
    content = F.to_json(F.struct("item_name", "transaction_type", "units", "price", "transaction_date"))
    with_id = (valid.where(F.col("id").isNotNull()).dropDuplicates(LEDGER_COLUMNS)
               .withColumn("_content", content)
               .withColumn("_n", F.row_number().over(Window.partitionBy("id").orderBy("_content"))))
    if existing is not None:
        taken = existing.select(F.col("id").alias("_taken"), entry_content().alias("_theirs"))
        with_id = with_id.join(taken, F.col("id") == F.col("_taken"), "left").where(
            F.col("_theirs").isNull() | (F.col("_theirs") != entry_content()))
    else:
        with_id = with_id.withColumn("_taken", F.lit(None))
    with_id = with_id.withColumn("id", F.when((F.col("_n") == 1) & F.col("_taken").isNull(), F.col("id")).otherwise(
        F.md5(F.concat_ws(":", F.col("id"), F.col("_content")))))
    without_id = (valid.where(F.col("id").isNull())
                  .withColumn("_content", content)
                  .withColumn("_n", F.row_number().over(Window.partitionBy("_content").orderBy("_content")))
                  .withColumn("id", F.md5(F.concat_ws(":", F.lit("entry"), F.col("_content"),
                                                      F.col("_n").cast("string")))))
    entries = with_id.select(ENTRY_COLUMNS).unionByName(without_id.select(ENTRY_COLUMNS))
    return entries if existing is None else entries.join(existing.select("id").distinct(), "id", "left_anti")


def entry_content() -> Column:
    """All of an entry but its id, as text."""
    return F.to_json(F.struct("item_name", "transaction_type", "units", "price", "entry_date"))


def signed_units() -> Column:
    """Units moved into stock: purchases add, sales subtract, null adds 0."""
    u = F.coalesce(F.col("units"), F.lit(0).cast("bigint"))
    return F.when(F.col("transaction_type") == "stock_orders", u).otherwise(-u)


def signed_cash() -> Column:
    """Cash moved in: sales add their price, purchases subtract it, null adds 0."""
    p = F.coalesce(F.col("price"), F.lit(0).cast("decimal(18,2)"))
    return F.when(F.col("transaction_type") == "sales", p).otherwise(-p)


# DuckDB form of the counting rules, shared by the reference SQL of the ledger
# queries: valid types and ISO dates only, copies with a non-null id once.
COUNTED_LEDGER_SQL = r"""
counted AS (
  SELECT id, item_name, transaction_type, units, price, entry_date FROM (
    SELECT DISTINCT id, item_name, transaction_type, units, price, transaction_date,
           TRY_CAST(substr(trim(transaction_date), 1, 10) AS DATE) AS entry_date
    FROM ledger
    WHERE id IS NOT NULL AND transaction_type IN ('sales', 'stock_orders')
      AND regexp_matches(trim(transaction_date), '^\d{4}-\d{2}-\d{2}(T|$)')
  ) WHERE entry_date IS NOT NULL
  UNION ALL
  SELECT id, item_name, transaction_type, units, price,
         TRY_CAST(substr(trim(transaction_date), 1, 10) AS DATE) AS entry_date
  FROM ledger
  WHERE id IS NULL AND transaction_type IN ('sales', 'stock_orders')
    AND regexp_matches(trim(transaction_date), '^\d{4}-\d{2}-\d{2}(T|$)')
    AND TRY_CAST(substr(trim(transaction_date), 1, 10) AS DATE) IS NOT NULL
),
signed AS (
  SELECT *,
    CASE WHEN transaction_type = 'stock_orders' THEN coalesce(units, 0) ELSE -coalesce(units, 0) END AS d_units,
    CASE WHEN transaction_type = 'sales' THEN coalesce(price, 0) ELSE -coalesce(price, 0) END AS d_cash
  FROM counted
)"""

VALIDATE_TRANSACTIONS_SQL = r"""
WITH d AS (
  SELECT *, CASE WHEN regexp_matches(trim(transaction_date), '^\d{4}-\d{2}-\d{2}(T|$)')
                 THEN TRY_CAST(substr(trim(transaction_date), 1, 10) AS DATE) END AS entry_date
  FROM ledger)
SELECT id, item_name, transaction_type, units, price, transaction_date, entry_date,
  (reason IS NULL) AS is_valid, reason
FROM (SELECT *, CASE WHEN transaction_type IS NULL OR transaction_type NOT IN ('sales', 'stock_orders')
                     THEN 'invalid transaction_type'
                     WHEN entry_date IS NULL THEN 'invalid transaction_date' END AS reason FROM d)
"""

DEDUPLICATE_LEDGER_SQL = r"""
SELECT id, item_name, transaction_type, units, price, transaction_date, count(*)::BIGINT AS copies
FROM ledger WHERE id IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT id, item_name, transaction_type, units, price, transaction_date, 1::BIGINT AS copies
FROM ledger WHERE id IS NULL
"""

LEDGER_AS_OF_SQL = "WITH " + COUNTED_LEDGER_SQL + r"""
SELECT id, item_name, transaction_type, units, price, entry_date FROM counted
WHERE entry_date <= DATE '2026-06-30'
"""

LIVE_STOCK_LEVELS_SQL = "WITH " + COUNTED_LEDGER_SQL + r"""
SELECT item_name, sum(d_units)::BIGINT AS stock, count(*)::BIGINT AS entry_count
FROM signed WHERE item_name IS NOT NULL GROUP BY item_name
"""

LIVE_CASH_BALANCE_SQL = "WITH " + COUNTED_LEDGER_SQL + r"""
SELECT coalesce(sum(d_cash), 0)::DECIMAL(38,2) AS cash_balance, count(*)::BIGINT AS entry_count FROM signed
"""
