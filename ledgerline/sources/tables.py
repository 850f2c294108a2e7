"""Typed access to the desk's input tables.

Each table is read from ``<folder>/<name>.parquet`` and projected onto an
explicit schema, so later stages see stable types whatever the writer used,
and Parquet column pruning and filter pushdown still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names and Spark types of every input table the jobs read.
TABLE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "products": [("item_name", "string"), ("category", "string"), ("unit_price", "decimal(18,4)")],
    "inventory": [("item_name", "string"), ("category", "string"), ("unit_price", "decimal(18,4)"),
                  ("current_stock", "bigint"), ("min_stock_level", "bigint")],
    "item_aliases": [("alias", "string"), ("item_name", "string")],
    "ledger": [("id", "string"), ("item_name", "string"), ("transaction_type", "string"), ("units", "bigint"),
               ("price", "decimal(18,2)"), ("transaction_date", "string")],
    "order_lines": [("order_id", "string"), ("line_no", "int"), ("request_id", "bigint"),
                    ("request_date", "date"), ("expected_delivery_date", "date"), ("item_name", "string"),
                    ("quantity", "bigint"), ("unit_price", "decimal(18,4)")],
    "incoming_requests": [("request_id", "bigint"), ("job", "string"), ("need_size", "string"),
                          ("event", "string"), ("request", "string"), ("request_date", "string"),
                          ("received_at", "timestamp")],
    "request_history": [("request_id", "bigint"), ("mood", "string"), ("job", "string"),
                        ("need_size", "string"), ("event", "string"), ("response", "string")],
    "past_matches": [("match_id", "bigint"), ("phrase", "string"), ("item_name", "string")],
    "past_quotes": [("request_id", "bigint"), ("total_amount", "decimal(18,2)"),
                    ("quote_explanation", "string"), ("request_metadata", "string")],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def typed(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared columns and types of table ``name``."""
    return df.select([F.col(c).cast(t).alias(c) for c, t in TABLE_COLUMNS[name]])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from ``folder`` with its declared schema."""
    return typed(spark.read.parquet(table_path(folder, name)), name)
