"""Past requests and quotes: reading, metadata unpacking and the joined quote history.

A past quote is tied to the request it answered by ``request_id``. Its
metadata is stored as a dictionary literal (``{'job_type': ..., ...}``),
which is parsed here with regular expressions that accept exactly the
literal's grammar: quoted keys, quoted string values or the bare word
``None``, separated by commas. Anything else, such as a literal cut short,
counts as unreadable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HISTORY_DATE = dt.date(2025, 1, 1)
METADATA_KEYS = ["job_type", "order_size", "event_type"]

# Pieces of the dictionary-literal grammar (no escapes inside quotes).
_QUOTED = r"""(?:'[^']*'|"[^"]*")"""
_VALUE = r"""(?:'[^']*'|"[^"]*"|None)"""
_ENTRY = rf"\s*{_QUOTED}\s*:\s*{_VALUE}\s*"
LITERAL_PATTERN = rf"^\s*\{{(?:{_ENTRY}(?:,{_ENTRY})*,?)?\s*\}}\s*$"


_ONE_ENTRY = rf"""{_QUOTED}\s*:\s*({_VALUE})"""


def metadata_value(meta: Column, key: str) -> Column:
    """Value of ``key`` in a dictionary literal: the text, null for None, '' when absent or unreadable.

    When a key repeats, the last entry wins, as in the literal's own language.
    """
    # Whole entries are read from left to right, so what looks like a key inside a quoted value isn't one.
    entries = F.filter(F.regexp_extract_all(meta, F.lit(_ONE_ENTRY), 0), lambda x: x.rlike(rf"""^['"]{key}['"]"""))
    raw = F.when(F.size(entries) > 0, F.regexp_extract(F.element_at(entries, -1), _ONE_ENTRY, 1))
    unquoted = F.substring(raw, F.lit(2), F.length(raw) - 2)
    value = F.when(raw.isNull(), F.lit("")).when(raw == "None", F.lit(None).cast("string")).otherwise(unquoted)
    return F.when(meta.isNotNull() & meta.rlike(LITERAL_PATTERN), value).otherwise(F.lit(""))


def unpack_metadata(quotes: DataFrame) -> DataFrame:
    return quotes.select("*", *[metadata_value(F.col("request_metadata"), k).alias(k) for k in METADATA_KEYS])


REQUEST_CSV = "mood string, job string, need_size string, event string, response string"


def read_request_csv(spark: SparkSession, path: str) -> DataFrame:
    """Past requests from the CSV files in ``path``, with ``id`` = their position from 1, in the files' name order.

    The files have a header and the columns of REQUEST_CSV. Records end with a line feed; quoted texts may span lines,
    of any kind, and hold doubled quotes. A
    file with such texts is read by one task, so its records keep their order there. Each file's count gives where
    the next one's ids start, and no record moves. Texts come back as written, but empty ones as null.
    """
    rows = (spark.read.schema(REQUEST_CSV).option("header", True).option("multiLine", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("maxCharsPerColumn", -1).option("lineSep", "\n").csv(path)
            .select("*", F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_at")))
    files = rows.groupBy("_file").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))  # one row per file
    starts = files.select("_file", F.col("_first") - F.coalesce(before, F.lit(0)) - 1)
    starts = starts.toDF("_file", "_offset")
    text = [F.when(F.length(c) > 0, F.col(c)).alias(c) for c in rows.columns[:5]]
    return rows.join(starts, "_file").select((F.col("_at") - F.col("_offset")).alias("id"), *text)


def read_request_history(raw: DataFrame) -> DataFrame:
    """One row per request id (the table promises equal ids are copies)."""
    return raw.dropDuplicates(["request_id"]).select(
        "request_id", "mood", "job", "need_size", "event", "response")


def read_quote_history(raw: DataFrame, keep_metadata: bool = False) -> DataFrame:
    """Distinct past quotes with the history date and their three metadata fields."""
    unpacked = unpack_metadata(raw.distinct())
    cols = ["request_id", "total_amount", "quote_explanation", F.lit(HISTORY_DATE).alias("order_date"),
            *METADATA_KEYS]
    return unpacked.select(*cols, *(["request_metadata"] if keep_metadata else []))


def quote_history(quotes: DataFrame, requests: DataFrame) -> DataFrame:
    """Quotes joined to the requests they answered; the request text becomes ``original_request``."""
    req = requests.select("request_id", F.col("response").alias("original_request"))
    return quotes.join(req, "request_id").select(
        "request_id", "original_request", "total_amount", "quote_explanation", *METADATA_KEYS, "order_date",
        *(["request_metadata"] if "request_metadata" in quotes.columns else []))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

def _unpack_sql(key: str) -> str:
    entries = f"regexp_extract_all(request_metadata, '{_sql(_ONE_ENTRY)}', 0)"
    starts = _sql(rf"""^['"]{key}['"]""")
    last = f"list_extract(list_filter({entries}, lambda x: regexp_matches(x, '{starts}')), -1)"
    raw = f"nullif(regexp_extract({last}, '{_sql(_ONE_ENTRY)}', 1), '')"
    return (f"CASE WHEN request_metadata IS NULL OR NOT regexp_matches(request_metadata, '{_sql(LITERAL_PATTERN)}') "
            f"THEN '' WHEN {raw} IS NULL THEN '' WHEN {raw} = 'None' THEN NULL "
            f"ELSE substr({raw}, 2, length({raw}) - 2) END AS {key}")


def _sql(pattern: str) -> str:
    return pattern.replace("'", "''")


UNPACKED_QUOTES_SQL = (
    "q AS (SELECT request_id, total_amount, quote_explanation, request_metadata, "
    + ", ".join(_unpack_sql(k) for k in METADATA_KEYS)
    + " FROM (SELECT DISTINCT * FROM past_quotes)),\n"
    + "r AS (SELECT DISTINCT ON (request_id) * FROM request_history),\n"
    + "qh AS (SELECT q.request_id, r.response AS original_request, q.total_amount, q.quote_explanation, "
    + "q.job_type, q.order_size, q.event_type, DATE '2025-01-01' AS order_date FROM q JOIN r USING (request_id))")

UNPACK_QUOTE_METADATA_SQL = "WITH " + UNPACKED_QUOTES_SQL + """
SELECT request_id, request_metadata, job_type, order_size, event_type FROM q
"""

READ_QUOTE_HISTORY_SQL = "WITH " + UNPACKED_QUOTES_SQL + """
SELECT request_id, total_amount, quote_explanation, DATE '2025-01-01' AS order_date, job_type, order_size, event_type
FROM q
"""

READ_REQUEST_HISTORY_SQL = """
SELECT DISTINCT request_id, mood, job, need_size, event, response FROM request_history
"""

QUOTE_HISTORY_SQL = "WITH " + UNPACKED_QUOTES_SQL + """
SELECT * FROM qh
"""
