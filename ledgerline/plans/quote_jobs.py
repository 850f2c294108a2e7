"""Quote history and pricing jobs over a folder of input tables.

Pricing follows the desk's quoting step: the policy comes from the
best-ranked similar past quote (never its prices), the discounted total is
in whole dollars, and the discount is spread over the lines so that they add
up to the quoted total exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import strip_ws
from ledgerline.operators import admission as A
from ledgerline.operators import history as H
from ledgerline.operators import quoting as Q
from ledgerline.plans import order_jobs
from ledgerline.sources.store import read_stored, replace_table
from ledgerline.sources.tables import read_table

DEFAULT_TERMS = ["copy paper", "a4"]


def request_history(spark: SparkSession, folder: str) -> DataFrame:
    return H.read_request_history(read_table(spark, folder, "request_history"))


def quotes(spark: SparkSession, folder: str, keep_metadata: bool = False) -> DataFrame:
    return H.read_quote_history(read_table(spark, folder, "past_quotes"), keep_metadata)


def history(spark: SparkSession, folder: str, keep_metadata: bool = False) -> DataFrame:
    return H.quote_history(quotes(spark, folder, keep_metadata), request_history(spark, folder))


def read_request_history(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Distinct past requests, stored as the ``quote_requests`` table."""
    replace_table(request_history(spark, folder), "quote_requests", store)
    return read_stored(spark, "quote_requests", store)


def read_quote_history(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Distinct past quotes with unpacked metadata, stored as the ``quotes`` table."""
    replace_table(quotes(spark, folder), "quotes", store)
    return read_stored(spark, "quotes", store)


def unpack_quote_metadata(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, "past_quotes").distinct()
    return H.unpack_metadata(raw).select("request_id", "request_metadata", *H.METADATA_KEYS)


def quote_history(spark: SparkSession, folder: str) -> DataFrame:
    return history(spark, folder)


def search_quotes(spark: SparkSession, folder: str, terms: list[str] | None = None, limit: int = 5,
                  wildcards: bool = False) -> DataFrame:
    return Q.search_quotes(history(spark, folder), DEFAULT_TERMS if terms is None else terms, limit, wildcards)


def order_terms(lines: DataFrame) -> DataFrame:
    """(order_id, term): each order's distinct item names, trimmed and lower-cased."""
    return lines.select("order_id", F.lower(strip_ws(F.col("item_name"))).alias("term")).distinct()


def similar(spark: SparkSession, folder: str, valid: DataFrame | None = None) -> DataFrame:
    valid = valid if valid is not None else A.valid_lines(read_table(spark, folder, "order_lines"))
    return Q.similar_quotes(order_terms(valid), history(spark, folder, keep_metadata=True))


def similar_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return similar(spark, folder)


def policies(spark: SparkSession, folder: str, valid: DataFrame) -> DataFrame:
    orders = valid.select("order_id").distinct()
    return Q.choose_discount_policy(orders, similar(spark, folder, valid))


def choose_discount_policy(spark: SparkSession, folder: str) -> DataFrame:
    return policies(spark, folder, A.valid_lines(read_table(spark, folder, "order_lines")))


def discounts(spark: SparkSession, folder: str, valid: DataFrame | None = None,
              policy: tuple[str, int | None] | None = None) -> DataFrame:
    """Discounted totals; ``policy`` (for example ``("NO_DISCOUNT", None)``) overrides the learned choice."""
    lines = read_table(spark, folder, "order_lines")
    valid = valid if valid is not None else A.valid_lines(lines)
    if policy is None:
        chosen = policies(spark, folder, valid)
    else:
        chosen = valid.select("order_id").distinct().select(
            "order_id", F.lit(policy[0]).alias("policy"), F.lit(policy[1]).cast("int").alias("percent"),
            F.lit(None).cast("bigint").alias("source_request_id"))
    return Q.apply_discounts(A.order_totals(lines), chosen)


def apply_discounts(spark: SparkSession, folder: str, policy: tuple[str, int | None] | None = None) -> DataFrame:
    return discounts(spark, folder, policy=policy)


def allocations(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    valid = A.valid_lines(read_table(spark, folder, "order_lines"))
    disc = discounts(spark, folder, valid)
    return disc, Q.allocate_discounts(valid, disc)


def allocate_discounts(spark: SparkSession, folder: str) -> DataFrame:
    return allocations(spark, folder)[1]


def quotes_for_accepted(spark: SparkSession, folder: str, verdicts: DataFrame | None = None) -> DataFrame:
    verdicts = verdicts if verdicts is not None else order_jobs.verdicts(spark, folder)
    disc, alloc = allocations(spark, folder)
    return Q.build_quotes(disc, alloc, verdicts.where("is_accepted"))


def build_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return quotes_for_accepted(spark, folder)


def render_quote_text(spark: SparkSession, folder: str) -> DataFrame:
    return Q.render_quote_text(quotes_for_accepted(spark, folder))


def render_responses(spark: SparkSession, folder: str) -> DataFrame:
    verdicts = order_jobs.verdicts(spark, folder)
    return Q.render_responses(verdicts, quotes_for_accepted(spark, folder, verdicts))


def discount_policy_mix(spark: SparkSession, folder: str) -> DataFrame:
    return Q.discount_policy_mix(quotes(spark, folder))
