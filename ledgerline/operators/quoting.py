"""Quoting: searching past quotes, choosing a discount policy, pricing and rendering.

Search is by literal, case-insensitive substring: a quote matches a term
when the lower-cased term occurs in its lower-cased request text or
explanation. To search for every order at once, the distinct terms of all
orders are looked up in each past quote in one pass (by the hashes of its
runs of characters, inside the tasks), giving (quote, term) pairs. Orders are then
grouped by their set of terms, each set looks up candidates through its
rarest term only, the candidates are checked for the other terms, and the
five latest are kept per set before they are joined back to the orders.
No step pairs every order with every quote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import floor_div, plain
from ledgerline.operators.admission import DECIDED_SQL, LINES_SQL
from ledgerline.operators.history import UNPACKED_QUOTES_SQL
from ledgerline.operators.ledger import COUNTED_LEDGER_SQL
from ledgerline.operators.term_search import occurring_terms
from ledgerline.session import cut_lineage


def quote_order() -> list[Column]:
    """Latest first, then request id, amount and explanation ascending, nulls first."""
    return [F.col("order_date").desc_nulls_first(), F.col("request_id").asc_nulls_first(),
            F.col("total_amount").asc_nulls_first(), F.col("quote_explanation").asc_nulls_first()]

# Percentage discount: a number 1-99 not preceded by a digit, then '%', spaces and 'discount'.
PERCENT_PATTERN = r"(?i)(?:^|[^0-9])([1-9][0-9]?)%\s*discount"
# Rounding: a word that starts with 'round'.
ROUND_PATTERN = r"(?i)(?:^|[^\p{L}\p{N}_])round"
DEFAULT_PERCENT = 10
# Largest to smallest dollar steps tried by a round-down, and the most it may take off.
ROUND_STEPS = [10, 5, 1]
ROUND_MAX_SHARE = "0.1"


def search_quotes(history: DataFrame, terms: list[str], limit: int = 5, wildcards: bool = False) -> DataFrame:
    """The ``limit`` latest quotes whose request or explanation contains every term, ignoring case.

    Terms are literal substrings; with ``wildcards`` a term is a LIKE pattern
    inside '%...%', so '%' and '_' match any run or any single character.
    """
    req, expl = F.lower(F.col("original_request")), F.lower(F.col("quote_explanation"))
    cond = F.lit(True)
    for t in terms:
        lt = F.lower(F.lit(t))
        if wildcards:
            pattern = f"%{t.lower()}%"
            hit = F.coalesce(req.like(pattern), F.lit(False)) | F.coalesce(expl.like(pattern), F.lit(False))
        else:
            hit = F.coalesce(F.contains(req, lt), F.lit(False)) | F.coalesce(F.contains(expl, lt), F.lit(False))
        cond = cond & hit
    top = history.where(cond).orderBy(*quote_order()).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*quote_order())).cast("int").alias("rank"),
                      "request_id", "original_request", "total_amount", "quote_explanation", "job_type",
                      "order_size", "event_type", "order_date")


def quote_terms(history: DataFrame, terms: DataFrame) -> DataFrame:
    """(quote_key, term) for every distinct term that occurs in a quote's request or explanation.

    ``terms`` holds lower-cased search terms. A few pairs have other substrings
    of the quote, which no join with the terms finds.
    """
    texts = history.select("quote_key", F.lower("original_request").alias("req"),
                           F.lower("quote_explanation").alias("expl"))
    return occurring_terms(texts, "quote_key", ["req", "expl"], terms)


def keyed_history(history: DataFrame) -> DataFrame:
    """Quote history with a content key (two identical rows share a key and count as one candidate pair)."""
    cols = ["request_id", "total_amount", "quote_explanation", "original_request", "order_date"]
    return history.withColumn("quote_key", F.md5(F.to_json(F.struct(*cols, *(
        ["request_metadata"] if "request_metadata" in history.columns else [])))))


def similar_quotes(order_terms: DataFrame, history: DataFrame, k: int = 5) -> DataFrame:
    """For each order, the ``k`` latest quotes containing all of its terms.

    ``order_terms`` has (order_id, term) with terms already trimmed and
    lower-cased. Returns (order_id, rank, request_id, total_amount,
    quote_explanation).
    """
    keyed = keyed_history(history)
    occurrences = (keyed.groupBy("quote_key").agg(F.count(F.lit(1)).alias("copies"))
                   .join(keyed.dropDuplicates(["quote_key"]), "quote_key"))
    pairs = cut_lineage(quote_terms(occurrences, order_terms), history.sparkSession, "quote-terms")
    freq = pairs.groupBy("term").agg(F.count(F.lit(1)).alias("freq"))
    sets = order_terms.groupBy("order_id").agg(F.sort_array(F.collect_set("term")).alias("terms"))
    sets = sets.withColumn("set_key", F.md5(F.to_json("terms")))
    distinct_sets = sets.select("set_key", "terms").dropDuplicates(["set_key"])
    exploded = distinct_sets.select("set_key", "terms", F.explode("terms").alias("term"))
    rarest = (exploded.join(freq, "term", "left")
              .groupBy("set_key").agg(F.min(F.struct(F.coalesce("freq", F.lit(0)).alias("f"), "term")).alias("r"),
                                      F.first("terms").alias("terms"))
              .where(F.col("r.f") > 0)
              .select("set_key", "terms", F.col("r.term").alias("term")))
    matched_sets = (pairs.groupBy("quote_key").agg(F.collect_set("term").alias("have")))
    candidates = (rarest.join(pairs, "term").select("set_key", "terms", "quote_key")
                  .join(matched_sets, "quote_key")
                  .where(F.forall("terms", lambda t: F.array_contains(F.col("have"), t)))
                  .join(occurrences.select("quote_key", "copies", "order_date", "request_id", "total_amount",
                                           "quote_explanation"), "quote_key")
                  .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))))
    w = Window.partitionBy("set_key").orderBy(*quote_order(), F.col("quote_key"), F.col("copy"))
    top = (candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
           .select("set_key", F.col("rank").cast("int"), "request_id", "total_amount", "quote_explanation"))
    return sets.select("order_id", "set_key").join(top, "set_key").drop("set_key")


def explanation_policy(expl: Column) -> Column:
    """struct(policy, percent) named by an explanation, or null when it names none."""
    pct = F.regexp_extract(expl, PERCENT_PATTERN, 1)
    return (F.when(expl.isNull(), F.lit(None))
            .when(pct != "", F.struct(F.lit("PERCENTAGE").alias("policy"), pct.cast("int").alias("percent")))
            .when(expl.rlike(ROUND_PATTERN),
                  F.struct(F.lit("ROUND_DOWN").alias("policy"), F.lit(None).cast("int").alias("percent"))))


def choose_discount_policy(orders: DataFrame, similar: DataFrame) -> DataFrame:
    """Each order's policy from its best-ranked similar quote that names one, else 10%."""
    named = (similar.withColumn("p", explanation_policy(F.col("quote_explanation"))).where(F.col("p").isNotNull())
             .groupBy("order_id").agg(F.min(F.struct("rank", "p", "request_id")).alias("best")))
    return orders.select("order_id").join(named, "order_id", "left").select(
        "order_id",
        F.coalesce(F.col("best.p.policy"), F.lit("PERCENTAGE")).alias("policy"),
        F.when(F.col("best").isNull(), F.lit(DEFAULT_PERCENT)).otherwise(F.col("best.p.percent"))
        .cast("int").alias("percent"),
        F.col("best.request_id").alias("source_request_id"))


def discounted_total(list_total: Column, policy: Column, percent: Column) -> Column:
    """Whole-dollar total under a policy; the list total when nothing fits or the result is out of range."""
    L = list_total.cast("decimal(38,4)")
    pct = F.round(L * (F.lit(100) - percent) / F.lit(100), 0)
    share = L * F.lit(ROUND_MAX_SHARE).cast("decimal(2,1)")
    rounded = None
    for step in reversed(ROUND_STEPS):
        t = F.floor(L / F.lit(step)) * F.lit(step)
        rounded = F.when(L - t <= share, t).otherwise(rounded if rounded is not None else F.lit(None))
    # Each branch is cast on its own: a CASE over decimals of different scales can lose the scale of L.
    t = (F.when(policy == "PERCENTAGE", pct.cast("decimal(38,4)"))
         .when(policy == "ROUND_DOWN", rounded.cast("decimal(38,4)"))
         .when(policy == "NO_DISCOUNT", L))
    return F.when(t.isNull() | (t <= 0) | (t > L), L).otherwise(t).cast("decimal(38,4)")


def apply_discounts(totals: DataFrame, policies: DataFrame) -> DataFrame:
    t = discounted_total(F.col("list_total"), F.col("policy"), F.col("percent"))
    return (totals.join(policies, "order_id")
            .select("order_id", "policy", "percent", "list_total", t.alias("discounted_total"))
            .withColumn("discount_amount", (F.col("list_total") - F.col("discounted_total")).cast("decimal(38,4)")))


def allocate_discounts(lines: DataFrame, discounts: DataFrame) -> DataFrame:
    """Line amounts, in cents, that add up exactly to each order's discounted total.

    Line i receives floor(Tc*C(i)/L) - floor(Tc*C(i-1)/L), with C the running
    list amount. Amounts are scaled to whole numbers first so the floors are
    exact. The running sum is a window per order, whose size is its lines.
    """
    w = Window.partitionBy("order_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    amount = (F.col("quantity") * F.col("unit_price")).cast("decimal(38,4)")
    running = (lines.select("order_id", "line_no", "item_name", "quantity", amount.alias("amount"))
               .withColumn("c", F.sum("amount").over(w))
               .withColumn("c_prev", F.col("c") - F.col("amount"))
               .join(discounts.select("order_id", "list_total", "discounted_total"), "order_id"))
    tc = F.round(F.col("discounted_total") * 100, 0).cast("decimal(38,0)")
    scale = F.lit(10000)
    sign = F.when(F.col("list_total") < 0, F.lit(-1)).otherwise(F.lit(1))
    den = (F.col("list_total") * scale * sign).cast("decimal(38,0)")

    def share(c: Column) -> Column:
        return floor_div((tc * (c * scale).cast("decimal(38,0)") * sign).cast("decimal(38,0)"), den)

    cents = F.when(F.col("list_total") == 0, F.lit(0)).otherwise(share(F.col("c")) - share(F.col("c_prev")))
    line_amount = (cents.cast("decimal(38,0)") / 100).cast("decimal(18,2)")
    return running.select(
        "order_id", "line_no", "item_name", "quantity", line_amount.alias("line_amount"),
        F.round(line_amount / F.col("quantity"), 3).cast("decimal(18,3)").alias("discounted_unit_price"))


_QUOTE_ITEM = "struct<item_name:string,quantity:bigint,discounted_price:decimal(18,3)>"


def build_quotes(discounts: DataFrame, allocated: DataFrame, accepted: DataFrame) -> DataFrame:
    items = (allocated.join(accepted.select("order_id"), "order_id", "left_semi")
             .groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct(
                 "line_no", "item_name", "quantity", F.col("discounted_unit_price").alias("discounted_price"))))
                 .alias("_items")))
    return (discounts.join(items, "order_id")
            .select("order_id", "policy", "percent", "list_total", "discounted_total", "discount_amount",
                    F.transform("_items", lambda x: x.dropFields("line_no")).cast(f"array<{_QUOTE_ITEM}>")
                    .alias("quote_items")))


def customer_quote(quotes: DataFrame) -> Column:
    """The customer's message: one line per item, then the discount and the total."""
    item_lines = F.transform("quote_items", lambda x: F.concat(
        F.lit("- "), x["quantity"].cast("string"), F.lit(" x "), x["item_name"], F.lit(" at $"),
        plain(x["discounted_price"], 3), F.lit(" each")))
    policy = (F.when(F.col("policy") == "PERCENTAGE", F.concat(F.col("percent").cast("string"), F.lit("% discount")))
              .when(F.col("policy") == "ROUND_DOWN", F.lit("rounded down"))
              .otherwise(F.lit("no discount")))
    return F.concat(
        F.lit("Thank you for your request. Your quote:\n"), F.array_join(item_lines, "\n"),
        F.lit("\nList total: $"), plain(F.col("list_total"), 2),
        F.lit("\nDiscount ("), policy, F.lit("): $"), _money(F.col("discount_amount")),
        F.lit("\nTotal: $"), _money(F.col("discounted_total")))


def _money(amount: Column) -> Column:
    """Dollars with two decimals, followed by the exact amount when cents do not hold it."""
    exact = plain(amount, 4)
    cents = plain(amount, 2)
    return F.when(F.round(amount, 2) == amount, cents).otherwise(
        F.concat(cents, F.lit(" (exactly $"), exact, F.lit(")")))


def render_quote_text(quotes: DataFrame) -> DataFrame:
    return quotes.select("order_id", customer_quote(quotes).alias("customer_quote"))


def render_responses(verdicts: DataFrame, quotes: DataFrame, metadata: DataFrame | None = None) -> DataFrame:
    """One response per judged order: total, message and metadata JSON, or the ordering error.

    ``metadata`` optionally supplies job_type, order_size and event_type per
    order; without it the three are ''.
    """
    texts = render_quote_text(quotes).join(quotes.select("order_id", "discounted_total"), "order_id")
    df = verdicts.select("order_id", "is_accepted", "error").join(texts, "order_id", "left")
    if metadata is not None:
        df = df.join(metadata, "order_id", "left")
    else:
        df = df.select("*", *[F.lit("").alias(k) for k in ["job_type", "order_size", "event_type"]])
    meta = F.to_json(F.struct(*[F.coalesce(F.col(k), F.lit("")).alias(k)
                                for k in ["job_type", "order_size", "event_type"]]))
    ok = F.concat_ws(", ", F.floor(F.col("discounted_total")).cast("decimal(38,0)").cast("string"),
                     F.col("customer_quote"), meta)
    return df.select("order_id", F.col("is_accepted").alias("is_success"),
                     F.when(F.col("is_accepted"), ok)
                     .otherwise(F.concat(F.lit("Ordering Error: "), F.col("error"))).alias("response"))


def discount_policy_mix(quotes: DataFrame) -> DataFrame:
    p = explanation_policy(F.col("quote_explanation"))
    return (quotes.select("job_type", F.coalesce(p["policy"], F.lit("NONE")).alias("policy"))
            .groupBy("job_type", "policy").agg(F.count(F.lit(1)).alias("quote_count")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). These build on the admission and history SQL.

def _p(pattern: str) -> str:
    return pattern.replace("'", "''")


SEARCH_QUOTES_SQL_TEMPLATE = """
SELECT row_number() OVER (ORDER BY order_date DESC, request_id ASC NULLS FIRST, total_amount ASC NULLS FIRST,
                                   quote_explanation ASC NULLS FIRST)::INT AS rank, *
FROM (SELECT * FROM qh WHERE {cond}
      ORDER BY order_date DESC, request_id ASC NULLS FIRST, total_amount ASC NULLS FIRST,
               quote_explanation ASC NULLS FIRST LIMIT {limit})
"""


def search_quotes_sql(terms: list[str], limit: int = 5) -> str:
    conds = ["(coalesce(contains(lower(original_request), lower('{0}')), false) OR "
             "coalesce(contains(lower(quote_explanation), lower('{0}')), false))".format(t.replace("'", "''"))
             for t in terms] or ["true"]
    return "WITH " + UNPACKED_QUOTES_SQL + SEARCH_QUOTES_SQL_TEMPLATE.format(cond=" AND ".join(conds), limit=limit)


SIMILAR_SQL = r"""
oterms AS (SELECT DISTINCT order_id, lower(regexp_replace(item_name, '^\s+|\s+$', '', 'g')) AS term FROM vlines),
ocount AS (SELECT order_id, count(*) AS n FROM oterms GROUP BY order_id),
hits AS (
  SELECT ot.order_id, qh.request_id, qh.total_amount, qh.quote_explanation, qh.order_date, qh.qid
  FROM oterms ot JOIN (SELECT *, row_number() OVER () AS qid FROM qh) qh
    ON coalesce(contains(lower(qh.original_request), ot.term), false)
       OR coalesce(contains(lower(qh.quote_explanation), ot.term), false)),
similar_q AS (
  SELECT * FROM (
    SELECT h.order_id, h.request_id, h.total_amount, h.quote_explanation,
      row_number() OVER (PARTITION BY h.order_id ORDER BY h.order_date DESC, h.request_id ASC NULLS FIRST,
                         h.total_amount ASC NULLS FIRST, h.quote_explanation ASC NULLS FIRST)::INT AS rank
    FROM hits h JOIN ocount c USING (order_id)
    GROUP BY h.order_id, h.qid, h.request_id, h.total_amount, h.quote_explanation, h.order_date, c.n
    HAVING count(*) = c.n)
  WHERE rank <= 5),
named AS (
  SELECT order_id, rank, request_id,
    CASE WHEN regexp_extract(quote_explanation, '""" + _p(PERCENT_PATTERN) + r"""', 1) <> '' THEN 'PERCENTAGE'
         WHEN regexp_matches(quote_explanation, '""" + _p(ROUND_PATTERN) + r"""') THEN 'ROUND_DOWN' END AS policy,
    CASE WHEN regexp_extract(quote_explanation, '""" + _p(PERCENT_PATTERN) + r"""', 1) <> ''
         THEN regexp_extract(quote_explanation, '""" + _p(PERCENT_PATTERN) + r"""', 1)::INT END AS percent
  FROM similar_q),
policy AS (
  SELECT o.order_id, coalesce(b.policy, 'PERCENTAGE') AS policy,
    CASE WHEN b.order_id IS NULL THEN 10 ELSE b.percent END::INT AS percent, b.request_id AS source_request_id
  FROM (SELECT DISTINCT order_id FROM vlines) o
  LEFT JOIN (SELECT DISTINCT ON (order_id) * FROM named WHERE policy IS NOT NULL ORDER BY order_id, rank) b
  USING (order_id)),
totals AS (SELECT order_id, sum(quantity * unit_price)::DECIMAL(38,4) AS list_total, count(*) AS line_count
           FROM vlines GROUP BY order_id),
raw_disc AS (
  SELECT t.order_id, p.policy, p.percent, t.list_total,
    CASE WHEN p.policy = 'PERCENTAGE' THEN round(t.list_total * (100 - p.percent) / 100, 0)
         WHEN p.policy = 'ROUND_DOWN' THEN CASE
           WHEN t.list_total - floor(t.list_total / 10) * 10 <= t.list_total * 0.1 THEN floor(t.list_total / 10) * 10
           WHEN t.list_total - floor(t.list_total / 5) * 5 <= t.list_total * 0.1 THEN floor(t.list_total / 5) * 5
           WHEN t.list_total - floor(t.list_total) <= t.list_total * 0.1 THEN floor(t.list_total) END
         WHEN p.policy = 'NO_DISCOUNT' THEN t.list_total END AS t
  FROM totals t JOIN policy p USING (order_id)),
disc AS (
  SELECT order_id, policy, percent, list_total,
    (CASE WHEN t IS NULL OR t <= 0 OR t > list_total THEN list_total ELSE t END)::DECIMAL(38,4) AS discounted_total
  FROM raw_disc),
alloc AS (
  SELECT order_id, line_no, item_name, quantity, cents,
    (cents::DECIMAL(38,2) * 0.01)::DECIMAL(18,2) AS line_amount,
    ((2 * cents * 10 + quantity) // (2 * quantity))::DECIMAL(38,3) * 0.001 AS discounted_unit_price
  FROM (
    SELECT l.order_id, l.line_no, l.item_name, l.quantity,
      CASE WHEN d.list_total = 0 THEN 0 ELSE
        (round(d.discounted_total * 100)::HUGEINT * (sum(l.quantity * l.unit_price * 10000) OVER w)::HUGEINT)
          // (d.list_total * 10000)::HUGEINT
        - (round(d.discounted_total * 100)::HUGEINT
           * ((sum(l.quantity * l.unit_price * 10000) OVER w) - l.quantity * l.unit_price * 10000)::HUGEINT)
          // (d.list_total * 10000)::HUGEINT END AS cents
    FROM vlines l JOIN disc d USING (order_id)
    WINDOW w AS (PARTITION BY l.order_id ORDER BY l.line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)))"""


def _quoting_sql(select: str) -> str:
    return ("WITH " + ",".join([COUNTED_LEDGER_SQL, LINES_SQL, DECIDED_SQL, UNPACKED_QUOTES_SQL, SIMILAR_SQL])
            + "\n" + select)


SIMILAR_QUOTES_SQL = _quoting_sql("""
SELECT order_id, rank, request_id, total_amount, quote_explanation FROM similar_q
""")

CHOOSE_DISCOUNT_POLICY_SQL = _quoting_sql("""
SELECT order_id, policy, percent, source_request_id FROM policy
""")

APPLY_DISCOUNTS_SQL = _quoting_sql("""
SELECT order_id, policy, percent, list_total, discounted_total,
  (list_total - discounted_total)::DECIMAL(38,4) AS discount_amount FROM disc
""")

ALLOCATE_DISCOUNTS_SQL = _quoting_sql("""
SELECT order_id, line_no, item_name, quantity, line_amount,
  discounted_unit_price::DECIMAL(18,3) AS discounted_unit_price FROM alloc
""")

BUILD_QUOTES_SQL = _quoting_sql("""
SELECT d.order_id, d.policy, d.percent, d.list_total, d.discounted_total,
  (d.list_total - d.discounted_total)::DECIMAL(38,4) AS discount_amount,
  (SELECT list({'item_name': a.item_name, 'quantity': a.quantity,
                'discounted_price': a.discounted_unit_price::DECIMAL(18,3)} ORDER BY a.line_no)
   FROM alloc a WHERE a.order_id = d.order_id) AS quote_items
FROM disc d JOIN verdict v USING (order_id) WHERE v.error IS NULL
""")

_DISCOUNT_POLICY_MIX_TEMPLATE = "WITH " + """{unpacked}
SELECT job_type,
  CASE WHEN regexp_extract(quote_explanation, '{pct}', 1) <> '' THEN 'PERCENTAGE'
       WHEN regexp_matches(quote_explanation, '{rnd}') THEN 'ROUND_DOWN' ELSE 'NONE' END AS policy,
  count(*)::BIGINT AS quote_count
FROM q GROUP BY ALL
"""


def _policy_mix_sql() -> str:
    return _DISCOUNT_POLICY_MIX_TEMPLATE.format(unpacked=UNPACKED_QUOTES_SQL, pct=_p(PERCENT_PATTERN),
                                          rnd=_p(ROUND_PATTERN))


SEARCH_QUOTES_SQL = search_quotes_sql(["copy paper", "a4"])

DISCOUNT_POLICY_MIX_SQL = _policy_mix_sql()
