"""Order admission: validation, stock checks, restock planning and the accept/reject verdict.

Orders arrive as flat lines keyed by ``(order_id, line_no)``. Every rule is a
column expression over lines joined to the inventory and to the ledger stock
on the order's request date, followed by one aggregation per order, so the
work partitions by order (or by item for the stock lookup) and never needs
all orders in one place.

Line outcomes, first matching rule wins (``s`` stock on the request date,
``q`` quantity, ``m`` minimum level):

* item not in the inventory (exact name): ``unknown_item``
* ``s < q`` and the restock arrives more than a day before the due date: ``restock``
* ``s < q`` otherwise: ``insufficient_stock``
* ``s - q < m``: ``top_up``
* otherwise: ``from_stock``

A restock always buys the full ordered quantity. An order then reports its
first error: the first failing line, then a cash shortfall against its
restock cost, then a restock arriving after the due date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import plain
from ledgerline.operators.ledger import COUNTED_LEDGER_SQL
from ledgerline.operators.stock import stock_on_dates

DEFAULT_LEAD_DAYS = 14
LINE_ERRORS = ["unknown_item", "insufficient_stock"]
RESTOCKING = ["restock", "top_up"]

_RESTOCK_ITEM = "struct<item_name:string,quantity:bigint,unit_price:decimal(18,4),delivery_date:date>"


def distinct_lines(order_lines: DataFrame) -> DataFrame:
    """One row per ``(order_id, line_no)``; the table promises equal keys are copies."""
    return order_lines.dropDuplicates(["order_id", "line_no"])


def lead_days(quantity: Column) -> Column:
    """Supplier lead time in days by quantity tier: <=10 -> 0, <=100 -> 1, <=1000 -> 4, else 7."""
    return (F.when(quantity <= 10, 0).when(quantity <= 100, 1)
            .when(quantity <= 1000, 4).otherwise(7))


def arrival_date(request_date: Column, quantity: Column) -> Column:
    return F.when(quantity.isNotNull(), F.date_add(request_date, lead_days(quantity)))


def due_date(request_date: Column, expected: Column, default_days: int = DEFAULT_LEAD_DAYS) -> Column:
    return F.coalesce(expected, F.date_add(request_date, default_days))


def order_headers(lines: DataFrame) -> DataFrame:
    """Per order: request id, dates, due date and the validation verdict."""
    bad_line = (F.col("quantity").isNull() | (F.col("quantity") <= 0) | F.col("unit_price").isNull())
    agg = lines.groupBy("order_id").agg(
        F.max("request_id").alias("request_id"),
        F.max("request_date").alias("request_date"),
        F.max("expected_delivery_date").alias("expected_delivery_date"),
        F.max(bad_line.cast("int")).alias("_bad"))
    reason = (F.when(F.col("request_date").isNull(), F.lit("missing request date"))
              .when(F.col("_bad") == 1, F.lit("invalid line")))
    return agg.select(
        "order_id", "request_id", "request_date",
        due_date(F.col("request_date"), F.col("expected_delivery_date")).alias("due_date"),
        reason.alias("reason")).withColumn("is_valid", F.col("reason").isNull())


def validate_orders(order_lines: DataFrame) -> DataFrame:
    return order_headers(distinct_lines(order_lines)).select("order_id", "request_id", "is_valid", "reason")


def valid_lines(order_lines: DataFrame) -> DataFrame:
    """Distinct lines of valid orders, with the order's due date attached.

    Validation is an aggregation per order joined back to the lines; both
    sides are keyed by order id, so the join needs no shuffle beyond the one
    the aggregation already made.
    """
    lines = distinct_lines(order_lines)
    headers = order_headers(lines).where("is_valid").select("order_id", "due_date")
    return lines.join(headers, "order_id")


def unknown_items(order_lines: DataFrame, inventory: DataFrame) -> DataFrame:
    return (distinct_lines(order_lines).select("order_id", "line_no", "item_name")
            .join(inventory.select("item_name"), "item_name", "left_anti")
            .select("order_id", "line_no", "item_name"))


def lookup_items(order_lines: DataFrame, inventory: DataFrame) -> DataFrame:
    names = order_lines.select("item_name").distinct()
    inv = inventory.select("item_name", "category", "unit_price", "min_stock_level",
                           F.lit(True).alias("found"))
    return (names.join(inv, "item_name", "left")
            .select("item_name", F.coalesce("found", F.lit(False)).alias("found"),
                    "category", "unit_price", "min_stock_level"))


def line_stock(lines: DataFrame, counted: DataFrame) -> DataFrame:
    """Attach each line's ledger stock on its request date (lines with a request date only).

    Only the distinct (item, date) pairs asked about go through the as-of
    window; the answer is joined back to the lines on that pair.
    """
    dated = lines.where(F.col("request_date").isNotNull())
    probes = dated.select("item_name", F.col("request_date").alias("as_of_date")).distinct()
    stock = stock_on_dates(counted, probes).withColumnRenamed("as_of_date", "request_date")
    return dated.join(stock, ["item_name", "request_date"], "left").withColumn(
        "stock", F.coalesce(F.col("stock"), F.lit(0).cast("bigint")))


def stock_at_order_date(order_lines: DataFrame, counted: DataFrame) -> DataFrame:
    return line_stock(distinct_lines(order_lines), counted).select(
        "order_id", "line_no", "item_name", "request_date", "stock")


def supplier_delivery_dates(order_lines: DataFrame, undated: dt.date | None = None) -> DataFrame:
    """When a restock for each line would arrive; lines without a request date count from ``undated``, if given."""
    asked = F.coalesce(F.col("request_date"), F.lit(undated).cast("date"))
    return distinct_lines(order_lines).select(
        "order_id", "line_no", "quantity", "request_date", arrival_date(asked, F.col("quantity")).alias("arrival_date"))


def classify(stock: Column, quantity: Column, minimum: Column, arrival: Column, due: Column,
             known: Column) -> Column:
    """The outcome of one line under the admission rules."""
    return (F.when(~known, F.lit("unknown_item"))
            .when((stock < quantity) & (F.date_add(arrival, 1) < due), F.lit("restock"))
            .when(stock < quantity, F.lit("insufficient_stock"))
            .when(stock - quantity < minimum, F.lit("top_up"))
            .otherwise(F.lit("from_stock")))


def decide_lines(lines: DataFrame, inventory: DataFrame) -> DataFrame:
    """Outcome and restock quantity of lines that already carry ``stock`` and ``due_date``."""
    inv = inventory.select("item_name", "min_stock_level", F.lit(True).alias("_known"))
    joined = lines.join(inv, "item_name", "left").withColumn(
        "arrival_date", arrival_date(F.col("request_date"), F.col("quantity")))
    outcome = classify(F.col("stock"), F.col("quantity"), F.col("min_stock_level"), F.col("arrival_date"),
                       F.col("due_date"), F.col("_known").isNotNull())
    return (joined.withColumn("outcome", outcome)
            .withColumn("restock_quantity",
                        F.when(F.col("outcome").isin(RESTOCKING), F.col("quantity"))
                        .otherwise(F.lit(0).cast("bigint")))
            .drop("_known"))


def restock_decisions(order_lines: DataFrame, inventory: DataFrame, counted: DataFrame) -> DataFrame:
    decided = decide_lines(line_stock(valid_lines(order_lines), counted), inventory)
    return decided.select("order_id", "line_no", "item_name", "quantity", "unit_price", "stock",
                          "min_stock_level", "due_date", "arrival_date", "outcome", "restock_quantity")


def order_verdicts(decided: DataFrame, cash: Column | None) -> DataFrame:
    """One row per order from its decided lines: first line error, restock cost,
    first late restock, restock list and (when ``cash`` is given) the full verdict.

    ``cash`` is a column expression holding the cash available to every order
    (a literal), or None to leave cash out of the verdict.
    """
    bad = F.col("outcome").isin(LINE_ERRORS)
    late = F.col("outcome").isin(RESTOCKING) & (F.col("arrival_date") > F.col("due_date"))
    cost = (F.col("restock_quantity") * F.col("unit_price")).cast("decimal(38,4)")
    per_order = decided.groupBy("order_id").agg(
        F.max("request_id").alias("request_id"),
        F.max("request_date").alias("request_date"),
        F.max("due_date").alias("due_date"),
        F.min(F.when(bad, F.struct("line_no", "outcome", "item_name", "quantity", "stock"))).alias("first_bad"),
        F.coalesce(F.sum(cost), F.lit(0).cast("decimal(38,4)")).cast("decimal(38,4)").alias("restock_cost"),
        F.min(F.when(late, F.struct("line_no", "item_name", "arrival_date"))).alias("first_late"),
        F.sort_array(F.collect_list(F.when(F.col("outcome").isin(RESTOCKING), F.struct(
            "line_no", "item_name", "quantity", "unit_price", F.col("arrival_date").alias("delivery_date")))))
        .alias("_restocks"))
    line_error = F.when(
        F.col("first_bad.outcome") == "unknown_item",
        F.concat(F.lit("Unknown inventory item: "), F.col("first_bad.item_name"))
    ).when(
        F.col("first_bad").isNotNull(),
        F.concat(F.lit("Insufficient stock for item "), F.col("first_bad.item_name"), F.lit(": requested "),
                 F.col("first_bad.quantity").cast("string"), F.lit(", available "),
                 F.col("first_bad.stock").cast("string"), F.lit(".")))
    late_error = F.when(F.col("first_late").isNotNull(), F.concat(
        F.lit("The order for item '"), F.col("first_late.item_name"), F.lit("' will arrive on "),
        F.col("first_late.arrival_date").cast("string"),
        F.lit(". This is later than your expected delivery date: "), F.col("due_date").cast("string"),
        F.lit(".")))
    out = per_order
    if cash is not None:
        out = out.withColumn("cash", cash.cast("decimal(38,2)"))
        cash_error = F.when(F.col("cash") < F.col("restock_cost"), F.concat(
            F.lit("Insufficient cash to fulfill the order: required "), plain(F.col("restock_cost"), 2),
            F.lit(", available "), plain(F.col("cash"), 2), F.lit(".")))
        error = F.coalesce(line_error, cash_error, late_error)
    else:
        error = F.coalesce(line_error, late_error)
    restock_items = F.transform("_restocks", lambda r: r.dropFields("line_no")).cast(f"array<{_RESTOCK_ITEM}>")
    return (out.withColumn("error", error)
            .withColumn("is_accepted", F.col("error").isNull())
            .withColumn("restock_items", F.when(F.col("is_accepted"), restock_items))
            .drop("_restocks"))


def eligible(verdicts: DataFrame) -> DataFrame:
    """Orders that pass every line check; the cash and lateness checks apply to these."""
    return verdicts.where(F.col("first_bad").isNull())


def restock_cash_check(verdicts: DataFrame) -> DataFrame:
    return eligible(verdicts).select("order_id", "restock_cost", "cash",
                                     (F.col("cash") >= F.col("restock_cost")).alias("cash_ok"))


def restock_delivery_check(verdicts: DataFrame) -> DataFrame:
    return eligible(verdicts).select(
        "order_id", F.col("first_late").isNotNull().alias("is_late"),
        F.col("first_late.line_no").alias("late_line_no"),
        F.col("first_late.item_name").alias("late_item_name"),
        F.col("first_late.arrival_date").alias("late_arrival_date"), "due_date")


def admit_orders(verdicts: DataFrame) -> DataFrame:
    return verdicts.select("order_id", "request_id", "request_date", "is_accepted", "error", "restock_items")


def order_totals(order_lines: DataFrame) -> DataFrame:
    return valid_lines(order_lines).groupBy("order_id").agg(
        F.sum((F.col("quantity") * F.col("unit_price")).cast("decimal(38,4)")).cast("decimal(38,4)")
        .alias("list_total"),
        F.count(F.lit(1)).alias("line_count"))


def restock_plan(decided: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Supplier purchases of accepted orders per item and arrival date.

    Lines are first summed per (item, date, order), a partial aggregation
    that also makes the distinct order count a plain count, then per
    (item, date). A popular item is spread over many map tasks by the first
    step, so no task receives its raw lines.
    """
    accepted = verdicts.where("is_accepted").select("order_id")
    lines = (decided.where(F.col("outcome").isin(RESTOCKING)).join(accepted, "order_id", "left_semi")
             .select("order_id", "item_name", F.col("arrival_date").alias("delivery_date"), "quantity",
                     (F.col("quantity") * F.col("unit_price")).cast("decimal(38,4)").alias("cost")))
    per_order = lines.groupBy("item_name", "delivery_date", "order_id").agg(
        F.sum("quantity").alias("units"), F.sum("cost").alias("cost"))
    return per_order.groupBy("item_name", "delivery_date").agg(
        F.sum("units").cast("bigint").alias("restock_units"),
        F.sum("cost").cast("decimal(38,4)").alias("restock_cost"),
        F.count(F.lit(1)).alias("order_count"))


OUTCOMES = ["accepted", "invalid order", "unknown item", "insufficient stock", "insufficient cash", "late restock"]


def order_outcome_summary(headers: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Six counts, one per outcome, from one global aggregation (no join to a label table)."""
    err = F.col("error")
    outcome = (F.when(~F.col("is_valid"), F.lit("invalid order"))
               .when(F.col("is_accepted"), F.lit("accepted"))
               .when(err.startswith("Unknown inventory item"), F.lit("unknown item"))
               .when(err.startswith("Insufficient stock"), F.lit("insufficient stock"))
               .when(err.startswith("Insufficient cash"), F.lit("insufficient cash"))
               .when(err.startswith("The order for item"), F.lit("late restock")))
    joined = headers.select("order_id", "is_valid").join(
        verdicts.select("order_id", "is_accepted", "error"), "order_id", "left")
    counts = joined.select(outcome.alias("outcome")).agg(
        *[F.count_if(F.col("outcome") == o).alias(f"c{i}") for i, o in enumerate(OUTCOMES)])
    rows = F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(f"c{i}").cast("bigint").alias("order_count"))
                     for i, o in enumerate(OUTCOMES)])
    return counts.select(F.explode(rows).alias("r")).select("r.*")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, stating what each query returns.

LINES_SQL = r"""
lines AS (SELECT DISTINCT * FROM order_lines),
hdr AS (
  SELECT order_id, max(request_id) AS request_id, max(request_date) AS request_date,
    coalesce(max(expected_delivery_date), max(request_date) + 14) AS due_date,
    CASE WHEN max(request_date) IS NULL THEN 'missing request date'
         WHEN bool_or(quantity IS NULL OR quantity <= 0 OR unit_price IS NULL) THEN 'invalid line' END AS reason
  FROM lines GROUP BY order_id),
vlines AS (SELECT l.*, h.due_date FROM lines l JOIN hdr h USING (order_id) WHERE h.reason IS NULL)"""

DECIDED_SQL = r"""
lstock AS (
  SELECT l.order_id, l.line_no, coalesce(sum(s.d_units), 0)::BIGINT AS stock
  FROM lines l LEFT JOIN signed s ON s.item_name = l.item_name AND s.entry_date <= l.request_date
  WHERE l.request_date IS NOT NULL GROUP BY l.order_id, l.line_no),
decided AS (
  SELECT v.order_id, v.line_no, v.request_id, v.request_date, v.item_name, v.quantity, v.unit_price,
    st.stock, i.min_stock_level, v.due_date, arrival_date,
    CASE WHEN i.item_name IS NULL THEN 'unknown_item'
         WHEN st.stock < v.quantity AND arrival_date + 1 < v.due_date THEN 'restock'
         WHEN st.stock < v.quantity THEN 'insufficient_stock'
         WHEN st.stock - v.quantity < i.min_stock_level THEN 'top_up'
         ELSE 'from_stock' END AS outcome
  FROM (SELECT *, request_date + CASE WHEN quantity <= 10 THEN 0 WHEN quantity <= 100 THEN 1
                                       WHEN quantity <= 1000 THEN 4 ELSE 7 END AS arrival_date FROM vlines) v
  JOIN lstock st USING (order_id, line_no)
  LEFT JOIN inventory i ON i.item_name = v.item_name),
decided2 AS (SELECT *, CASE WHEN outcome IN ('restock', 'top_up') THEN quantity ELSE 0 END AS restock_quantity
             FROM decided),
cash AS (SELECT coalesce(sum(d_cash), 0)::DECIMAL(38,2) AS cash FROM signed),
ord AS (
  SELECT order_id, max(request_id) AS request_id, max(request_date) AS request_date, max(due_date) AS due_date,
    sum(restock_quantity * unit_price)::DECIMAL(38,4) AS restock_cost,
    min(CASE WHEN outcome IN ('unknown_item', 'insufficient_stock') THEN line_no END) AS bad_line,
    min(CASE WHEN outcome IN ('restock', 'top_up') AND arrival_date > due_date THEN line_no END) AS late_line
  FROM decided2 GROUP BY order_id),
verdict AS (
  SELECT o.*, c.cash,
    coalesce(
      CASE WHEN b.outcome = 'unknown_item' THEN 'Unknown inventory item: ' || b.item_name
           WHEN b.outcome IS NOT NULL THEN 'Insufficient stock for item ' || b.item_name || ': requested '
                || b.quantity || ', available ' || b.stock || '.' END,
      CASE WHEN c.cash < o.restock_cost THEN 'Insufficient cash to fulfill the order: required '
                || round(o.restock_cost, 2)::DECIMAL(38,2) || ', available ' || c.cash || '.' END,
      CASE WHEN lt.line_no IS NOT NULL THEN 'The order for item ''' || lt.item_name || ''' will arrive on '
                || strftime(lt.arrival_date, '%Y-%m-%d') || '. This is later than your expected delivery date: '
                || strftime(o.due_date, '%Y-%m-%d') || '.' END) AS error,
    lt.line_no AS late_line_no, lt.item_name AS late_item_name, lt.arrival_date AS late_arrival_date
  FROM ord o CROSS JOIN cash c
  LEFT JOIN decided2 b ON b.order_id = o.order_id AND b.line_no = o.bad_line
  LEFT JOIN decided2 lt ON lt.order_id = o.order_id AND lt.line_no = o.late_line)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


def _admission_sql(select: str) -> str:
    return _with(COUNTED_LEDGER_SQL, LINES_SQL, DECIDED_SQL) + "\n" + select


VALIDATE_ORDERS_SQL = _with(LINES_SQL) + r"""
SELECT order_id, request_id, reason IS NULL AS is_valid, reason FROM hdr
"""

UNKNOWN_ITEMS_SQL = _with(LINES_SQL) + r"""
SELECT order_id, line_no, item_name FROM lines
WHERE item_name NOT IN (SELECT item_name FROM inventory)
"""

LOOKUP_ITEMS_SQL = r"""
SELECT n.item_name, i.item_name IS NOT NULL AS found, i.category, i.unit_price, i.min_stock_level
FROM (SELECT DISTINCT item_name FROM order_lines) n LEFT JOIN inventory i USING (item_name)
"""

STOCK_AT_ORDER_DATE_SQL = _admission_sql(r"""
SELECT l.order_id, l.line_no, l.item_name, l.request_date, st.stock
FROM lines l JOIN lstock st USING (order_id, line_no)
""")

SUPPLIER_DELIVERY_DATES_SQL = _with(LINES_SQL) + r"""
SELECT order_id, line_no, quantity, request_date,
  CASE WHEN quantity IS NOT NULL THEN request_date + CASE WHEN quantity <= 10 THEN 0 WHEN quantity <= 100 THEN 1
       WHEN quantity <= 1000 THEN 4 ELSE 7 END END AS arrival_date
FROM lines
"""

RESTOCK_DECISIONS_SQL = _admission_sql(r"""
SELECT order_id, line_no, item_name, quantity, unit_price, stock, min_stock_level, due_date, arrival_date,
  outcome, restock_quantity::BIGINT AS restock_quantity FROM decided2
""")

RESTOCK_CASH_CHECK_SQL = _admission_sql(r"""
SELECT order_id, coalesce(restock_cost, 0)::DECIMAL(38,4) AS restock_cost, cash,
  cash >= coalesce(restock_cost, 0) AS cash_ok
FROM verdict WHERE bad_line IS NULL
""")

RESTOCK_DELIVERY_CHECK_SQL = _admission_sql(r"""
SELECT order_id, late_line_no IS NOT NULL AS is_late, late_line_no::INT AS late_line_no, late_item_name,
  late_arrival_date, due_date
FROM verdict WHERE bad_line IS NULL
""")

ADMIT_ORDERS_SQL = _admission_sql(r"""
SELECT v.order_id, v.request_id, v.request_date, v.error IS NULL AS is_accepted, v.error,
  CASE WHEN v.error IS NULL THEN coalesce(
    (SELECT list({'item_name': d.item_name, 'quantity': d.quantity, 'unit_price': d.unit_price,
                  'delivery_date': d.arrival_date} ORDER BY d.line_no)
     FROM decided2 d WHERE d.order_id = v.order_id AND d.outcome IN ('restock', 'top_up')), []) END
    AS restock_items
FROM verdict v
""")

ORDER_TOTALS_SQL = _with(LINES_SQL) + r"""
SELECT order_id, sum(quantity * unit_price)::DECIMAL(38,4) AS list_total, count(*)::BIGINT AS line_count
FROM vlines GROUP BY order_id
"""

RESTOCK_PLAN_SQL = _admission_sql(r"""
SELECT d.item_name, d.arrival_date AS delivery_date, sum(d.quantity)::BIGINT AS restock_units,
  sum(d.quantity * d.unit_price)::DECIMAL(38,4) AS restock_cost, count(DISTINCT d.order_id)::BIGINT AS order_count
FROM decided2 d JOIN verdict v USING (order_id)
WHERE v.error IS NULL AND d.outcome IN ('restock', 'top_up')
GROUP BY d.item_name, d.arrival_date
""")

ORDER_OUTCOME_SUMMARY_SQL = _admission_sql(r"""
SELECT o.outcome, count(x.order_id)::BIGINT AS order_count
FROM (VALUES ('accepted'), ('invalid order'), ('unknown item'), ('insufficient stock'), ('insufficient cash'),
             ('late restock')) o(outcome)
LEFT JOIN (
  SELECT h.order_id, CASE WHEN h.reason IS NOT NULL THEN 'invalid order'
    WHEN v.error IS NULL THEN 'accepted'
    WHEN v.error LIKE 'Unknown inventory item%' THEN 'unknown item'
    WHEN v.error LIKE 'Insufficient stock%' THEN 'insufficient stock'
    WHEN v.error LIKE 'Insufficient cash%' THEN 'insufficient cash'
    ELSE 'late restock' END AS outcome
  FROM hdr h LEFT JOIN verdict v USING (order_id)) x USING (outcome)
GROUP BY o.outcome
""")
