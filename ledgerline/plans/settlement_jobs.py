"""Settlement jobs: sequencing, shared-stock admission, postings, balances and results.

``settle_orders`` runs structured orders end to end and judges each against the
ledger as it stands. In ``fulfil_orders`` they are served in turn, so that each
sees the stock and cash that earlier ones left.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import admission as A
from ledgerline.operators import ledger as L
from ledgerline.operators import quoting as Q
from ledgerline.operators import settlement as S
from ledgerline.operators.sequencing import global_sequence
from ledgerline.plans import order_jobs, quote_jobs, request_jobs
from ledgerline.session import cut_lineage, place_for
from ledgerline.sources.store import append_once, replace_table, read_target
from ledgerline.sources.tables import read_table

RESULT_COLUMNS = ["request_id", "request_date", "cash_balance", "inventory_value", "response"]


class Settlement:
    """The shared intermediate frames of one settlement run.

    ``lines`` defaults to the folder's ``order_lines``; extracted orders can
    be passed instead, and ``ledger`` replaces the folder's ledger (for
    example with postings of earlier runs added). With ``in_turn``, each order
    is judged by the stock that earlier accepted orders left, and cash refuses
    none; otherwise each is judged by the ledger alone. Frames used by several outputs (decided lines,
    verdicts, discounts and line amounts) are materialised once in reliable
    storage, so each is computed a single time and a lost executor does not
    replay the whole chain.
    """

    def __init__(self, spark: SparkSession, folder: str, lines: DataFrame | None = None,
                 ledger: DataFrame | None = None, in_turn: bool = False):
        self.spark, self.folder = spark, folder
        self.lines = lines if lines is not None else read_table(spark, folder, "order_lines")
        self.inventory = read_table(spark, folder, "inventory")
        self.counted = L.counted_entries(ledger if ledger is not None else read_table(spark, folder, "ledger"))
        self.headers = cut_lineage(A.order_headers(A.distinct_lines(self.lines)), spark, "order-headers")
        self.valid = A.distinct_lines(self.lines).join(
            self.headers.where("is_valid").select("order_id", "due_date"), "order_id")
        self.in_turn = in_turn
        self._cash = None
        self._verdicts = None
        self._seq = None
        self._priced = None
        self.decided = cut_lineage(A.decide_lines(A.line_stock(self.valid, self.counted), self.inventory),
                                   spark, "decided-lines")
        if in_turn:
            self.decided = S.allocated_lines(self.decided, self.seq)

    @property
    def cash(self):
        if self._cash is None:
            self._cash = order_jobs.ledger_cash(self.counted)
        return self._cash

    @property
    def verdicts(self) -> DataFrame:
        if self._verdicts is None:
            self._verdicts = cut_lineage(A.order_verdicts(self.decided, None if self.in_turn else self.cash), self.spark, "verdicts")
        return self._verdicts

    @property
    def seq(self) -> DataFrame:
        if self._seq is None:
            self._seq = S.order_sequence(self.headers)
        return self._seq

    def pricing(self) -> tuple[DataFrame, DataFrame]:
        """(discounts per order, line amounts) for every valid order."""
        if self._priced is None:
            history = quote_jobs.history(self.spark, self.folder, keep_metadata=True)
            similar = Q.similar_quotes(quote_jobs.order_terms(self.valid), history)
            policy = Q.choose_discount_policy(self.valid.select("order_id").distinct(), similar)
            totals = self.valid.groupBy("order_id").agg(
                F.sum((F.col("quantity") * F.col("unit_price")).cast("decimal(38,4)")).cast("decimal(38,4)")
                .alias("list_total"))
            disc = cut_lineage(Q.apply_discounts(totals, policy), self.spark, "discounts")
            alloc = cut_lineage(Q.allocate_discounts(self.valid, disc), self.spark, "line-amounts")
            self._priced = (disc, alloc)
        return self._priced

    def quotes(self) -> tuple[DataFrame, DataFrame]:
        disc, alloc = self.pricing()
        return Q.build_quotes(disc, alloc, self.verdicts.where("is_accepted")), alloc

    def postings(self) -> DataFrame:
        _, alloc = self.pricing()
        return S.postings(self.decided, self.verdicts.where("is_accepted"), alloc)

    def balances(self, posted: DataFrame) -> DataFrame:
        deltas = S.posting_deltas(posted, self.inventory)
        return S.balance_history(self.headers, self.seq, deltas, self.counted, self.inventory)

    def fulfilment(self, posted: DataFrame) -> DataFrame:
        return S.fulfilment(self.verdicts, self.seq, S.posting_deltas(posted, self.inventory), self.cash)

    def responses(self, metadata: DataFrame | None = None) -> DataFrame:
        quotes, _ = self.quotes()
        return Q.render_responses(self.verdicts, quotes, metadata)

    def results(self, posted: DataFrame, metadata: DataFrame | None = None) -> DataFrame:
        bal = self.balances(posted)
        hdr = self.headers.select("order_id", "request_id")
        return (bal.join(hdr, "order_id").join(self.responses(metadata), "order_id", "left")
                .select("order_id", "seq", "request_id", "request_date", "cash_balance", "inventory_value",
                        "response"))


def sequence_requests(spark: SparkSession, folder: str, tie_break: str = "request_id") -> DataFrame:
    """Dated requests numbered by date; those of one day by the column ``tie_break``, then by request_id."""
    dated = request_jobs.read_dated_requests(spark, folder)
    return (global_sequence(dated, [F.col(c) for c in dict.fromkeys(["request_date", tie_break, "request_id"])],
                            label="request-sequence").select("request_id", "request_date", "seq"))


def allocate_stock(spark: SparkSession, folder: str) -> DataFrame:
    run = Settlement(spark, folder)
    return S.allocate_stock(run.decided, run.seq)


def fulfil_orders(spark: SparkSession, folder: str, target: str | None = None, store: str | None = None) -> DataFrame:
    """Serve the valid orders in turn from shared stock and book them; per order its verdict and the cash around it.

    Invalid orders are set aside in ``unserved_orders`` with a reason. The bookings go once to the ledger at
    ``target``, by default one under the store for each input folder.
    """
    run = Settlement(spark, folder, in_turn=True)
    replace_table(run.headers.where(~F.col("is_valid")).select("order_id", "request_id", "reason"), "unserved_orders", store)
    posted = cut_lineage(run.postings(), spark, "fulfilled-postings")
    append_once(posted, target or place_for(spark, "fulfilled_postings", folder, store), ["id"])
    return run.fulfilment(posted)


def running_cash_check(spark: SparkSession, folder: str) -> DataFrame:
    run = Settlement(spark, folder)
    deltas = S.posting_deltas(run.postings(), run.inventory)
    return S.running_cash_check(run.verdicts, run.seq, deltas, run.cash)


def balance_history(spark: SparkSession, folder: str) -> DataFrame:
    run = Settlement(spark, folder)
    return run.balances(run.postings())


def post_orders(spark: SparkSession, folder: str, target: str | None = None, store: str | None = None) -> DataFrame:
    """Book accepted orders into the ledger at ``target`` once; ids by type go to ``posted_ids``.

    Without a target, the store has one for each input folder. The
    returned rows are all postings of the accepted orders, whether this call
    or an earlier one wrote them.
    """
    posted = Settlement(spark, folder).postings()
    target = target or place_for(spark, "ledger_postings", folder, store)
    append_once(posted, target, ["id"])
    replace_table(read_target(spark, target).select("transaction_type", "id"), "posted_ids", store)
    return posted


def write_results(spark: SparkSession, folder: str, path: str | None = None, store: str | None = None) -> DataFrame:
    """Per-order results with balances, written as a CSV folder with a header, in sequence order."""
    run = Settlement(spark, folder)
    results = cut_lineage(run.results(run.postings()), spark, "results")
    _write_csv(results, path or place_for(spark, "results", folder, store))
    return results.drop("seq")


def _write_csv(results: DataFrame, path: str) -> None:
    (results.orderBy("seq").select(*RESULT_COLUMNS)
     .write.mode("overwrite").option("header", True).option("escape", '"').option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_results_csv(spark: SparkSession, path: str) -> DataFrame:
    schema = "request_id bigint, request_date date, cash_balance decimal(38,2), inventory_value decimal(38,4), " \
             "response string"
    return spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"').csv(path)


def settle_orders(spark: SparkSession, folder: str, target: str | None = None, path: str | None = None,
                  store: str | None = None) -> DataFrame:
    """Validate, admit, quote, post and write results for structured orders.

    Refused orders go to ``refused_orders``; postings are appended once to
    the ledger at ``target``; the results CSV is written to ``path``. A rerun
    returns the same rows and appends nothing.
    """
    run = Settlement(spark, folder)
    replace_table(run.headers.where(~F.col("is_valid")).select("order_id", "request_id", "reason"),
                  "refused_orders", store)
    posted = cut_lineage(run.postings(), spark, "postings")
    target = target or place_for(spark, "ledger_postings", folder, store)
    append_once(posted, target, ["id"])
    results = cut_lineage(run.results(posted), spark, "results")
    _write_csv(results, path or place_for(spark, "results", folder, store))
    return results.drop("seq")
