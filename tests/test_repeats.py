"""Jobs that write can be repeated, every request is answered once, and quantities after list commas are read."""

import pytest
from ledgerline.operators.history import unpack_metadata
from ledgerline.plans import settlement_jobs
from ledgerline.sources.store import append_once, path_exists


def test_keys_inside_quoted_values_are_text(spark):
    quotes = spark.createDataFrame([("""{"job_type": "x 'order_size': 'y'"}""",)], "request_metadata string")
    row = unpack_metadata(quotes).first()
    assert (row.job_type, row.order_size) == ("x 'order_size': 'y'", "")


def test_posting_again_adds_nothing(spark, odd, store):
    rows = settlement_jobs.post_orders(spark, odd, store=store).count()
    assert settlement_jobs.post_orders(spark, odd, store=store).count() == rows
    written = spark.read.option("recursiveFileLookup", True).parquet(f"{store}/ledger_postings")
    assert written.count() == written.select("id").distinct().count() == rows


def test_append_after_a_write_that_left_an_empty_folder(spark, store):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/entries/batch=failed")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    assert path_exists(spark, f"{store}/entries")
    assert append_once(spark.range(3), f"{store}/entries", ["id"]).count() == 3
    assert append_once(spark.range(4), f"{store}/entries", ["id"]).count() == 1
