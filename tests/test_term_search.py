"""Searching many texts for many terms."""

from pyspark.sql import Row

from ledgerline.operators.quoting import quote_terms
from ledgerline.operators.term_search import MAP_BITS, occurring_terms

# Made-up texts and terms: terms inside words, across words, at both ends, within one another, and beyond the BMP.
TEXTS = [("a", "newspaper, a4 copy paper", "paper"), ("b", None, "two 😀 balloons"), ("c", "", None),
         ("d", None, None), ("e", "copy pap", "er a4 copy"), ("f", "x" * 30, "crème envelopes")]
TERMS = ["paper", "a4 copy paper", "copy paper", "copy paper a4", "😀 ball", "balloons", "", "x" * 29, "x" * 31, "è",
         "envelopes", None]


def test_finds_every_term(spark):
    texts = spark.createDataFrame(TEXTS, "key string, one string, other string")
    terms = spark.createDataFrame([(t,) for t in TERMS], "term string")
    found = [tuple(r) for r in occurring_terms(texts, "key", ["one", "other"], terms).collect()]
    want = {(key, t) for key, *both in TEXTS for t in TERMS for text in both
            if t is not None and text is not None and t in text}
    assert len(found) == len(set(found)) and {f for f in found if f[1] in TERMS} == want


def test_the_driver_gets_no_list_of_terms(spark, monkeypatch):
    fetched, frame = [], type(spark.range(1))
    for name in ("collect", "toLocalIterator"):
        def fetch(self, *args, original=getattr(frame, name), **options):
            rows = list(original(self, *args, **options))
            fetched.extend(rows)
            return rows
        monkeypatch.setattr(frame, name, fetch)
    terms = spark.range(20_000).selectExpr("concat('goods ', id) term")
    quotes = spark.createDataFrame([("a", "12 Goods 19999, please", None)],
                                   "quote_key string, original_request string, quote_explanation string")
    found = quote_terms(quotes, terms)
    assert len(fetched) <= 2**MAP_BITS // 2**15
    assert Row(quote_key="a", term="goods 19999") in found.collect()
