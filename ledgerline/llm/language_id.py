"""The language of web pages, by Bayesian fusion of evidence.

A page's text has a likelihood under each language. So has what the page declares about itself, since declarations
are right or wrong at rates that all pages together show. The prior comes from the page's neighbours: languages are
counted per host, per domain and per address suffix, and each level is smoothed by the one above it, so a host with
few pages leans on its domain.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import SharedTables

#: Texts per language, on average, that its letter statistics come from.
SAMPLE = 2_000
HASHED = 1 << 16
#: Neighbouring letter triples overlap, so a text tells less than their number suggests.
TEXT_WEIGHT = 0.1
#: Pages that the level above counts for in a host's, domain's or suffix's share of a language.
SMOOTHING = 5.0
HIDDEN = re.compile(r"<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^>]*>", re.DOTALL | re.IGNORECASE)
DECLARED = re.compile(r"""<html\b[^>]*?\blang\s*=\s*["']?([A-Za-z]{2,3})""", re.IGNORECASE)


def letter_triples(text: str) -> np.ndarray:
    """Counts of a text's hashed triples of bytes, in lower case and without digits and signs."""
    raw = np.frombuffer(" ".join(re.findall(r"[^\W\d_]+", text.lower())).encode(), np.uint8).astype(np.uint32)
    if len(raw) < 3:
        return np.zeros(HASHED, np.int64)
    mixed = (raw[:-2] * 65_599 + raw[1:-1] * 257 + raw[2:]) * np.uint32(2_654_435_761)
    return np.bincount(mixed >> np.uint32(16), minlength=HASHED)


def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Triples of labelled texts per language, one row per language and task."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            totals[lang] = totals.get(lang, 0) + letter_triples(text or "")
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(totals), pa.string()), pa.array([x.astype("<i8").tobytes() for x in totals.values()], pa.binary())],
        ["lang", "counts"])


def text_scorer(model: np.ndarray):
    """A function for mapInArrow: pages to their declared language and the log-likelihoods of their texts."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            declared, logs = [], []
            for page in batch["html"].to_pylist():
                found = DECLARED.search(page or "")
                declared.append(found and found[1].lower())
                logs.append((TEXT_WEIGHT * model @ letter_triples(html.unescape(HIDDEN.sub(" ", page or "")))).tolist())
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(declared, pa.string()), pa.array(logs, pa.list_(pa.float64()))],
                ["page_id", "url", "declared", "text_logs"])

    return score


def most_likely(logs: Column) -> Column:
    """Place, from 0, of the largest of an array of numbers."""
    return F.array_position(logs, F.array_max(logs)).cast("int") - 1


def smoothed(counts: Column, above: Column) -> Column:
    """Shares of languages by their ``counts``, with SMOOTHING pages more that follow the shares ``above``."""
    size = F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
    return F.zip_with(counts, above, lambda n, share: (n + SMOOTHING * share) / (size + SMOOTHING))


def identify_languages(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """One row per row of ``pages``: page_id, lang, probability, declared and text_lang (by the text alone).

    ``labelled`` (text, lang) teaches the letter statistics; its languages are those that pages can have. Pages
    without text follow their declaration and neighbours. A null url belongs to a host of its own kind, a null
    declaration says nothing. Without labelled texts lang is null. Only page_id, url and html are read.
    """
    shared = SharedTables(pages.sparkSession, "language-id")
    texts = {r.lang: r["count"] for r in labelled.where("lang is not null").groupBy("lang").count().collect()}
    langs = sorted(texts)
    if not langs:
        return pages.select("page_id", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("lang", "string"), ("probability", "double"), ("declared", "string"), ("text_lang", "string"))])
    samples = [labelled.where((F.col("lang") == x) & (F.rand(1) < SAMPLE / n)).select("lang", "text")
               for x, n in texts.items()]
    counts = np.ones((len(langs), HASHED))
    for r in reduce(DataFrame.union, samples).mapInArrow(count_triples, "lang string, counts binary").collect():
        counts[langs.index(r.lang)] += np.frombuffer(r.counts, "<i8")
    model = np.log(counts / counts.sum(1, keepdims=True))
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-z]+://([^/:?#]+)", 1)), F.lit(""))
    scored = shared.write(
        pages.select(F.col("page_id").cast("long"), "url", "html")
        .mapInArrow(text_scorer(model), "page_id long, url string, declared string, text_logs array<double>")
        .withColumn("host", host).withColumn("domain", F.substring_index("host", ".", -2))
        .withColumn("suffix", F.substring_index("host", ".", -1))
        .withColumn("by_text", most_likely(F.col("text_logs"))).drop("url"), "scored")

    each = [F.sum((F.col("by_text") == i).cast("long")) for i in range(len(langs))]
    tally = lambda key: scored.groupBy(key).agg(F.array(*each).alias(f"in_{key}")).withColumnRenamed(key, f"the_{key}")
    overall = scored.agg(F.array(*each)).first()[0]
    total = sum(x or 0 for x in overall)
    prior = F.array(*[F.lit(((x or 0) + 1) / (total + len(langs))) for x in overall])
    joined = scored
    for key in ("suffix", "domain", "host"):
        counted = shared.write(tally(key), key)
        joined = joined.join(counted, F.col(key) == F.col(f"the_{key}"))
        prior = smoothed(F.col(f"in_{key}"), prior)
    said = {r.declared: r.n for r in scored.where(F.col("declared").isin(langs)).groupBy("declared").agg(
        F.array(*each).alias("n")).collect()}
    # Chances of each declaration in pages of each language.
    chances = {d: [((n[i] + 1) / (overall[i] + len(langs))) for i in range(len(langs))] for d, n in said.items()}
    declared = F.array(*[F.lit(1.0)] * len(langs))
    for lang, chance in chances.items():
        declared = F.when(F.col("declared") == lang, F.array(*map(F.lit, chance))).otherwise(declared)
    joined = joined.withColumn("prior", prior).withColumn("chance", declared)
    logs = F.zip_with(F.zip_with("prior", "chance", lambda a, b: F.log(a) + F.log(b)), "text_logs", lambda a, b: a + b)
    joined = joined.withColumn("logs", logs)
    best = F.array_max("logs")
    name = lambda at: F.array(*map(F.lit, langs))[at]
    return joined.select(
        "page_id", name(most_likely(F.col("logs"))).alias("lang"),
        (1 / F.aggregate("logs", F.lit(0.0), lambda a, x: a + F.exp(x - best))).alias("probability"),
        "declared", name(F.col("by_text")).alias("text_lang"))
