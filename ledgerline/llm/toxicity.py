"""Toxicity of texts by a factorization machine over hashed terms.

Terms are words and their first letters, the latter for inflected and compound forms. Each term has a weight and a
vector; the product of two terms' vectors is the weight of their meeting in one text, such as an insult beside the
name of a group, which weights of single terms can't express.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.jaccard_join import shingle_sets
from ledgerline.llm.labelled import labelled_sample
from ledgerline.llm.tables import SharedTables

WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6)
#: Labelled texts the model learns from, at most.
SAMPLE = 20_000
#: Terms with a weight are all whose share of toxic texts has odds by chance below e to the minus this.
EVIDENCE = 6.5
FACTORS = 4
STEPS, RATE, DECAY = 300, 0.05, 1e-3
#: Words whose terms a task remembers.
KNOWN_WORDS = 500_000


def terms_of(word: str) -> list[int]:
    """Hashes of a word and of its stems; a stem's differs from that of the same letters as a word."""
    return [zlib.crc32(word.encode()), *[zlib.crc32(f"{word[:n]}-".encode()) for n in STEMS if len(word) >= n]]


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the smallest hash of a text's word triples, which most near copies have in common."""
    for batch in batches:
        least = [int(x[0] >> np.uint64(1)) if len(x) else 0 for x in shingle_sets(batch["text"].to_pylist(), 3)]
        yield pa.RecordBatch.from_arrays([batch["text"], batch["label"], pa.array(least, pa.int64())],
                                         ["text", "label", "print"])


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each label hold each term, per batch."""
    for batch in batches:
        labels = batch["label"].to_numpy()
        texts = [np.unique(np.array([t for w in words_of(x) for t in terms_of(w)], np.int64))
                 for x in batch["text"].to_pylist()]
        if not texts:
            continue
        terms, at = np.unique(np.concatenate(texts), return_inverse=True)
        toxic = np.repeat(labels, [len(x) for x in texts])
        counts = np.bincount(at, minlength=len(terms)), np.bincount(at, toxic, len(terms)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(terms), *map(pa.array, counts)], ["term", "texts", "toxic"])


class TermIndex(dict):
    """Of each word, the places of its terms in the sorted ``terms``."""

    def __init__(self, terms: np.ndarray):
        super().__init__()
        self.places = {int(t): i for i, t in enumerate(terms)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = tuple(self.places[t] for t in terms_of(word) if t in self.places)
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = found
        return found

    def of_text(self, text: str | None) -> list[int]:
        return sorted({place for word in words_of(text) for place in self[word]})


def indexer(terms: np.ndarray):
    """A function for mapInArrow: labelled texts to the places of their terms."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = TermIndex(terms)
        for batch in batches:
            places = pa.array([known.of_text(x) for x in batch["text"].to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([places, batch["label"]], ["places", "label"])

    return index


class FactorizationMachine:
    """Log-odds of a set of terms: a constant, the terms' weights and the products of each two terms' vectors."""

    def __init__(self, n_terms: int, seed: int = 1):
        self.constant = np.zeros(1)
        self.weights = np.zeros(n_terms)
        self.vectors = np.random.default_rng(seed).normal(0, 0.01, (n_terms, FACTORS))

    def log_odds(self, owner: np.ndarray, places: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of ``n`` sets, whose terms are ``places`` by ``owner``, and the sums of their vectors."""
        v = self.vectors[places]
        sums = np.stack([np.bincount(owner, v[:, f], n) for f in range(FACTORS)], 1)
        squares = np.bincount(owner, (v * v).sum(1), n)
        pairs = ((sums * sums).sum(1) - squares) / 2
        return self.constant + np.bincount(owner, self.weights[places], n) + pairs, sums

    def fit(self, owner: np.ndarray, places: np.ndarray, labels: np.ndarray) -> None:
        """Minimise the mean log loss, with a penalty on large weights, by full-batch steps of Adam.

        Single terms learn first. Vectors join halfway, for what the sum of weights leaves unexplained; together from
        the start, they would explain texts with many telling terms at the cost of those with one.
        """
        n, parts = len(labels), [self.constant, self.weights, self.vectors]
        means, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
        for step in range(1, STEPS + 1):
            odds, sums = self.log_odds(owner, places, n)
            error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels) / n
            each = error[owner]
            pull = sums[owner] - self.vectors[places]
            slopes = [np.array([error.sum()]), np.bincount(places, each, len(self.weights)) + DECAY / n * self.weights,
                      np.stack([np.bincount(places, each * pull[:, f], len(self.weights)) for f in range(FACTORS)], 1)
                      + DECAY * self.vectors]
            learning = 3 if step > STEPS // 2 else 2
            for p, slope, m, s in list(zip(parts, slopes, means, squares, strict=True))[:learning]:
                m += 0.1 * (slope - m)
                s += 0.001 * (slope * slope - s)
                p -= RATE * m / (1 - 0.9**step) / (np.sqrt(s / (1 - 0.999**step)) + 1e-10)


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Owner and value of each element."""
    return (np.repeat(np.arange(len(lists)), [len(x) for x in lists]),
            np.array([y for x in lists for y in x], np.int64))


def learn(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, FactorizationMachine]:
    """The terms that matter, sorted, and the machine over them, learned from a sample of labelled ``docs``."""
    sample = labelled_sample(docs, labels.select("doc_id", "toxic"), "toxic", SAMPLE)
    sample = SharedTables(docs.sparkSession, "toxicity").write(
        sample.select("text", F.col("label").cast("long")).mapInArrow(fingerprint, "text string, label long, print long"),
        "sample")
    # Copies would pass off the words of one text as common ones, so the counts have one text of each group.
    counted = sample.groupBy("print", "label").agg(F.min("text").alias("text")).select("text", "label")
    n, toxic = counted.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    counts = (counted.mapInArrow(count_terms, "term long, texts long, toxic long").groupBy("term")
              .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")).where("texts >= 3"))
    share = min(max(toxic / max(n, 1), 1e-6), 1 - 1e-6)
    evidence = F.expr(f"""toxic * ln(greatest(toxic, 1) / texts / {share}D)
        + (texts - toxic) * ln(greatest(texts - toxic, 1) / texts / {1 - share}D)""")
    best = counts.withColumn("evidence", evidence).where(F.col("evidence") >= EVIDENCE)
    terms = np.sort(np.array([r.term for r in best.select("term").collect()], np.int64))  # bounded as the sample is
    rows = sample.select("text", "label").mapInArrow(indexer(terms), "places array<int>, label long").collect()
    machine = FactorizationMachine(len(terms))
    if rows:
        machine.fit(*flat([r.places for r in rows]), np.array([r.label for r in rows]))
    return terms, machine


def scorer(terms: np.ndarray, machine: FactorizationMachine):
    """A function for mapInArrow: documents to their scores."""
    known = TermIndex(terms)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, places = flat([known.of_text(x) for x in batch["text"].to_pylist()])
            odds, _ = machine.log_odds(owner, places, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))],
                                             ["doc_id", "score"])

    return score


def score_toxicity(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) for each row of ``docs``; the score, from 0 to 1, is the chance that the text is toxic.

    The model learns from the documents ``labelled`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) covers, at
    most SAMPLE of them. Of near copies with the same label, one is counted when the model looks for telling terms, and
    all are learned from. Null and empty texts get the score of a text without known terms. Without labels every
    score is 0.5. Only the columns named here are read.
    """
    terms, machine = learn(labelled, labels)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scorer(terms, machine),
                                                                       "doc_id long, score double")


def drop_toxic(docs: DataFrame, labelled: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more, all columns unchanged.

    Every row is judged by its own text, also where doc_ids are null or repeat.
    """
    terms, machine = learn(labelled, labels)
    score = scorer(terms, machine)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = next(score(iter([batch])))
            yield batch.filter(pa.array(judged["score"].to_numpy() < threshold))

    return docs.mapInArrow(keep, docs.schema)
