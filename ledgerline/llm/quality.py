"""Quality of texts by gradient-boosted trees over statistics of the document.

Trees are grown level by level from histograms of binned statistics, all to the same depth. They are stored as
arrays, one row per tree, so that a batch of documents walks down a tree with one numpy operation per level.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.labelled import labelled_sample

#: Labelled texts the trees learn from, at most.
SAMPLE = 20_000
BINS, DEPTH, TREES, RATE, PENALTY = 64, 4, 120, 0.15, 1.0


def statistics(text: str | None) -> list[float]:
    """Statistics of a text: its length, its characters, and how its words and lines repeat; 0 where undefined."""
    raw = np.frombuffer((text or "").encode(), np.uint8)
    words, lines = (text or "").split(), (text or "").splitlines()
    n, n_words, n_lines = max(len(raw), 1), max(len(words), 1), max(len(lines), 1)
    bytes_of = np.bincount(raw, minlength=256)
    upper, lower, digits = bytes_of[65:91].sum(), bytes_of[97:123].sum(), bytes_of[48:58].sum()
    stops, spaces = bytes_of[[33, 44, 46, 63]].sum(), bytes_of[[9, 10, 13, 32]].sum()
    other = bytes_of[:128].sum() - upper - lower - digits - stops - spaces
    times = Counter(words)
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    share = bytes_of[bytes_of > 0] / n
    return [
        np.log1p(len(words)), n / n_words, len(times) / n_words, max(times.values(), default=0) / n_words,
        repeats / n_words, upper / n, digits / n, stops / n_words, other / n_words, bytes_of[33] / n_words,
        bytes_of[124] / n_words, bytes_of[128:].sum() / n, len(set(lines)) / n_lines, n_words / n_lines,
        max(map(len, words), default=0), float(-(share * np.log(share)).sum()),
    ]


def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled texts to their statistics."""
    for batch in batches:
        rows = pa.array([statistics(x) for x in batch["text"].to_pylist()], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([rows, batch["label"]], ["statistics", "label"])


class BoostedTrees:
    """Trees of depth DEPTH as arrays: node k of a level has nodes 2k + 1 and 2k + 2 of the next below it."""

    def __init__(self):
        inner = 2**DEPTH - 1
        self.start = 0.0
        self.feature = np.zeros((TREES, inner), np.int64)
        self.threshold = np.full((TREES, inner), np.inf)
        self.leaf = np.zeros((TREES, inner + 1))

    def fit(self, x: np.ndarray, y: np.ndarray) -> None:
        """Lower the log loss of labels ``y`` for rows ``x`` tree by tree."""
        n, width = x.shape
        edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
        binned = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(width)], 1)
        mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(mean / (1 - mean)))
        odds = np.full(n, self.start)
        for tree in range(TREES):
            p = 1 / (1 + np.exp(-odds))
            slope, bend = y - p, p * (1 - p)
            node = np.zeros(n, np.int64)
            for level in range(DEPTH):
                first, nodes = 2**level - 1, 2**level
                cell = ((node - first)[:, None] * width + np.arange(width)) * BINS + binned
                add = lambda v: np.bincount(cell.ravel(), np.repeat(v, width), nodes * width * BINS).reshape(
                    nodes, width, BINS).cumsum(2)
                g, h = add(slope), add(bend)
                gain = (g**2 / (h + PENALTY) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + PENALTY)
                        - g[..., -1:] ** 2 / (h[..., -1:] + PENALTY))[..., :-1].reshape(nodes, -1)
                best = gain.argmax(1)
                feature, at = best // (BINS - 1), best % (BINS - 1)
                useful = gain.max(1) > 1e-9
                self.feature[tree, first : first + nodes] = feature
                self.threshold[tree, first : first + nodes] = np.where(useful, edges[at, feature], np.inf)
                node = 2 * node + 1 + (x[np.arange(n), self.feature[tree, node]] > self.threshold[tree, node])
            leaf = node - 2**DEPTH + 1
            sums = [np.bincount(leaf, v, 2**DEPTH) for v in (slope, bend)]
            self.leaf[tree] = RATE * sums[0] / (sums[1] + PENALTY)
            odds += self.leaf[tree, leaf]

    def predict(self, x: np.ndarray) -> np.ndarray:
        odds, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            odds += leaf[node - 2**DEPTH + 1]
        return 1 / (1 + np.exp(-odds))


def scorer(trees: BoostedTrees):
    """A function for mapInArrow: documents to their scores."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.array([statistics(t) for t in batch["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(trees.predict(x))], ["doc_id", "score"])

    return score


def score_quality(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) for each row of ``docs``; the score, from 0 to 1, is the chance that the text is of quality.

    The trees learn from the documents ``labelled`` (doc_id, text) that ``labels`` (doc_id, quality 0 or 1) covers,
    at most SAMPLE of them. A null text is an empty one and scored by its statistics like any other. Without labels
    every score is 0.5. Only the columns named here are read.
    """
    sample = labelled_sample(labelled, labels.select("doc_id", "quality"), "quality", SAMPLE)
    rows = (sample.select("text", F.col("label").cast("long"))
            .mapInArrow(measure, "statistics array<double>, label long").collect())
    trees = BoostedTrees()
    if rows:
        trees.fit(np.array([r.statistics for r in rows]), np.array([r.label for r in rows], float))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scorer(trees), "doc_id long, score double")
