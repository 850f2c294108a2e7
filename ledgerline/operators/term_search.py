"""Which terms occur in which texts, for many terms and many texts at once.

The terms stay in their table. Tasks only get a map of fixed size that tells
which hashes terms have, and the lengths of the terms. Each run of characters
of such a length in a text is looked up there by its hash. A run that is found
stands in the text in any case; nearly all of them are terms, and a join with
the terms leaves out the others.
"""

from __future__ import annotations

import sys

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Functions that run inside tasks travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The map has 2**26 bits, which are 8 MB. With very many terms it fills up and lets more other runs pass.
MAP_BITS = 26
# Longer terms are looked for only where a term's first characters stand.
OPENING = 8
# Characters hashed at once.
CHUNK = 2**20

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
MIXERS = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


class Runs:
    """Hashes of any runs of characters in ``text``."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * self.powers(BASE, len(codes)))])
        self.back = self.powers(pow(BASE, -1, 2**64), len(codes) + 1)

    @staticmethod
    def powers(base: int, n: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[:1] = 1
        return np.cumprod(steps)

    def places(self, starts: np.ndarray, length: np.ndarray | int) -> list[np.ndarray]:
        """The bits of the map that stand for the runs of ``length`` at ``starts``."""
        hashes = (self.sums[starts + length] - self.sums[starts]) * self.back[starts]
        hashes ^= hashes >> np.uint64(32)
        return [(hashes * np.uint64(m)) >> np.uint64(64 - MAP_BITS) for m in MIXERS]


def _mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each term's length and the bits that stand for it and for its first characters."""
    for pdf in batches:
        runs = Runs("".join(pdf["term"]))
        lengths = pdf["term"].map(len).to_numpy(np.int64)
        starts = np.cumsum(lengths) - lengths
        bits = runs.places(starts, lengths) + runs.places(starts, np.minimum(lengths, OPENING))
        yield pd.DataFrame({"length": np.tile(lengths, len(bits)), "bit": np.concatenate(bits).astype(np.int64)})


def _chunks(texts: list[tuple[int, str]]) -> Iterator[list[tuple[int, str]]]:
    chunk, size = [], 0
    for row, text in texts:
        chunk.append((row, text))
        size += len(text)
        if size >= CHUNK:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _finder(key: str, columns: list[str], held: np.ndarray, lengths: list[int]):
    """A function for mapInPandas: each row's ``key`` with the distinct runs in its ``columns`` that the map holds."""

    def known(runs: Runs, starts: np.ndarray, length: int) -> np.ndarray:
        one, other = ((held[p >> np.uint64(3)] >> (p & np.uint64(7)).astype(np.uint8)) & 1
                      for p in runs.places(starts, length))
        return starts[(one & other).astype(bool)]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = [(row, text) for column in columns for row, text in enumerate(pdf[column]) if text is not None]
            found = {(row, ""): None for row, _ in texts} if 0 in lengths else {}
            for chunk in _chunks([(row, text) for row, text in texts if text]):
                joined = "".join(text for _, text in chunk)
                runs, sizes = Runs(joined), np.array([len(text) for _, text in chunk])
                rows, ends = np.repeat([row for row, _ in chunk], sizes), np.repeat(np.cumsum(sizes), sizes)
                starts = np.arange(len(joined))
                opened = known(runs, starts[starts + OPENING <= ends], OPENING)
                for length in filter(None, lengths):
                    at = starts if length < OPENING else opened
                    for start in known(runs, at[at + length <= ends[at]], length).tolist():
                        found[int(rows[start]), joined[start:start + length]] = None
            yield pd.DataFrame({key: pdf[key].to_numpy()[[row for row, _ in found]] if found else [],
                                "term": [term for _, term in found]}, dtype=object)

    return find


def occurring_terms(texts: DataFrame, key: str, columns: list[str], terms: DataFrame) -> DataFrame:
    """(key, term) for every term that is a substring of one of the row's ``columns``, and for a few other substrings.

    ``key`` is a string column of ``texts`` and ``terms`` has the column ``term``; case counts. Only the map and the
    distinct lengths of the terms pass through the driver.
    """
    part = 2**15  # bits in a row of the map, as many as bitmap_construct_agg takes
    marks = (terms.where("term is not null").select("term").distinct().mapInPandas(_mark, "length int, bit long")
             .groupBy(F.floor(F.col("bit") / part).alias("part"))
             .agg(F.bitmap_construct_agg(F.col("bit") % part).alias("map"), F.collect_set("length").alias("lengths")))
    held, lengths = np.zeros((2**MAP_BITS // part, part // 8), np.uint8), set()
    for row in marks.toLocalIterator():
        held[row["part"]] = np.frombuffer(row["map"], np.uint8)
        lengths.update(row["lengths"])
    return texts.select(key, *columns).mapInPandas(_finder(key, columns, held.reshape(-1), sorted(lengths)),
                                                   f"{key} string, term string")
