"""Compression of vectors to short codes: each part of a vector is replaced by the nearest entry of its codebook.

Nearest entries are exact, and found with few comparisons. A part falls into a cell of a coarse grid. An entry whose
least distance to the cell is above another one's greatest can be nearest to nothing in it, so the entries that remain
are worked out once per cell and task, and only they are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import SharedTables
from ledgerline.llm.vectors import is_vector, matrix, usual_length

#: Components are whole multiples of one in so many.
SCALE = 256
#: Beyond this size of a component, sums of squares would leave 64 bits.
LARGEST = 2.0**15
#: Cells are 2**CELL_BITS wide, and a task remembers so many of each part before it starts anew.
CELL_BITS, CELLS_KEPT = 5, 100_000
#: A label's total is joined in so many copies, so that a frequent label spreads over as many tasks.
SALTS = 16


class Nearest:
    """Nearest rows of ``entries`` to integer vectors; of equally near ones the first."""

    def __init__(self, entries: np.ndarray):
        self.entries, self.cells = entries, {}

    def _remember(self, cells: np.ndarray) -> None:
        """Keep for each cell the entries that no other entry beats everywhere in it."""
        low = (cells << CELL_BITS)[:, None]
        high = low + (1 << CELL_BITS) - 1
        nearest = (np.maximum(0, np.maximum(low - self.entries, self.entries - high)) ** 2).sum(2)
        farthest = (np.maximum(abs(self.entries - low), abs(self.entries - high)) ** 2).sum(2)
        for cell, able in zip(cells, nearest <= farthest.min(1)[:, None]):
            self.cells[cell.tobytes()] = np.flatnonzero(able)

    def __call__(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of the nearest entry to each row of ``parts``, and its squared distance."""
        cells, of = np.unique(parts >> CELL_BITS, axis=0, return_inverse=True)
        if len(self.cells) > CELLS_KEPT:
            self.cells.clear()
        new = np.array([cell.tobytes() not in self.cells for cell in cells])
        if new.any():
            self._remember(cells[new])
        able = [self.cells[cell.tobytes()] for cell in cells]
        sizes = np.fromiter(map(len, able), np.int64, len(able))
        starts, of = np.cumsum(sizes) - sizes, of.ravel()
        tried = sizes[of]
        first = np.cumsum(tried) - tried
        entry = np.concatenate(able)[np.arange(tried.sum()) + np.repeat(starts[of] - first, tried)]
        away = ((np.repeat(parts, tried, axis=0) - self.entries[entry]) ** 2).sum(1)
        best = np.minimum.reduceat(away * len(self.entries) + entry, first)
        return best % len(self.entries), best // len(self.entries)


def whole_parts(column: pa.Array, n_parts: int) -> np.ndarray:
    """Vectors in whole numbers, by part."""
    whole = np.floor(SCALE * matrix(column)).astype(np.int64)
    return whole.reshape(len(whole), n_parts, -1).swapaxes(0, 1)


def summer(codebooks: np.ndarray):
    """A function for mapInArrow: how many parts are nearest to each entry, and their sums, for a task's rows."""
    n_parts, n_entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [Nearest(entries) for entries in codebooks]
        totals = np.zeros((n_parts, n_entries, width + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                for part, total, find in zip(whole_parts(batch["vector"], n_parts), totals, finders):
                    np.add.at(total, find(part)[0], np.column_stack([part, np.ones(len(part), np.int64)]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["at", "total"])

    return add_up


def encoder(codebooks: np.ndarray):
    """A function for mapInArrow: each vector's code and squared distance to what the code stands for."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [Nearest(entries) for entries in codebooks]
        for batch in batches:
            if batch.num_rows:
                found = [find(part) for part, find in zip(whole_parts(batch["vector"], len(codebooks)), finders)]
                digits = np.column_stack([entry for entry, _ in found]).astype(np.uint8).tobytes().hex()
                width = 2 * len(codebooks)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], batch["label"],
                     pa.array([digits[at : at + width] for at in range(0, len(digits), width)], pa.string()),
                     pa.array(sum(away for _, away in found))], ["vec_id", "label", "code", "error"])

    return encode


def compress(vectors: DataFrame, n_parts: int = 16, n_entries: int = 64, rounds: int = 2) -> DataFrame:
    """vec_id, code, error, label_error and codebooks_sha256 of each vector in ``vectors`` (vec_id, embedding, label).

    Components are rounded down to multiples of 1 / 256 and vectors cut into ``n_parts`` equal parts. The codebooks
    start with the parts of the ``n_entries`` (256 at most) smallest vec_ids and are refined ``rounds`` times, each
    entry becoming the rounded-down mean of the parts nearest to it. A code has two hex digits per part. error is the
    squared distance in 256ths, label_error its sum over rows of the same label, null labels together, and
    codebooks_sha256 the digest of all entries. Left out are rows whose vector is null, holds null or non-finite
    numbers or some beyond 32,768, or has another length than most vectors; that length must be a multiple of
    ``n_parts``. Rows that repeat a vec_id are rows of their own. Only the three columns are read.
    """
    length = usual_length(vectors, "embedding")
    if length % n_parts:
        raise ValueError(f"{length} components can't be cut into {n_parts} equal parts")
    label = F.col("label") if "label" in vectors.columns else F.lit(None).cast("int")
    rows = vectors.where(is_vector("embedding", length, LARGEST)).select(
        "vec_id", label.alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    types = dict(rows.dtypes)
    first = rows.select("vector", "vec_id").orderBy("vec_id", "vector").limit(n_entries).toArrow()
    codebooks = np.empty((n_parts, 0, 0), np.int64)
    if first.num_rows and length:
        codebooks = whole_parts(first["vector"], n_parts)
        for _ in range(rounds):
            sums = rows.select("vector").mapInArrow(summer(codebooks), "at long, total long").groupBy("at").agg(F.sum("total"))
            totals = np.zeros(codebooks.shape[:2] + (codebooks.shape[2] + 1,), np.int64)
            for at, total in sums.collect():  # one row per number in the codebooks
                totals.flat[at] = total
            used = totals[..., -1:]
            codebooks = np.where(used > 0, totals[..., :-1] // np.maximum(used, 1), codebooks)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    coded = SharedTables(vectors.sparkSession, "vector-codes").write(
        rows.where(F.lit(length > 0)).mapInArrow(
            encoder(codebooks), f"vec_id {types['vec_id']}, label {types['label']}, code string, error long"), "coded")
    totals = (coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
              .withColumn("of_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    salted = coded.withColumn("salt", F.pmod(F.xxhash64("vec_id", "code"), F.lit(SALTS)).cast("int"))
    return salted.join(totals, F.col("label").eqNullSafe(F.col("of_label")) & (F.col("salt") == F.col("of_salt"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
