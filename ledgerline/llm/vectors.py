"""Vectors in tables: which rows count, and their numbers as arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usual_length(vectors: DataFrame, column: str) -> int:
    """The length that most vectors in ``column`` have, the longest of several such; 0 without vectors."""
    sizes = vectors.where(F.col(column).isNotNull()).groupBy(F.size(column).alias("length")).agg(F.count("*").alias("n"))
    usual = sizes.orderBy(F.desc("n"), F.desc("length")).first()
    return usual["length"] if usual else 0


def is_vector(column: str, length: int, largest: float = 1.7976931348623157e308) -> Column:
    """Whether ``column`` holds ``length`` finite numbers of size ``largest`` at most."""
    numbers = F.forall(column, lambda x: x.isNotNull() & (F.abs(x.cast("double")) <= largest))
    return F.coalesce((F.size(column) == length) & numbers, F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix of doubles."""
    flat = pc.list_flatten(column)
    return flat.to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1) if len(column) else np.empty((0, 0))


def lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))
