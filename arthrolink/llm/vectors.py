"""Embedding vectors with whole-number entries, for results that don't depend on rounding or on the order of sums."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_complete(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def whole_numbers(vector: Column, scale: int, shift: int = 0) -> Column:
    """floor(scale * entry) + shift of every entry."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale) + shift)


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """An Arrow column of lists of ``width`` entries as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
