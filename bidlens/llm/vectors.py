"""Vectors of numbers as whole components, for arithmetic that is exact in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONG = 2**63 - 1


def whole_components(rows: DataFrame, vector_col: str, scale: int = 256) -> Column:
    """floor(scale * x) for every component x, as longs; null where the vector can't be used.

    That is a null vector, or one with a null, NaN or infinite component. What a long can't hold becomes
    the nearest long.
    """
    vector = rows[vector_col].cast("array<double>")
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(vector, lambda x: F.floor(x * scale)))


def as_matrix(lists: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Lists of longs as the rows of a matrix; shorter lists are filled up with zeros."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    size, values = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
    if (size == width).all():
        return values.reshape(len(lists), width)
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < size[:, None]] = values
    return out


def largest(*matrices: np.ndarray) -> int:
    """The largest size of any component."""
    return max((max(int(m.max()), -int(m.min())) for m in matrices if m.size), default=0)
