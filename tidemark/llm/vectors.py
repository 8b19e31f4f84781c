"""Vectors in array columns: which ones are usable, and Arrow batches of them as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for a vector that is not null and holds neither null nor non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite, F.lit(False))


def widest(df: DataFrame, vector_column: str) -> int:
    """The largest number of components in a column, 0 without rows."""
    return df.agg(F.max(F.size(F.col(vector_column)))).first()[0] or 0


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """A row for each vector, in double precision; shorter vectors are filled with zeros up to ``width``."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    filled = np.zeros((len(vectors), width))
    filled[np.arange(width) < lengths[:, None]] = values
    return filled
