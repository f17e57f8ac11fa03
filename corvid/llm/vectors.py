"""What the vector operators share: which vectors count, and arrays of them inside a task."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """True for vectors that are not null and hold no null, NaN or infinite component."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def as_matrix(vectors: pd.Series, dims: int = 0) -> np.ndarray:
    """Rows of doubles; shorter vectors end in zeros."""
    lengths = vectors.map(len)
    dims = max(dims, int(lengths.max()) if len(lengths) else 0)
    if len(lengths) and lengths.min() == dims:
        return np.stack(vectors.to_numpy()).astype(np.float64)
    out = np.zeros((len(vectors), dims))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out
