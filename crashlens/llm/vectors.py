"""Embedding vectors as whole numbers, so that scores and sums over them are exact."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Below this size every whole number is a double, and sums of doubles stay exact.
EXACT = 2**53


def scaled(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; NULL if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * float(scale))))


def matrix(vectors) -> np.ndarray:
    """Rows of equally long vectors as a matrix of 64-bit integers."""
    return np.stack(list(vectors)).astype(np.int64)
