"""Helpers for embedding columns, both in Spark expressions and inside Python tasks."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and all of its components are finite."""
    all_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.coalesce(all_finite, F.lit(False))


def dot(left: Column | str, right: Column | str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), len(vectors[0]))
