"""Embedding columns as numpy matrices, and which embeddings are sound."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_sound(embedding: Column) -> Column:
    """Whether an embedding exists and all its components are finite numbers."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(embedding.isNotNull() & finite, F.lit(False))


def greatest_length(vectors: DataFrame, column: str = "embedding") -> int:
    """Components of the longest embedding; 0 without any."""
    return vectors.agg(F.max(F.size(column))).first()[0] or 0


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column without nulls as a (rows, width) matrix of doubles; shorter lists are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    if len(values) == len(lengths) * width:
        return values.reshape(len(lengths), width)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
