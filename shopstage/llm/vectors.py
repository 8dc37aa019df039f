"""Vectors as packed rows for work in NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_vector(vector: Column) -> Column:
    """Whether a vector is not null, not empty and has only finite components."""
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def usable(frame: DataFrame, id_column: str, vector_column: str, kind: str = "array<double>") -> DataFrame:
    """``(id, vector)`` of the rows with a usable vector, which is given as ``kind``."""
    vector = F.col(vector_column).cast(kind)
    return frame.where(whole_vector(vector)).select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)
