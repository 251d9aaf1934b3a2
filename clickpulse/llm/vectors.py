"""Shared steps of the vector operators: which vectors count, and vectors as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_finite(vector: Column) -> Column:
    """True for vectors without null, NaN or infinite components; false for null vectors."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def same_width(df: DataFrame, vector_col: str, multiple: int = 1) -> tuple[DataFrame, int, int]:
    """``df`` with shorter vectors filled up with zeros, their common width and the number of rows.

    The width is that of the longest vector, rounded up to a multiple of ``multiple``.
    """
    size = F.size(vector_col)
    rows, least, most = df.agg(F.count("*"), F.min(size), F.max(size)).first()
    width = -(-max(most or 0, 1) // multiple) * multiple
    if rows and least < width:
        kind = df.schema[vector_col].dataType.simpleString()
        df = df.withColumn(vector_col, F.concat(vector_col, F.array_repeat(F.lit(0.0), F.lit(width) - size).cast(kind)))
    return df, width, rows


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of lists of ``width`` numbers, one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def lists(values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """The rows of a matrix as a column of lists."""
    offsets = pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(values.reshape(-1), kind))
