"""Vectors of numbers as whole numbers, for arithmetic without rounding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: str) -> Column:
    """True for a vector that has entries, none of them null, infinite or not a number."""
    bad = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, bad), F.lit(False))


def integer_vectors(rows: DataFrame, vector: str, scale: int, name: str = "x") -> DataFrame:
    """Usable rows with ``name``: ``floor(scale * entry)`` of every entry, computed in double precision."""
    return rows.where(is_usable(vector)).withColumn(
        name, F.transform(vector, lambda c: F.floor(c.cast("double") * F.lit(float(scale))))
    )


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long arrays as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def matrices(column: pa.Array) -> Iterator[np.ndarray]:
    """A column of arrays as one matrix for each width."""
    widths = pc.list_value_length(column)
    for width in pc.unique(widths):
        yield matrix(column.filter(pc.equal(widths, width)))
