"""Embeddings as whole numbers, so that products and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Whole components stay below this, so that sums over thousands of them fit in 64 bits.
LIMIT = 1 << 24


def usable(vector: Column, scale: int) -> Column:
    """Whether a vector has components, and all are finite and small enough for ``scale``."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(
        F.abs(x.cast("double")) * scale < LIMIT, F.lit(False))), F.lit(False))


def whole(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component ``x``, taken as a double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("int"))


def matrix(column: pa.Array, dtype: type = np.int64) -> np.ndarray:
    """The lists of an Arrow column, which are equally long, as rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    return values.reshape(len(column), -1)


def lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow column of lists."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * (rows.shape[1] if len(rows) else 0)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))
