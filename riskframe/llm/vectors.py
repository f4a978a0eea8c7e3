"""Vector columns as NumPy matrices inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Numbers of one matrix; bounds a task's working arrays.
MATRIX_ENTRIES = 1 << 21


def width(rows: DataFrame, vector_col: str) -> int:
    """The length that most vectors have (of equally common ones the largest); 0 without vectors."""
    sizes = rows.where(F.size(vector_col) > 0).groupBy(F.size(vector_col).alias("size")).count()
    first = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return first["size"] if first else 0


def matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and vectors as doubles, from batches of an id and a vector column.

    Rows are left out whose vector is null, has another length than ``size`` or
    holds a null or non-finite number. Without a size nothing takes part.
    """
    if not size:
        return
    step = max(1, MATRIX_ENTRIES // size)
    for batch in batches:
        for first in range(0, batch.num_rows, step):
            ids, vectors = batch.slice(first, step).columns
            right = pc.fill_null(pc.equal(pc.list_value_length(vectors), size), False)
            ids, vectors = ids.filter(right), vectors.filter(right)
            numbers = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(ids), size)
            finite = np.isfinite(numbers).all(axis=1)
            if finite.any():
                yield ids.filter(pa.array(finite)), numbers[finite]
