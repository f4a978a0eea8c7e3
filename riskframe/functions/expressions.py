"""Null-safe arithmetic, right-closed binning, seeded hashing and safe correlation.

With ANSI SQL on, dividing by zero and correlating a constant column raise
errors. The helpers here return null instead, so one bad group never fails a
whole job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num, den) -> Column:
    """``num / den`` as double; null when either side is null or ``den`` is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def finite_or_null(c) -> Column:
    """Treat NaN and +/- infinity as missing."""
    x = _col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def is_missing_code(c, code: float = -1) -> Column:
    """True when a cell is null or holds the missing code."""
    x = _col(c)
    return x.isNull() | (x == F.lit(code))


def bin_by_edges(x, edges) -> Column:
    """Right-closed bin number: ``1 + #(inner edges strictly below x)``; null gets 0.

    ``edges`` is a sequence of numbers or an array column of inner edges.
    """
    v = _col(x)
    if isinstance(edges, Column):
        arr = edges
    else:
        edges = list(edges)
        if not edges:
            return F.when(v.isNull(), F.lit(0)).otherwise(F.lit(1))
        arr = F.array(*[F.lit(float(e)) for e in edges])
    below = F.size(F.filter(arr, lambda e: v > e))
    return F.when(v.isNull(), F.lit(0)).otherwise(F.lit(1) + below).cast("int")


def seeded_hash(seed: int, cols: Sequence) -> Column:
    """A 64-bit hash of the row values and a seed: independent of order and partitioning."""
    return F.xxhash64(F.lit(int(seed)), *[_col(c) for c in cols])


def safe_corr(x, y) -> Column:
    """Pearson r over rows where both are non-null; null for constant sides or < 2 rows."""
    xs, ys = _col(x).cast("double"), _col(y).cast("double")
    sxx = F.regr_sxx(ys, xs)
    syy = F.regr_syy(ys, xs)
    sxy = F.regr_sxy(ys, xs)
    den = F.sqrt(sxx * syy)
    return F.when(F.regr_count(ys, xs) >= 2, F.try_divide(sxy, F.when(den > 0, den)))
