"""Embedding whitening by Golub-Kahan-Lanczos bidiagonalisation.

The principal components of n centred rows X are the right singular vectors of
X. They are found without a covariance matrix: each step takes a block V of
directions, makes U = XV and at once Xᵀu for every u of U, both over the
distributed rows, and orthogonalises the results against all earlier ones. In
these two bases X is a small block bidiagonal matrix whose singular value
decomposition gives components and deviations.

A left vector u has one entry per row and is never stored: u = Xw for a short w,
so the products that keep the left vectors orthogonal are products of short
vectors too. A pass over the rows returns as many numbers as a block has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.vectors import matrices, width
from riskframe.session import ship_package

#: A component has converged when its residual is this small beside the largest singular value.
TOLERANCE = 1e-13
#: Variance, as a share of the largest component's, below which a direction counts as constant.
CONSTANT = 1e-12


@dataclass
class Model:
    """Fitted on ``n`` vectors: whole sums per dimension, components as columns, their deviations and variance shares."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x - sums / n; the whole part is taken off first, so large offsets cost no digits."""
        return centred(x, self.n, self.sums)


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (x - sums // n) - (sums % n) / n


def whole_numbers(x: np.ndarray, scale: int, offset: int) -> np.ndarray:
    return np.floor(x * scale).astype(np.int64) + offset


def _total(rows: DataFrame, size: int, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``of(matrix)``, an array of fixed length, over all rows; each task sends one partial sum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in matrices(batches, size):
            part = of(x)
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int64()), pa.array(total)], ["at", "part"])

    parts = rows.mapInArrow(run, f"at long, part {kind}").groupBy("at").agg(F.sum("part").alias("total"))
    return np.array([r["total"] for r in parts.orderBy("at").collect()])


def _orthonormal(block: np.ndarray, basis: np.ndarray, count: int, random: np.random.Generator) -> np.ndarray:
    """The directions of ``block`` outside ``basis``, filled up to ``count`` with random new directions.

    New directions also find deviations that occur several times.
    """
    count = min(count, len(basis) - basis.shape[1])
    kept = basis
    for v in [*block.T, *random.standard_normal((count, len(basis)))]:
        if kept.shape[1] == basis.shape[1] + count:
            break
        length = np.linalg.norm(v)
        for _ in range(2):
            v = v - kept @ (kept.T @ v)
        if np.linalg.norm(v) > 1e-10 * length:
            v = v / np.linalg.norm(v)
            v = v - kept @ (kept.T @ v)
            kept = np.column_stack([kept, v / np.linalg.norm(v)])
    return kept[:, basis.shape[1]:]


def fit(rows: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8, scale: int = 1024,
        offset: int = 0, seed: int = 1) -> Model:
    """Mean, leading components and deviations of ``floor(scale * vector) + offset`` over all rows.

    Null vectors and those with null or non-finite numbers take no part, nor do
    vectors of another length than most. Repeated rows count each time. There
    are fewer components if fewer directions vary, and none in an empty table.
    The rows are read about ``dimensions / components + 3`` times at most, less if
    the leading components stand out; store a costly input first.
    """
    ship_package(rows.sparkSession)
    rows = rows.select(id_col, vector_col)
    size = width(rows, vector_col)

    def values(x: np.ndarray) -> np.ndarray:
        return whole_numbers(x, scale, offset)

    counted = _total(rows, size, lambda x: np.append(values(x).sum(axis=0), len(x)), "long") if size else np.zeros(0)
    if not len(counted):
        return Model(0, np.zeros(size, np.int64), np.zeros((size, 0)), np.zeros(0), np.zeros(0))
    sums, n = counted[:-1].astype(np.int64), int(counted[-1])
    random = np.random.default_rng(seed)
    right = np.zeros((size, 0))   # v: orthonormal directions
    short = np.zeros((size, 0))   # w: the left vectors are u = Xw
    back = np.zeros((size, 0))    # Xᵀu
    block = np.zeros((size, 0))
    while right.shape[1] < size:
        new = _orthonormal(block, right, components, random)
        right = np.column_stack([right, new])
        # X new without its parts along earlier left vectors: uᵀXv = (Xᵀu)ᵀv.
        start = new - short @ (back.T @ new)

        def products(x: np.ndarray, start: np.ndarray = start) -> np.ndarray:
            x = centred(values(x), n, sums)
            return np.append((x.T @ (x @ start)).ravel(), (x * x).sum())

        found = _total(rows, size, products, "double")
        around, variance = found[:-1].reshape(start.shape), found[-1]
        lengths, turn = np.linalg.eigh((start.T @ around + around.T @ start) / 2)
        real = lengths > max(lengths.max(), variance / size) * CONSTANT
        turn = turn[:, real] / np.sqrt(lengths[real])
        short, back = np.column_stack([short, start @ turn]), np.column_stack([back, around @ turn])
        left, deviations, mixed = np.linalg.svd(back.T @ right, full_matrices=False)
        best = slice(0, components)
        rest = back @ left[:, best] - right @ mixed.T[:, best] * deviations[best]
        if len(deviations) >= components and np.linalg.norm(rest, axis=0).max() <= TOLERANCE * deviations[0]:
            break
        block = back[:, back.shape[1] - real.sum():]
    shares = deviations[best] ** 2 / variance if variance else np.zeros(0)
    real = np.flatnonzero(deviations[best] ** 2 > CONSTANT * max(variance, 1e-300) / size)
    return Model(n, sums, (right @ mixed.T[:, best])[:, real], deviations[real] / np.sqrt(n), shares[real])


def identity_error(rows: DataFrame, model: Model, *, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024,
                   offset: int = 0) -> float:
    """Largest entry, in size, of the whitened rows' covariance minus the identity; 0 without components."""
    k = len(model.deviations)
    if not k:
        return 0.0
    ship_package(rows.sparkSession)

    def moments(x: np.ndarray) -> np.ndarray:
        z = model.centred(whole_numbers(x, scale, offset)) @ model.components / model.deviations
        return np.append((z.T @ z).ravel(), z.sum(axis=0))

    found = _total(rows.select(id_col, vector_col), len(model.sums), moments, "double") / model.n
    mean = found[k * k:]
    return float(np.abs(found[:k * k].reshape(k, k) - np.outer(mean, mean) - np.eye(k)).max())


def whiten(rows: DataFrame, model: Model, *, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024,
           offset: int = 0) -> DataFrame:
    """(id, whitened, deviation) of every row that can take part.

    ``whitened`` is an array with one number per component. ``deviation`` is the
    exact sum over dimensions of ``(n * x - sum) ** 2``, null from 2 ** 63 on.
    """
    ship_package(rows.sparkSession)
    kind = rows.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in matrices(batches, len(model.sums)):
            x = whole_numbers(x, scale, offset)
            # Whole-number arithmetic modulo 2 ** 64 is exact for sums that fit.
            apart = model.n * x - model.sums
            fits = ((model.n * model.centred(x)) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
            z = (model.centred(x) @ model.components / model.deviations).ravel()
            ends = np.arange(len(ids) + 1, dtype=np.int32) * len(model.deviations)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.ListArray.from_arrays(pa.array(ends), pa.array(z)), pa.array((apart * apart).sum(axis=1), mask=~fits)],
                ["id", "whitened", "deviation"])

    made = rows.select(id_col, vector_col).mapInArrow(run, f"id {kind}, whitened array<double>, deviation long")
    return made.withColumnRenamed("id", id_col)
