"""Whitening of vectors by Chebyshev-filtered subspace iteration.

The covariance matrix is never built.  A block of directions Q is multiplied with
it by a pass over all vectors: every task adds up its rows' share of XᵀXQ, with X
centred first.  A Chebyshev polynomial of such products damps the part of the
spectrum below the block and so turns it towards the strongest directions; QR keeps
the block orthonormal, and Rayleigh-Ritz reads eigenvalues and eigenvectors off it.
The iteration ends once every wanted pair is certified by its residual.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvematch.session import checkpoint_root

#: Residual, as a share of the largest eigenvalue, at which an eigenpair counts as found.
PRECISION = 1e-13
#: Rounding may stop the residuals a little above that; they must not stay above this.
WORST = 1e-10
MOST_CYCLES = 200
#: Axes along which the vectors vary less than this share of the first hold nothing but rounding.
LEAST_VARIANCE = 1e-12


class Whitening(NamedTuple):
    """Mean, unit axes (one in each column, by falling variance), their variances, and the variance of all."""

    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float


def _matrix(column: pa.Array, depth: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, depth)


def added(rows: DataFrame, depth: int, share: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``share(matrix)`` over all rows of a column of arrays, each ``depth`` long.

    Every task adds up its own rows, and Spark adds the tasks' sums cell by cell, so that
    the driver receives a single matrix however many tasks there are.
    """
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                total = total + share(_matrix(batch.column(0), depth))
        if np.ndim(total):
            row, column = np.indices(total.shape, np.int32).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(total.reshape(-1))], ["i", "j", "value"])

    cells = rows.mapInArrow(own, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    found = cells.toPandas()
    out = np.zeros((found["i"].max() + 1, found["j"].max() + 1))
    out[found["i"], found["j"]] = found["value"]
    return out


def strongest(times: Callable[[np.ndarray], np.ndarray], depth: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and unit eigenvectors of the matrix that ``times`` multiplies by."""
    wanted = min(wanted, depth)
    block = min(depth, wanted + max(8, wanted // 2))
    q = np.linalg.qr(np.random.default_rng(3).normal(size=(depth, block)))[0]
    before = np.inf
    for _ in range(MOST_CYCLES):
        image = times(q)
        small = q.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, image = q @ turn, image @ turn
        first = values[0]
        residual = np.linalg.norm(image[:, :wanted] - q[:, :wanted] * values[:wanted], axis=0).max()
        if residual <= PRECISION * first or before / 2 < residual <= WORST * first or first <= 0:
            return values[:wanted], q[:, :wanted]
        before = residual
        # the polynomial is small from 0 to the block's last value and grows fast above it
        half = max(values[-1], 1e-6 * first) / 2
        growth = np.arccosh(np.maximum(values[[0, wanted - 1]] / half - 1, 1))
        # a high degree would let the first directions drown the others before QR separates them
        degree = int(np.clip(np.log(1e5 * first / residual) / max(growth[0] - growth[1], 1e-9), 2, 20))
        last, now = q, image / half - q
        for _ in range(degree - 1):
            last, now = now, 2 * (times(now) / half - now) - last
        q = np.linalg.qr(now)[0]
    raise ArithmeticError(f"the residual is still {residual / first:.1e} of the largest eigenvalue")


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is neither null nor empty and holds finite numbers only."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.where((F.size(column) > 0) & F.forall(column, finite))


def fit_whitening(vectors: DataFrame, wanted: int = 32, column: str = "embedding") -> Whitening | None:
    """Mean and strongest axes of ``column``, an array of numbers; None without usable vectors.

    Rows that :func:`usable_vectors` leaves out don't count, and neither do vectors of another length
    than the commonest (the longer of two).  Repeated rows count each time; equal vectors give no axes.
    """
    checkpoint_root(vectors.sparkSession)
    rows = usable_vectors(vectors, column).select(F.col(column).cast("array<double>").alias("v")).checkpoint()
    lengths = rows.groupBy(F.size("v").alias("depth")).count().collect()
    if not lengths:
        return None
    depth, n = max(((r["depth"], r["count"]) for r in lengths), key=lambda x: (x[1], x[0]))
    rows = rows.where(F.size("v") == depth)
    mean = added(rows, depth, lambda x: x.sum(0)[None])[0] / n
    mean = mean + added(rows, depth, lambda x: (x - mean).sum(0)[None])[0] / n  # what rounding left over
    total = float(added(rows, depth, lambda x: np.square(x - mean).sum(0)[None]).sum() / n)

    def times(q: np.ndarray) -> np.ndarray:
        def share(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ q)
        return added(rows, depth, share) / n

    values, axes = strongest(times, depth, wanted)
    varied = values > LEAST_VARIANCE * max(total, 1e-300)
    return Whitening(mean, axes[:, varied], values[varied], total)


def whiten(vectors: DataFrame, fit: Whitening, column: str = "embedding") -> DataFrame:
    """All columns of usable rows, with ``column`` replaced by its uncorrelated coordinates of variance one."""
    depth, scaled = len(fit.mean), fit.axes / np.sqrt(fit.variances)
    rows = usable_vectors(vectors, column).where(F.size(column) == depth).withColumn(
        column, F.col(column).cast("array<double>"))
    at = rows.columns.index(column)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (_matrix(batch.column(at), depth) - fit.mean) @ scaled
            offsets = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            yield batch.set_column(at, batch.schema.field(at), pa.ListArray.from_arrays(
                pa.array(offsets), pa.array(found.reshape(-1))).cast(batch.schema.field(at).type))

    return rows.mapInArrow(turn, rows.schema)


def identity_error(whitened: DataFrame, column: str = "embedding") -> float:
    """How far the covariance of whitened vectors is from the identity: its largest absolute difference."""
    rows = whitened.select(column)
    first = rows.first()
    width = len(first[0]) if first else 0
    if not width:
        return 0.0
    sums = added(rows, width, lambda x: np.concatenate((x.sum(0), [len(x)]))[None])[0]
    mean, n = sums[:-1] / sums[-1], sums[-1]
    covariance = added(rows, width, lambda x: (x - mean).T @ (x - mean)) / n
    return float(np.abs(covariance - np.eye(width)).max())
