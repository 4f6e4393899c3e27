"""Whitening of embeddings with shifted CholeskyQR.

The centred vectors are the rows of a matrix A that no machine holds.  Each pass over them sums
the Gram matrix of the rows as they stand, and its Cholesky factor R makes them more nearly
orthogonal: a row becomes ``row / R``, by a triangular solve.  The first factors are computed
with a small shift, so that the factorisation also succeeds when A is close to singular.  After
three passes the rows are orthonormal to double precision, and A equals them times the product
of the factors.  The singular value decomposition of this small product gives the principal
components and their variances without ever squaring A's condition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.llm.vectors import in_steps, summed, whole_vectors

PASSES = 3
# Singular values below this share of the largest are rounding errors of a direction without variance.
NO_VARIANCE = 1e-12
OUTPUT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def solve_right(rows: np.ndarray, r: np.ndarray) -> np.ndarray:
    """``rows / r`` for an upper triangular ``r``, column by column."""
    out = np.empty_like(rows, order="F")
    for j in range(len(r)):
        out[:, j] = (rows[:, j] - out[:, :j] @ r[:j, j]) / r[j, j]
    return out


def upper_factor(g: np.ndarray, shift: float) -> np.ndarray:
    """Cholesky factor R of ``g + shift``, with ``R' R`` equal to it; the shift grows until there is one."""
    while True:
        try:
            return np.linalg.cholesky(g + shift * np.eye(len(g))).T
        except np.linalg.LinAlgError:
            shift *= 10


@dataclass
class Whitening:
    """What is needed to whiten a vector: its centre, the factors and the last rotation."""

    scale: float
    offset: int
    n: int
    sums: np.ndarray
    factors: list[np.ndarray]
    rotation: np.ndarray | None = None
    explained: np.ndarray | None = None

    def centred(self, steps: np.ndarray) -> np.ndarray:
        """Steps minus their mean, whose whole part is subtracted exactly."""
        return (steps + self.offset - self.sums // self.n) - (self.sums % self.n) / self.n

    def apply(self, steps: np.ndarray) -> np.ndarray:
        rows = self.centred(steps)
        for r in self.factors:
            rows = solve_right(rows, r)
        return rows if self.rotation is None else rows @ self.rotation

    def deviation(self, steps: np.ndarray) -> pa.Array:
        """Exact sum over dimensions of ``(n * x - S)^2``; null where it exceeds 64 bits."""
        size = self.n * self.centred(steps)
        fits = (size * size).sum(axis=1) < 2.0 ** 62
        exact = self.n * (steps + self.offset - self.sums // self.n) - self.sums % self.n
        return pa.array(np.where(fits, (exact * exact).sum(axis=1), 0), mask=~fits)


def gram(rows: DataFrame, model: Whitening) -> np.ndarray:
    """Sum over all rows of the outer product of the transformed row with itself."""
    def partial(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        total = None
        for batch in batches:
            if batch.num_rows:
                q = model.apply(in_steps(batch.column("vector"), model.scale))
                total = q.T @ q if total is None else total + q.T @ q
        return total
    cells = summed(rows.select("vector"), partial, "double")
    return cells.reshape(int(len(cells) ** 0.5), -1)


def fit(rows: DataFrame, components: int = 32, scale: float = 64, offset: int = 0) -> Whitening | None:
    """The whitening of all ``rows (vec_id, vector)``, which have one length; None without rows."""
    def partial(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = in_steps(batch.column("vector"), scale) + offset
                part = np.append(x.sum(axis=0), len(x))
                total = part if total is None else total + part
        return total

    sums = summed(rows.select("vector"), partial, "long")
    if sums is None:
        return None
    d = len(sums) - 1
    model = Whitening(scale, offset, int(sums[-1]), sums[:-1], [])
    product = np.eye(d)
    for turn in range(PASSES):
        g = gram(rows, model)
        if not turn and not g.any():  # all vectors are equal
            product = np.zeros((d, d))
            break
        # The first shift bounds the rounding errors of the Gram matrix, which grow with the number of rows.
        shift = 11 * (model.n * d + d * (d + 1)) * 2.0 ** -53 if not turn else d * 2.0 ** -50
        model.factors.append(upper_factor(g, shift * np.linalg.norm(g, 2)))
        product = model.factors[-1] @ product
    left, singular, _ = np.linalg.svd(product)
    kept = int((singular[:components] > NO_VARIANCE * singular[0]).sum())
    model.rotation = left[:, :kept] * model.n ** 0.5
    model.explained = singular[:kept] ** 2 / max((singular ** 2).sum(), 1e-300)
    return model


def whiten(vectors: DataFrame, components: int = 32, scale: float = 64, offset: int = 0,
           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector and principal component, numbered from 1 by falling variance.

    Entries are measured in whole steps, ``x = floor(scale * entry) + offset``.  ``whitened`` is
    the centred vector's coordinate on the component, divided by its standard deviation;
    ``explained`` the component's share of all variance; ``deviation`` the exact sum of
    ``(n * x - S)^2`` over the dimensions, S being the sum of x over all ``n`` vectors, or null
    where it exceeds 64 bits.  ``identity_error`` is the largest entry of the covariance of
    ``whitened`` minus the identity matrix, taken from one more pass over all vectors.

    Vectors that are null or empty, or hold null or non-finite entries, are left out.  Of vectors
    of several lengths only those of the most frequent length count (of equally frequent ones the
    greatest).  Repeated rows and null ids stay.  Directions in which the vectors do not vary have
    no component, so equal vectors, or a single one, give no rows.
    """
    rows = whole_vectors(vectors, None, id_col, vector_col)
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size("vector") == (length.length if length else 0))
    model = fit(rows, components, scale, offset)
    if model is None or not len(model.explained):
        return rows.sparkSession.createDataFrame([], OUTPUT)
    k = len(model.explained)
    error = float(np.abs(gram(rows, model) / model.n - np.eye(k)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps, each = in_steps(batch.column("vector"), scale), np.repeat(np.arange(batch.num_rows), k)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(pa.array(each)),
                "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), batch.num_rows)),
                "n": pa.array(np.full(len(each), model.n)),
                "deviation": model.deviation(steps).take(pa.array(each)),
                "whitened": pa.array(model.apply(steps).ravel()),
                "explained": pa.array(np.tile(model.explained, batch.num_rows)),
                "identity_error": pa.array(np.full(len(each), error))})

    return rows.mapInArrow(run, OUTPUT)
