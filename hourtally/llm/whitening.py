"""Whitening of embeddings: uncorrelated components of variance 1.

Vectors are rounded to a grid of 1/64, and every different grid vector counts once.
Their sums and products are added up as whole numbers, so the covariance does not
depend on how Spark deals out the rows, nor on a task that runs twice. The leading
eigenvectors come from :mod:`hourtally.llm.eigen`. Only sums of one row per pair of
dimensions reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from hourtally.llm.eigen import leading_eigenpairs
from hourtally.llm.tables import stored

GRID = 64
OFFSET = 1_000_000
_LARGEST = 2.0**53  # beyond this, floor(64 * entry) is no longer exact
_WHOLE = pa.decimal128(38, 0)


def grid_vectors(vectors: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """The rows whose vectors are usable, and these as whole numbers floor(64 * entry) + 1000000."""
    rows, out = [], []
    for i, vector in enumerate(vectors):
        if vector.is_valid and len(vector):
            entries = np.floor(vector.values.to_numpy(zero_copy_only=False).astype(np.float64) * GRID)
            if (np.abs(entries) < _LARGEST).all():  # false for null, NaN and infinity too
                rows.append(i)
                out.append(entries.astype(np.int64) + OFFSET)
    return np.array(rows, dtype=np.int64), out


def _whole(x: np.ndarray, largest: float) -> np.ndarray:
    """``x`` as Python integers if results up to ``largest`` would not fit 63 bits."""
    return x if largest < 2.0**62 else x.astype(object)


def _products(x: np.ndarray) -> np.ndarray:
    """The exact sum of the outer products of the rows of ``x``."""
    peak = float(np.abs(x).max())
    if peak**2 * len(x) < 2.0**53:  # floats hold these whole numbers exactly and multiply fast
        return (x.T.astype(np.float64) @ x).astype(np.int64).astype(object)
    wide = x.astype(object)
    return wide.T @ wide


def _sum_by_place(table: DataFrame, of_batch: Callable[[np.ndarray], np.ndarray]) -> dict[int, int]:
    """Sum the whole numbers that ``of_batch`` gives for the vectors of each batch, place by place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of_batch(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=np.int64).reshape(batch.num_rows, -1))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()),
                                              pa.array([Decimal(int(v)) for v in total.ravel()], _WHOLE)], names=["place", "part"])

    sums = table.mapInArrow(run, "place int, part decimal(38,0)").groupBy("place").agg(F.sum("part").alias("total"))
    return {row.place: int(row.total) for row in sums.collect()}


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``components`` has a unit eigenvector per column, by falling eigenvalue."""

    n: int
    sums: tuple[int, ...]
    eigenvalues: np.ndarray
    components: np.ndarray
    trace: float
    identity_error: float | None = None

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """n times each grid vector's distance from the mean, exact."""
        largest = self.n * float(np.abs(x).max()) + max(map(abs, self.sums))
        return _whole(x, largest) * self.n - np.array(self.sums, dtype=np.int64 if largest < 2.0**62 else object)

    def project(self, deviations: np.ndarray) -> np.ndarray:
        return deviations.astype(np.float64) / self.n @ self.components / np.sqrt(self.eigenvalues)

    def apply(self, vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
        """(id, deviation, whitened) for every row with a usable vector.

        ``deviation`` is the squared length of n times the distance from the mean and
        ``whitened`` holds one value per component. The id may be null or repeated.
        """
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, x = grid_vectors(batch.column(1))
                if not len(rows):
                    continue
                far = self.deviations(np.stack(x))
                wide = _whole(far, float(np.abs(far).max()) ** 2 * far.shape[1])
                squares = (wide * wide).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array([Decimal(int(v)) for v in squares], _WHOLE),
                     pa.array(list(self.project(far)), pa.list_(pa.float64()))], names=["id", "deviation", "whitened"])

        given = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
        kind = given.schema["id"].dataType.simpleString()
        if not len(self.eigenvalues):
            return given.where("false").select("id", F.lit(0).cast("decimal(38,0)").alias("deviation"),
                                               F.array().cast(ArrayType(DoubleType())).alias("whitened"))
        return given.mapInArrow(run, f"id {kind}, deviation decimal(38,0), whitened array<double>")


def fit_whitening(vectors: DataFrame, components: int = 16, vector_column: str = "embedding") -> Whitening:
    """Fit ``components`` at most on the different grid vectors of a column of number arrays.

    A vector that is null, empty, or holds a null, a non-finite entry or one of 2**47
    or more is left out. All others must have the same length. Components
    without variance are left out, so one vector, or none, gives none.
    ``identity_error`` is the largest entry of the whitened vectors' measured
    covariance minus the identity.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, x = grid_vectors(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in x], pa.binary())], names=["x"])

    fit = stored(vectors.select(vector_column).mapInArrow(keys, "x binary").distinct(), "grid-vectors")
    size = fit.agg(F.count(F.lit(1)).alias("n"), F.min(F.length("x")).alias("least"), F.max(F.length("x")).alias("most")).first()
    if not size.n:
        return Whitening(0, (), np.zeros(0), np.zeros((0, 0)), 0.0)
    if size.least != size.most:
        raise ValueError(f"vectors have {size.least // 8} to {size.most // 8} entries; they must have the same number")
    n, d = size.n, size.most // 8
    added = _sum_by_place(fit, lambda x: _whole(x, float(np.abs(x).max()) * len(x)).sum(axis=0).astype(object))
    sums = [added[i] for i in range(d)]
    # Centred on the nearest whole numbers before multiplying; what is left of the mean is taken off exactly.
    centre = np.array([round(Fraction(s, n)) for s in sums], dtype=np.int64)
    left = [s - n * int(c) for s, c in zip(sums, centre)]
    products = _sum_by_place(fit, lambda x: _products(x - centre))
    covariance = np.array([[float(Fraction(n * products[i * d + j] - left[i] * left[j], n * n)) for j in range(d)] for i in range(d)])
    values, columns = leading_eigenpairs(covariance, components)
    model = Whitening(n, tuple(sums), values, columns, float(np.trace(covariance)))
    return Whitening(n, model.sums, values, columns, model.trace, _identity_error(fit, model) if len(values) else None)


def _identity_error(fit: DataFrame, model: Whitening) -> float:
    """Whiten the fit vectors and measure how far their covariance is from the identity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                x = np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=np.int64).reshape(batch.num_rows, -1)
                w = model.project(model.deviations(x))
                total = total + np.vstack([w.T @ w, w.sum(axis=0)])
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["place", "part"])

    k = len(model.eigenvalues)
    sums = fit.mapInArrow(run, "place int, part double").groupBy("place").agg(F.sum("part").alias("total")).collect()
    flat = np.zeros((k + 1) * k)
    for row in sums:
        flat[row.place] = row.total
    table = flat.reshape(k + 1, k) / model.n
    return float(np.abs(table[:k] - np.outer(table[k], table[k]) - np.eye(k)).max())
