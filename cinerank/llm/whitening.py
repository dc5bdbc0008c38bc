"""Whitening of embeddings from a triangular factor of the centred rows.

Shifted CholeskyQR: a pass over all rows sums the Gram matrix of the centred rows, its
Cholesky factor (with a small shift, so that it exists for any rows) makes them nearly
orthogonal by a triangular solve, and the next pass repeats that on the result. The
factors multiply to one R, whose singular values and vectors are those of the centred
rows. No pass sends more than one small matrix per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank._shipping import ship_with_tasks

COMPONENTS = 8
PASSES = 3
SUMMED_BY = 16  # tasks that add up the matrices of all others
NO_SPREAD = 1e-10  # components with less of the largest one's spread are noise of rounding


@dataclass(frozen=True)
class Whitening:
    """``axes`` (dimensions x components) turn centred vectors into whitened ones."""

    rows: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.rows, 1)


def matrix_of(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of equally long lists without nulls, as one matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _summed(vectors: DataFrame, partial: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of ``partial`` over batches of all rows; None without any row."""
    def add(matrices: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for matrix in matrices:
            total = matrix if total is None else total + matrix
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()], pa.list_(pa.float64()))], ["part"])

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(partial(matrix_of(batch.column(0)).astype(np.float64)) for batch in batches if len(batch))

    def of_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(matrix_of(batch.column(0)).sum(axis=0) for batch in batches if len(batch))

    parts = vectors.mapInArrow(of_rows, "part array<double>").repartition(SUMMED_BY)
    rows = parts.mapInArrow(of_parts, "part array<double>").collect()
    return np.sum([r.part for r in rows], axis=0) if rows else None


def usable_vectors(table: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has the most common length and finite components only."""
    whole = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    good = table.where(F.coalesce(whole & (F.size(column) > 0), F.lit(False)))
    lengths = good.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size(column) == (lengths.n if lengths else 0))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on the only column of ``vectors``: equally long arrays of finite numbers.

    Directions in which the vectors don't differ give no component, so there can be fewer.
    """
    counted = _summed(vectors, lambda x: np.append(x.sum(axis=0), len(x)))
    if counted is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    n, mean, width = int(counted[-1]), counted[:-1] / counted[-1], len(counted) - 1

    def gram(factor: np.ndarray) -> np.ndarray:
        def partial(x: np.ndarray) -> np.ndarray:
            rows = np.linalg.solve(factor.T, (x - mean).T)
            return rows @ rows.T
        return _summed(vectors, partial).reshape(width, width)

    factor = np.eye(width)
    for _ in range(PASSES - 1):
        own = gram(factor)
        size = np.linalg.norm(own, 2)
        if not size:
            break
        shift = 11 * (n * width + width * (width + 1)) * np.finfo(float).eps / 2 * size
        factor = np.linalg.cholesky(own + shift * np.eye(width)).T @ factor
    # The last factor is a symmetric root, which also exists if some directions are empty.
    values, vectors_of = np.linalg.eigh(gram(factor))
    factor = (vectors_of * np.sqrt(np.maximum(values, 0))) @ vectors_of.T @ factor
    _, spread, axes = np.linalg.svd(factor)
    kept = int(np.sum(spread > NO_SPREAD * spread[0])) if spread[0] else 0
    kept = min(kept, components)
    return Whitening(n, counted[:-1], axes[:kept].T * (np.sqrt(n) / spread[:kept]),
                     spread[:kept] ** 2 / max(np.sum(spread ** 2), np.finfo(float).tiny))


def whiten(vector: Column, model: Whitening) -> Column:
    """The whitened components of a vector, as ``array<double>``."""
    @F.arrow_udf("array<double>")
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = (matrix_of(batch).astype(np.float64) - model.mean) @ model.axes if len(batch) else np.zeros((0, 0))
            ends = np.arange(len(batch) + 1, dtype=np.int32) * rows.shape[1]
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))

    return project(vector)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity, at most over all entries."""
    width = model.axes.shape[1]

    def partial(x: np.ndarray) -> np.ndarray:
        rows = (x - model.mean) @ model.axes
        return rows.T @ rows

    return float(np.abs(_summed(vectors, partial).reshape(width, width) / model.rows - np.eye(width)).max())


def deviation(vector: Column, model: Whitening) -> Column:
    """Sum of (n x - S)^2 over an integer vector's dimensions, exact; null beyond 64 bits."""
    sums = np.array([round(s) for s in model.sums.tolist()], np.int64)

    @F.arrow_udf("long")
    def exact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            if not len(batch):
                yield pa.array([], pa.int64())
                continue
            off = matrix_of(batch) * model.rows - sums
            too_large = np.sum(off.astype(np.float64) ** 2, axis=1) >= 2.0 ** 63 * (1 - 1e-9)
            yield pa.array(np.sum(off * off, axis=1), pa.int64(), mask=too_large)

    return exact(vector)


def whitened_embeddings(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component, fitted on all usable vectors.

    Components of the vectors are taken as integers, 1024 steps to a unit, so that sums
    and deviations are exact. Vectors that are null or empty, hold null or non-finite
    entries or have an unusual length give no row; a table without differing vectors
    gives none at all.
    """
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + F.lit(100_000).cast("long"))
    usable = usable_vectors(embeddings.select("vec_id", "embedding"), "embedding").select("vec_id", steps.alias("x"))
    model = fit_whitening(usable.select("x"), components)
    if not model.axes.size:
        return embeddings.sparkSession.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, "
                "identity_error double")
    error = identity_error(usable.select("x"), model)
    rows = usable.select("vec_id", deviation(F.col("x"), model).alias("deviation"), whiten(F.col("x"), model).alias("w"))
    shares = F.array(*[F.lit(s) for s in model.explained.tolist()])
    return (rows.select("vec_id", "deviation", F.posexplode("w").alias("i", "whitened"))
            .select("vec_id", (F.col("i") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"),
                    "deviation", "whitened", F.get(shares, F.col("i")).alias("explained"),
                    F.lit(error).alias("identity_error")))


ship_with_tasks(__name__)
