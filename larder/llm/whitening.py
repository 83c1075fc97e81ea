"""Whitening of embeddings: centred, decorrelated and scaled to unit variance.

Two passes over the vectors gather their sums and then the products of the
centred vectors, as one matrix per task. The eigenvectors of the covariance are
first found in single precision. Multiplications of small matrices in extended
precision then correct them (the iterations of Ogita and Aishima), each doubling
the number of right digits. Where eigenvalues lie too close together for that,
the vectors of such a cluster are turned by solving for their own subspace.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
# Directions with a smaller share of the largest eigenvalue are noise of the arithmetic and can't be scaled up.
SMALLEST_SHARE = 1e-11
ITERATIONS = 30


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening; ``components`` holds one unit eigenvector per row, by falling eigenvalue."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``vectors`` without their mean; whole numbers lose no digits even far from zero."""
        return _centred(vectors, self.count, self.sums)


def _centred(vectors: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    whole = sums // count
    return (vectors - whole).astype(np.float64) - ((sums - whole * count) / count).astype(np.float64)


def usable_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    """The rows of ``df`` whose vector has only finite entries and the length that most of these have.

    On a tie the longer ones stay. Null and empty vectors go.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf")))
    found = df.where(vector.isNotNull() & (F.size(vector) > 0) & finite)
    lengths = found.groupBy(F.size(vector).alias("length")).agg(F.count("*").alias("n"))
    usual = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    return found.where(F.size(vector) == usual["length"]) if usual else found


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and their sum; exact for whole numbers."""
    number = "bigint" if vectors.schema[0].dataType.elementType.typeName() in ("byte", "short", "integer", "long") else "double"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, None
        for batch in batches:
            if batch.num_rows:
                found = _matrix(batch).sum(axis=0, dtype=np.int64 if number == "bigint" else np.float64)
                n, total = n + batch.num_rows, found if total is None else total + found
        if n:
            yield pa.RecordBatch.from_pydict({
                "place": pa.array(range(len(total)), pa.int32()), "n": pa.array([n] * len(total), pa.int64()), "total": pa.array(total)})

    parts = vectors.mapInArrow(add, f"place int, n bigint, total {number}")
    # One row for each dimension.
    rows = parts.groupBy("place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("place").collect()
    return (rows[0]["n"] if rows else 0), np.array([r["total"] for r in rows])


def _products(vectors: DataFrame, count: int, sums: np.ndarray) -> np.ndarray:
    """Sum of the outer products of the centred vectors."""
    size, schema = len(sums), "place int, products array<double>"

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = _centred(_matrix(batch), count, sums)
            total += centred.T @ centred
        if total.any():
            yield pa.RecordBatch.from_pydict({"place": pa.array(range(size), pa.int32()), "products": pa.array(list(total))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, row in zip(batch.column(0).to_pylist(), batch.column(1).flatten().to_numpy().reshape(-1, size)):
                total[place] = total[place] + row if place in total else row
        yield pa.RecordBatch.from_pydict({
            "place": pa.array(list(total), pa.int32()), "products": pa.array(list(total.values()), pa.list_(pa.float64()))})

    # Each task's matrix travels row by row, so no task adds up more than its share of the rows.
    rows = vectors.mapInArrow(multiply, schema).repartition("place").mapInArrow(add, schema).collect()
    out = np.zeros((size, size))
    for row in rows:
        out[row["place"]] = row["products"]
    return (out + out.T) / 2


def _norm(matrix: np.ndarray) -> float:
    return float(np.sqrt((matrix ** 2).sum()))


def _clusters(values: np.ndarray, limit: float) -> list[np.ndarray]:
    """Groups of two or more neighbouring eigenvalues no more than ``limit`` apart."""
    order = np.argsort(values)
    cuts = np.flatnonzero(np.diff(values[order]) > limit) + 1
    return [group for group in np.split(order, cuts) if len(group) > 1]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns, right to double precision."""
    size = float(np.abs(matrix).max(initial=0)) or 1.0
    exact = matrix.astype(np.longdouble) / size
    vectors = np.linalg.eigh(exact.astype(np.float32))[1].astype(np.longdouble)
    one, largest = np.eye(len(matrix), dtype=np.longdouble), np.inf
    for _ in range(ITERATIONS):
        skew = one - vectors.T @ vectors
        turned = vectors.T @ exact @ vectors
        values = np.diag(turned) / (1 - np.diag(skew))
        limit = 2 * (_norm(turned - np.diag(values)) + _norm(exact) * _norm(skew))
        gaps, clusters = values[None, :] - values[:, None], _clusters(values, limit)
        apart = ~np.eye(len(values), dtype=bool)
        for group in clusters:
            apart[np.ix_(group, group)] = False
        change = np.where(apart, (turned + values[None, :] * skew) / np.where(apart, gaps, 1), skew / 2)
        vectors = vectors + vectors @ change
        for group in clusters:
            # Without the common part of its eigenvalues, what is left of the cluster has all its digits.
            own = vectors[:, group].T @ exact @ vectors[:, group]
            own = own - np.eye(len(group)) * np.mean(np.diag(own))
            scale = np.abs(own).max() or 1
            vectors[:, group] = vectors[:, group] @ np.linalg.eigh((own / scale).astype(np.float64))[1]
        # Rounding errors grow as gaps shrink, but they only turn the vectors and mustn't leave them askew.
        vectors = vectors + vectors @ (one - vectors.T @ vectors) / 2
        largest, last = np.abs(change).max(initial=0), largest
        if largest < 1e-16 or largest < 1e-6 and largest > last / 2:
            break
    values = np.diag(vectors.T @ exact @ vectors) * size
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order] / np.sqrt((vectors[:, order] ** 2).sum(axis=0))
    return values[order].astype(np.float64), vectors.astype(np.float64)


def fit_whitening(df: DataFrame, vector_col: str, components: int = COMPONENTS) -> Whitening:
    """Fit to all vectors of ``df``, which :func:`usable_vectors` should have chosen.

    Directions without variance are left out, so there may be fewer than
    ``components``, and none for an empty table or equal vectors.
    """
    vectors = df.select(vector_col)
    count, sums = _sums(vectors)
    if not count:
        return Whitening(0, sums, np.empty((0, 0)), np.empty(0), np.empty(0))
    covariance = _products(vectors, count, sums) / count
    values, columns = eigenvectors(covariance)
    kept = np.flatnonzero((values > 0) & (values > SMALLEST_SHARE * values[0]))[:components]
    return Whitening(count, sums, columns.T[kept], values[kept], values[kept] / np.trace(covariance))


def whitened(vector: Column, model: Whitening) -> Column:
    """The vector's coordinates along the components, each with variance 1 over the fitted vectors."""
    scaled = model.components.T / np.sqrt(model.eigenvalues)

    @F.pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(model.centred(np.stack(vectors)) @ scaled)) if len(vectors) else vectors

    return project(vector)


def identity_error(df: DataFrame, whitened_col: str) -> float:
    """Largest entry by which the covariance of whitened vectors differs from the identity; 0 without vectors."""
    vectors = df.select(whitened_col).where(F.size(whitened_col) > 0)
    count, sums = _sums(vectors)
    return float(np.abs(_products(vectors, count, sums) / count - np.eye(len(sums))).max()) if count else 0.0
