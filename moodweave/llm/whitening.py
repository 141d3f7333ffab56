"""Whitening of embeddings: uncorrelated components of unit variance.

Spark adds up the sums of all vectors, then the products of their centred
entries.  The covariance matrix is as large as a vector is long, squared,
whatever the number of vectors, so its leading eigenvectors are found on the
driver: Householder reflections make it tridiagonal, counts of sign changes
bisect for the eigenvalues, and inverse iteration gives the eigenvectors,
orthogonalised anew where eigenvalues cluster.  The projection is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Components with less than this share of the variance are rounding errors of constant directions.
LEAST_SHARE = 1e-11
#: Eigenvalues closer than this share of the largest one form a cluster.
CLUSTER_GAP = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The diagonal and off-diagonal of a similar tridiagonal matrix, and the unit reflectors that lead to it."""
    a = matrix.copy()
    reflectors = []
    for i in range(len(a) - 2):
        w = a[i + 1:, i].copy()
        length = np.linalg.norm(w)
        if length:
            end = -np.copysign(length, w[0])
            w[0] -= end
            w /= np.linalg.norm(w)
            rest = a[i + 1:, i + 1:]
            p = rest @ w
            p -= w * (w @ p)
            rest -= 2 * (np.outer(w, p) + np.outer(p, w))
            a[i + 1, i] = end
        reflectors.append(w)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflectors


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, by bisection on Sturm counts."""
    reach = np.abs(np.r_[off, 0]) + np.abs(np.r_[0, off])
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    tiny = np.finfo(float).tiny ** 0.5
    while True:
        middle = low + (high - low) / 2
        if ((middle == low) | (middle == high) | (high - low < tiny)).all():
            return middle
        above = np.zeros(count, int)
        q = np.ones(count)
        for d, e in zip(diagonal, np.r_[0, off], strict=True):
            q = d - middle - e * e / q
            q[q == 0] = tiny
            above += q > 0
        more = above > np.arange(count)
        low, high = np.where(more, middle, low), np.where(more, high, middle)


def _solved(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """The columns x with (T - shift) x = right, by elimination with row exchanges."""
    n = len(diagonal)
    right = right.copy()
    upper = np.zeros((n, 3, len(shifts)))
    zero = np.zeros(len(shifts))
    row = np.stack([diagonal[0] - shifts, zero + (off[0] if n > 1 else 0), zero])
    for i in range(n - 1):
        below = np.stack([zero + off[i], diagonal[i + 1] - shifts, zero + (off[i + 1] if i + 2 < n else 0)])
        swap = np.abs(below[0]) > np.abs(row[0])
        upper[i], rest = np.where(swap, below, row), np.where(swap, row, below)
        right[i], right[i + 1] = np.where(swap, right[i + 1], right[i]), np.where(swap, right[i], right[i + 1])
        upper[i, 0] = np.where(np.abs(upper[i, 0]) < tiny, tiny, upper[i, 0])
        factor = rest[0] / upper[i, 0]
        right[i + 1] -= factor * right[i]
        row = np.stack([rest[1] - factor * upper[i, 1], rest[2] - factor * upper[i, 2], zero])
    upper[-1] = row
    upper[-1, 0] = np.where(np.abs(row[0]) < tiny, tiny, row[0])
    x = np.zeros((n + 2, len(shifts)))
    for i in range(n - 1, -1, -1):
        x[i] = (right[i] - upper[i, 1] * x[i + 1] - upper[i, 2] * x[i + 2]) / upper[i, 0]
    return x[:n]


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    scale = np.abs(matrix).max()
    if not scale:
        return np.zeros(count), np.eye(len(matrix))[:, :count]
    diagonal, off, reflectors = tridiagonal(matrix / scale)
    found = leading_eigenvalues(diagonal, off, count)
    edges = np.flatnonzero(np.r_[True, -np.diff(found) > CLUSTER_GAP * np.abs(found[0]), True])
    tiny = np.finfo(float).eps * np.abs(found).max()
    vectors = np.random.default_rng(0).normal(size=(len(matrix), count))
    for _ in range(5):
        vectors = _solved(diagonal, off, found, vectors, tiny)
        vectors /= np.linalg.norm(vectors, axis=0)
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            vectors[:, a:b] = np.linalg.qr(vectors[:, a:b])[0]
    for i in range(len(reflectors) - 1, -1, -1):
        w = reflectors[i]
        vectors[i + 1:] -= 2 * np.outer(w, w @ vectors[i + 1:])
    return found * scale, vectors


def usable(column: str) -> Column:
    """The vector, or null where it is null or empty or holds a null or non-finite entry."""
    value = F.col(column)
    # Null entries make this null, and NaN is larger than any number.
    fine = F.forall(value, lambda v: F.abs(v) < float("inf"))
    return F.when(F.coalesce(fine & (F.size(value) > 0), F.lit(False)), value)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


@dataclass
class Moments:
    """How many vectors there are, and the sum of each dimension: exact for whole numbers."""

    n: int
    sums: list

    def mean(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean in two parts: whole numbers, if the sums are, and what is left."""
        mean = [Fraction(s) / self.n for s in self.sums]
        whole = [int(m) if isinstance(s, int) else float(m) for m, s in zip(mean, self.sums, strict=True)]
        return np.array(whole), np.array([float(m - Fraction(w)) for m, w in zip(mean, whole, strict=True)])


def moments(vectors: DataFrame, column: str) -> Moments | None:
    """Count and sums of the usable vectors, of their commonest length; None without any."""
    whole = isinstance(vectors.schema[column].dataType.elementType, T.IntegralType)
    kind = np.int64 if whole else float

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            length = pa.compute.list_value_length(batch["v"]).to_numpy()
            for size in np.unique(length).tolist():
                x = _matrix(batch["v"].filter(pa.array(length == size))).astype(kind)
                # Two halves of each number, so that no sum overflows.
                sums = (x >> 32).sum(axis=0).astype(object) * 2**32 + (x & (2**32 - 1)).sum(axis=0) if whole else x.sum(axis=0)
                n, before = totals.get(size, (0, 0))
                totals[size] = [n + len(x), before + sums]
        for size, (n, sums) in totals.items():
            yield pa.RecordBatch.from_pydict({
                "size": pa.array([size] * size, pa.int32()), "place": pa.array(range(size), pa.int32()), "n": pa.array([n] * size, pa.int64()),
                "total": pa.array(list(map(Decimal, sums)), pa.decimal128(38, 0)) if whole else pa.array(sums)})

    parts = vectors.select(usable(column).alias("v")).where("v is not null").mapInArrow(
        added, f"size int, place int, n long, total {'decimal(38,0)' if whole else 'double'}")
    sums = parts.groupBy("size", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    found = (sums.groupBy("size").agg(F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("place", "total"))).alias("sums"))
             .orderBy(F.desc("n"), F.desc("size")).first())
    return found and Moments(found["n"], [int(s["total"]) if whole else s["total"] for s in found["sums"]])


def covariance(vectors: DataFrame, column: str, around: Moments) -> np.ndarray:
    """The covariance matrix of the vectors that ``around`` counts, centred before multiplying."""
    size = len(around.sums)
    whole, rest = around.mean()

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            y = _matrix(batch["v"]) - whole - rest
            total += y.T @ y
        yield pa.RecordBatch.from_pydict({"place": pa.array(range(size), pa.int32()), "products": pa.array(list(total), pa.list_(pa.float64()))})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, products in zip(batch["place"].to_pylist(), _matrix(batch["products"]), strict=True):
                totals[place] = totals.get(place, 0) + products
        yield pa.RecordBatch.from_pydict({"place": pa.array(list(totals), pa.int32()),
                                          "products": pa.array(list(totals.values()), pa.list_(pa.float64()))})

    schema = "place int, products array<double>"
    rows = (vectors.select(usable(column).alias("v")).where(F.size("v") == size).mapInArrow(multiplied, schema)
            .repartition("place").mapInArrow(added, schema).collect())
    total = np.array([r["products"] for r in sorted(rows)])
    return (total + total.T) / 2 / around.n


@dataclass
class Whitening:
    """A fitted projection: a column of ``components`` and a variance for each component, the largest first."""

    moments: Moments
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, vectors: DataFrame, column: str, output: str) -> DataFrame:
        """``vectors`` with the column ``output``: the whitened components, or null for an unusable vector.

        A former column of that name is replaced.
        """
        shared = vectors.sparkSession.sparkContext.broadcast((*self.moments.mean(), self.components / np.sqrt(self.variances)))

        @F.arrow_udf("array<double>")
        def projected(given: pa.Array) -> pa.Array:
            whole, rest, projection = shared.value
            rows: list = [None] * len(given)
            present = np.flatnonzero(given.is_valid().to_numpy(zero_copy_only=False))
            if len(present):
                for i, row in zip(present, (_matrix(given.drop_null()) - whole - rest) @ projection, strict=True):
                    rows[i] = row
            return pa.array(rows, pa.list_(pa.float64()))

        value = usable(column)
        return vectors.withColumn(output, projected(F.when(F.size(value) == len(self.moments.sums), value)))


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 32) -> Whitening | None:
    """The projection on the leading ``components`` of all usable vectors; None where there is none.

    Vectors that are null or empty, or hold a null or non-finite entry, are
    not usable, nor are those of another length than most.  Repeated vectors
    count each time.  Directions in which nothing varies give no component,
    so there may be fewer than asked for.
    """
    found = moments(vectors, column)
    if found is None:
        return None
    matrix = covariance(vectors, column, found)
    variances, axes = leading_eigenvectors(matrix, min(components, len(matrix)))
    total = np.trace(matrix)
    kept = variances > LEAST_SHARE * total
    return Whitening(found, axes[:, kept], variances[kept], variances[kept] / total if total else variances[kept])
