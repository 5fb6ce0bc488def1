"""Whitening of embeddings: leading eigenvectors of their covariance by contour integration.

1. Spark deduplicates the vectors and sums them up: each task gives its number of vectors, their exact sums and their
   scatter around their own mean, and these are merged two by two.  Nothing is multiplied before it is centred.
2. The covariance has a row per dimension, so it is small at any number of vectors.  Its leading eigenvectors come from
   FEAST: solves with complex shifts on a circle around an interval, summed by quadrature, project a few vectors onto
   the eigenvectors of that interval, and Rayleigh-Ritz takes them apart.  Inertia counts (how many eigenvalues lie above a
   value) set the interval and prove that none in it was missed.
3. Spark projects every row on the components and divides by the square root of the eigenvalue.

Vectors that are null or hold a null or non-finite component are left out, and so are vectors whose length isn't the most
frequent one.  Copies of a vector count once for the covariance, but all rows are whitened.  Components without
variance can't be whitened and are left out: a single vector, or an empty table, gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.exact_search import finite_vectors

PARTIAL = "width int, n long, sums array<long>, scatter array<double>"
NODES = 8
TOLERANCE = 1e-13


class Moments(NamedTuple):
    """Number of vectors, their sums, and the sum of the outer products of their differences from their mean."""

    n: int
    sums: np.ndarray
    scatter: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        apart = self.sums / self.n - other.sums / other.n
        between = np.outer(apart, apart) * (self.n * other.n / (self.n + other.n))
        return Moments(self.n + other.n, self.sums + other.sums, self.scatter + other.scatter + between)


def moments(rows: np.ndarray) -> Moments:
    sums = rows.sum(axis=0)
    centred = rows - sums / len(rows)
    return Moments(len(rows), sums, centred.T @ centred)


def _by_width(lists: pa.ListArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each width of vectors with the places of such vectors and their components."""
    widths = np.diff(lists.offsets.to_numpy())
    for width in np.unique(widths):
        places = np.flatnonzero(widths == width)
        yield int(width), places, lists.take(pa.array(places)).flatten().to_numpy().reshape(len(places), width)


def _merged(found: Iterator[tuple[int, Moments]]) -> Iterator[pa.RecordBatch]:
    total: dict[int, Moments] = {}
    for width, part in found:
        total[width] = total[width] + part if width in total else part
    rows = [(w, m.n, m.sums, m.scatter.ravel()) for w, m in total.items()]
    types = pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64())
    yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], ["width", "n", "sums", "scatter"])


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _merged((width, moments(rows)) for b in batches for width, _, rows in _by_width(b.column("x")) if width)


def _read(batch: pa.RecordBatch) -> Iterator[tuple[int, Moments]]:
    for width, n, sums, scatter in zip(*[batch.column(c) for c in ("width", "n", "sums", "scatter")]):
        size = width.as_py()
        yield size, Moments(n.as_py(), sums.values.to_numpy(), scatter.values.to_numpy().reshape(size, size))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _merged(part for b in batches for part in _read(b))


def total_moments(distinct: DataFrame) -> Moments | None:
    """The moments of all vectors of the most frequent width; ``distinct`` has them in column x.

    Tasks merge what other tasks found, so the driver gets at most eight small rows for each width.
    """
    parts = distinct.mapInArrow(_summed, PARTIAL).repartition(8).mapInArrow(_merge, PARTIAL).toArrow()
    total: dict[int, Moments] = {}
    for batch in parts.to_batches():
        for width, part in _read(batch):
            total[width] = total[width] + part if width in total else part
    return max(total.values(), key=lambda m: (m.n, len(m.sums)), default=None)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a similar matrix with three diagonals, by Householder reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if size := np.linalg.norm(v):
            v /= size
            a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1) ** 2


def count_above(diagonal: np.ndarray, squares: np.ndarray, value: float) -> int:
    """How many eigenvalues are greater than ``value``: the positive pivots of the shifted matrix (its inertia)."""
    smallest = np.finfo(float).tiny ** 0.5
    pivot, count = 1.0, 0
    for d, s in zip(diagonal - value, np.r_[0.0, squares]):
        pivot = d - s / pivot
        pivot = pivot if abs(pivot) > smallest else -smallest
        count += pivot > 0
    return count


def leading_interval(matrix: np.ndarray, k: int) -> tuple[float, float, int]:
    """An interval that holds the ``k`` greatest eigenvalues, and how many it holds.

    Its lower end lies in the middle of a gap, so it may hold more where eigenvalues are (nearly) equal.
    """
    diagonal, squares = tridiagonal(matrix)
    reach = np.abs(matrix).sum(axis=1).max()

    def eigenvalue(number: int) -> float:
        low, high = -reach, reach
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(diagonal, squares, middle) >= number else (low, middle)
        return low

    first, last = eigenvalue(1), eigenvalue(k)
    while k < len(matrix):
        following = eigenvalue(k + 1)
        if last - following > 1e-9 * reach:
            low = (last + following) / 2
            return low, first + (first - low) / 10, count_above(diagonal, squares, low)
        k, last = k + 1, following
    return last - reach / 10, first + reach / 10, len(matrix)


def feast(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, greatest first, and their unit eigenvectors as columns."""
    size, scale = len(matrix), np.abs(matrix).sum(axis=1).max()
    centre, radius = (low + high) / 2, (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (1 - points))
    solves = [np.linalg.inv((centre + radius * t) * np.eye(size) - matrix) for t in turns]
    vectors = np.random.default_rng(1).standard_normal((size, min(size, 2 * count + 8)))
    for _ in range(100):
        projected = sum(w * radius * np.real(t * (s @ vectors)) for w, t, s in zip(weights, turns, solves)) / 2
        basis, _ = np.linalg.qr(projected)
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ turned
        inside = np.flatnonzero((values > low) & (values < high))[::-1]
        left = np.linalg.norm(matrix @ vectors[:, inside] - vectors[:, inside] * values[inside], axis=0)
        if len(inside) == count and left.max(initial=0) <= TOLERANCE * scale:
            return values[inside], vectors[:, inside]
    raise ArithmeticError(f"found {len(inside)} of {count} eigenvalues between {low} and {high}, with residuals up to {left.max(initial=0)}")


class Whitening(NamedTuple):
    """What whitens a vector: the fitted moments, and eigenvalues and eigenvectors of their covariance."""

    fit: Moments
    values: np.ndarray
    vectors: np.ndarray

    @property
    def covariance(self) -> np.ndarray:
        return self.fit.scatter / self.fit.n

    def identity_error(self) -> float:
        """How far the covariance of the fitted vectors, once whitened, is from the identity."""
        scaled = self.vectors / np.sqrt(self.values)
        return float(np.abs(scaled.T @ self.covariance @ scaled - np.eye(len(self.values))).max())


def fit(distinct: DataFrame, components: int) -> Whitening | None:
    """The leading components of the distinct vectors in column x, or None where nothing varies."""
    found = total_moments(distinct)
    if found is None or not found.scatter.any():
        return None
    covariance = found.scatter / found.n
    values, vectors = feast(covariance, *leading_interval(covariance, min(components, len(covariance))))
    varies = np.flatnonzero(values > 1e-12 * values[0])[:components]
    return Whitening(found, values[varies], vectors[:, varies])


def _whitened(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    n, sums = model.fit.n, model.fit.sums
    projection = model.vectors / np.sqrt(model.values)
    explained, error = model.values / np.trace(model.covariance), model.identity_error()
    count = len(explained)
    for batch in batches:
        for width, places, rows in _by_width(batch.column("x")):
            if width != len(sums):
                continue
            apart = n * rows - sums
            too_long = (apart.astype(float) ** 2).sum(axis=1) >= 2.0**63
            deviation = pa.array(np.repeat((apart**2).sum(axis=1), count), mask=np.repeat(too_long, count))
            ids = batch.column("vec_id").take(pa.array(np.repeat(places, count)))
            size = len(places)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), size)), pa.array(np.full(size * count, n)), deviation,
                 pa.array(((rows - sums / n) @ projection).ravel()), pa.array(np.tile(explained, size)), pa.array(np.full(size * count, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )


def whiten(vectors: DataFrame, components: int = 16, scale: float = 64.0, offset: int = 1_000_000, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error): every vector on each leading component.

    Components of vectors are taken as the integers ``floor(scale * component) + offset``.  ``n`` is the number of distinct
    vectors, ``deviation`` the exact squared distance from their mean times n squared (null where no long can hold it), and
    ``explained`` the component's share of all variance.
    """
    x = F.transform(F.col(vector_col), lambda c: F.floor(c.cast("double") * scale) + F.lit(offset).cast("long"))
    rows = vectors.where(finite_vectors(F.col(vector_col))).select(F.col(id_col).cast("long").alias("vec_id"), x.alias("x"))
    model = fit(rows.select("x").distinct(), components)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    return rows.mapInArrow(lambda batches: _whitened(batches, model), schema)
