"""Whitening of vectors: uncorrelated components of unit variance.

Vectors are first rounded to whole steps, so that sums over them are exact and
a task that runs again adds the same numbers in any order.  Spark sums the
covariance of all vectors; what reaches the driver has the size of one
covariance matrix, whatever the number of vectors.

Its largest eigenvalues come from contour integration (the FEAST method).
Counts of positive pivots cut the spectrum into intervals with few eigenvalues
each.  For every interval, a quadrature of solves with complex shifts around it
projects random vectors onto its eigenvectors, and a small eigenproblem in the
projected space extracts them.  The counts tell whether any is missing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blueline.llm.vectors import matrix, usable_vectors

#: Shifts on the upper half of each contour, and the most eigenvalues wanted within one.
SHIFTS, HELD = 8, 12
#: Components whose variance is a smaller part of the largest one are rounding errors.
LEAST_VARIANCE = 1e-10


def eigenvalues_above(symmetric: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: as many as the factorisation of the shifted matrix has positive pivots."""
    rest, above = symmetric - shift * np.eye(len(symmetric)), 0
    while rest.any():
        sizes = np.abs(rest)
        i, j = np.unravel_index(sizes.argmax(), sizes.shape)
        k = int(sizes.diagonal().argmax())
        single = sizes[k, k] >= 0.64 * sizes[i, j]  # else a pair of rows, which has one eigenvalue of each sign
        pivot = [k] if single else [i, j]
        above += int(rest[k, k] > 0) if single else 1
        others = np.setdiff1d(np.arange(len(rest)), pivot)
        across = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - across @ np.linalg.solve(rest[np.ix_(pivot, pivot)], across.T)
    return above


def spectrum_intervals(symmetric: np.ndarray, count: int) -> Iterator[tuple[float, float, int]]:
    """Intervals, from the top, that hold the ``count`` largest eigenvalues, and how many lie in each."""
    bound = np.abs(symmetric).sum(axis=1).max()
    waiting = [(-1.01 * bound, 1.03 * bound, 0, len(symmetric))]
    while waiting:
        low, high, beyond, above = waiting.pop()
        if above == beyond or beyond >= count:
            continue
        if above - beyond <= HELD or high - low < 1e-6 * bound:
            yield low, high, above - beyond
            continue
        middle = (low + high) / 2
        inside = eigenvalues_above(symmetric, middle)
        waiting += [(low, middle, inside, above), (middle, high, beyond, inside)]


def _rayleigh_ritz(symmetric: np.ndarray, space: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    basis = np.linalg.qr(space)[0]
    values, vectors = np.linalg.eigh(basis.T @ symmetric @ basis)
    return values, basis @ vectors


def eigenvectors_within(symmetric: np.ndarray, low: float, high: float, held: int) -> np.ndarray:
    """The eigenvectors of the ``held`` eigenvalues between ``low`` and ``high``."""
    size, centre, radius = len(symmetric), (low + high) / 2, (high - low) / 2
    turns = np.exp(1j * np.pi * (np.arange(SHIFTS) + 0.5) / SHIFTS)
    space = np.random.default_rng(1).standard_normal((size, min(size, 2 * held + 8)))
    scale = np.abs(symmetric).max()
    for _ in range(60):
        space = sum((turn * np.linalg.solve((centre + radius * turn) * np.eye(size) - symmetric, space)).real
                    for turn in turns)
        values, space = _rayleigh_ritz(symmetric, space)
        inside = np.argsort(np.abs(values - centre))[:held]
        found = space[:, inside]
        if np.abs(symmetric @ found - found * values[inside]).max() <= 1e-13 * size * scale:
            return found
    raise ArithmeticError(f"No {held} eigenvectors found between {low} and {high}")


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns; those without variance are left out."""
    if not covariance.any():
        return np.zeros(0), np.zeros((len(covariance), 0))
    found = [eigenvectors_within(covariance, *interval) for interval in spectrum_intervals(covariance, count)]
    values, vectors = _rayleigh_ritz(covariance, np.hstack(found))
    order = np.argsort(-values)[:count]
    order = order[values[order] > LEAST_VARIANCE * values.max()]
    return values[order], vectors[:, order]


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows and sum of each dimension, once for the whole partition."""
    rows, total = 0, 0
    for batch in batches:
        if len(batch):
            rows, total = rows + len(batch), total + matrix(batch.column("vector")).sum(axis=0)
    if rows:
        yield pa.record_batch({"place": pa.array(range(len(total)), pa.int32()), "n": pa.array([rows] * len(total)),
                               "total": pa.array(total)})


class Whitening:
    """A whitening fitted on all vectors of ``rows``.

    ``rows`` has ``vec_id`` and ``vector``, an array of whole numbers, as
    :func:`whole_steps` returns them.  ``n`` is the number of vectors,
    ``sums`` holds the exact sum of each dimension, ``variances`` and
    ``components`` (columns) the largest eigenvalues of the covariance and
    their unit eigenvectors, and ``total_variance`` its trace.  Directions in
    which the vectors do not vary give no component.
    """

    def __init__(self, rows: DataFrame, count: int):
        self._rows = rows.select("vector")
        sums = (self._rows.mapInArrow(_sums, "place int, n long, total long").groupBy("place")
                .agg(F.sum("n"), F.sum(F.col("total").cast("decimal(38,0)"))).orderBy("place").collect())
        self.n = sums[0][1] if sums else 0
        self.sums = [int(total) for _, _, total in sums]
        whole = [round(total / self.n) for total in self.sums]
        self._whole = np.array(whole, np.int64)
        self._rest = np.array([(total - self.n * middle) / self.n for total, middle in zip(self.sums, whole)])
        covariance = self._covariance(None)
        self.total_variance = float(np.trace(covariance))
        self.variances, self.components = leading_components(covariance, count)

    def _values(self, column: pa.Array, project: np.ndarray | None) -> np.ndarray:
        """Centred vectors, or their projections."""
        centred = (matrix(column) - self._whole) - self._rest
        return centred if project is None else centred @ project

    def _covariance(self, project: np.ndarray | None) -> np.ndarray:
        size = len(self.sums) if project is None else project.shape[1]
        place, other = np.triu_indices(size)
        values = self._task_state()._values

        def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size, size))
            for batch in batches:
                if len(batch):
                    part = values(batch.column("vector"), project)
                    total += part.T @ part
            yield pa.record_batch({"place": pa.array(place), "other": pa.array(other), "total": pa.array(total[place, other])})

        found = np.zeros((size, size))
        for i, j, total in (self._rows.mapInArrow(products, "place long, other long, total double")
                            .groupBy("place", "other").agg(F.sum("total")).collect()):
            found[i, j] = found[j, i] = total / self.n
        return found

    def _task_state(self) -> Whitening:
        """What tasks need, without the session's table."""
        state = object.__new__(Whitening)
        state._whole, state._rest = self._whole, self._rest
        return state

    def _projection(self) -> np.ndarray:
        return self.components / np.sqrt(self.variances)

    def identity_error(self) -> float:
        """How far the covariance of all whitened vectors is from the identity: its largest deviation, measured on them."""
        found = self._covariance(self._projection())
        return float(np.abs(found - np.eye(len(found))).max(initial=0.0))

    def transform(self, rows: DataFrame) -> DataFrame:
        """``vec_id``, ``vector`` and ``whitened``, an array with one number for each component."""
        project, values = self._projection(), self._task_state()._values

        def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    found = values(batch.column("vector"), project)
                    ends = pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32())
                    yield pa.record_batch({"vec_id": batch.column("vec_id"), "vector": batch.column("vector"),
                                           "whitened": pa.ListArray.from_arrays(ends, pa.array(found.ravel()))})
        return rows.select("vec_id", "vector").mapInArrow(whiten, "vec_id long, vector array<long>, whitened array<double>")


def whole_steps(rows: DataFrame, steps: int = 64, offset: int = 1_000_000) -> DataFrame:
    """``vec_id`` and ``vector`` in whole steps of ``1 / steps``, rounded down, plus ``offset``.

    Vectors that are missing or empty or hold a missing or non-finite entry
    are left out, as are rows without ``vec_id``.  Of vectors of several
    lengths, only those of the commonest one stay (the shortest of equally
    common ones), since others have no covariance with them.
    """
    usable = usable_vectors(rows)
    sizes = usable.groupBy("size").count().orderBy(F.desc("count"), "size").limit(1).select(F.col("size").alias("common"))
    usable = usable.join(F.broadcast(sizes), F.col("size") == F.col("common"), "left_semi")
    step = lambda x: F.floor(x * steps).cast("long") + offset
    return usable.select("vec_id", F.transform("vector", step).alias("vector"))


def whitening_digest(rows: DataFrame, count: int = 32) -> DataFrame:
    """Each vector's whitened components, one row for each, with figures of the fit.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n``,
    ``deviation`` (the exact squared distance from the mean times ``n``
    squared; missing beyond 64 bits), ``whitened``, ``explained`` (the
    component's part of all variance) and ``identity_error``.  Equal vectors
    get equal values.  Without any usable vector, or if all are equal, there
    are no rows.
    """
    rows = whole_steps(rows)
    fit = Whitening(rows, count)
    sums = F.array(*(F.lit(total).cast("long") for total in fit.sums)).cast("array<long>")
    apart = F.zip_with("vector", sums, lambda x, total: F.try_subtract(F.try_multiply(x, F.lit(fit.n)), total))
    square = F.aggregate(apart, F.lit(0).cast("long"), lambda sum_, x: F.try_add(sum_, F.try_multiply(x, x)))
    explained = F.array(*(F.lit(float(e / fit.total_variance)) for e in fit.variances)).cast("array<double>")
    each = fit.transform(rows).select("vec_id", square.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation",
                       "whitened", F.get(explained, F.col("at")).alias("explained"),
                       F.lit(fit.identity_error()).alias("identity_error"))
