"""Exact top-k search by inner product with an M-tree.

Vectors lie in pages around routing vectors.  A page stores its covering
radius and each vector's distance from the routing vector.  The inner product
of a query with a vector is at most the one with the routing vector plus the
query's length times that distance, so stored distances rule out pages and
vectors without looking at them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blueline.llm.vectors import ranked, search_cells, usable_vectors

#: Most vectors of a page.
PAGE_ROWS = 128


class MetricTree:
    """Pages of ``points`` under routing vectors, searched best page first."""

    def __init__(self, points: np.ndarray):
        self._points = points
        count = len(points)
        self._centres = points[np.linspace(0, count - 1, max(1, int(count ** 0.5) // 2)).astype(int)].astype(np.float64)
        squares = (self._centres ** 2).sum(1)
        near = np.argmin(squares - 2 * (points.astype(np.float64) @ self._centres.T), axis=1)
        distance = np.linalg.norm(points.astype(np.float64) - self._centres[near], axis=1)
        self._members, self._distance, centre = [], [], []
        order = np.lexsort([distance, near])
        for group in np.split(order, np.flatnonzero(np.diff(near[order])) + 1):
            for low in range(0, len(group), PAGE_ROWS):
                page = group[low:low + PAGE_ROWS]  # by distance: the last one is the covering radius
                self._members.append(page)
                self._distance.append(distance[page])
                centre.append(near[page[0]])
        self._centre = np.array(centre)
        self._radius = np.array([d[-1] for d in self._distance])

    def search(self, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, count: int):
        """The ``count`` largest inner products of each query, ties to smaller ids, without rows whose id is the query's own."""
        length = np.linalg.norm(queries.astype(np.float64), axis=1)
        routed = (queries.astype(np.float64) @ self._centres.T)[:, self._centre]
        slack = 1e-9 * (1 + np.abs(routed).max() + length.max() * self._radius.max())
        bound = routed + length[:, None] * self._radius + slack
        visits = np.argsort(-bound, axis=1)
        best = [[] for _ in queries]  # (-score, id, position), sorted
        least = np.full(len(queries), -np.inf)
        for turn in range(len(self._members)):
            page_of = visits[:, turn]
            active = np.flatnonzero(bound[np.arange(len(queries)), page_of] >= least)
            if not len(active):
                break
            order = active[np.argsort(page_of[active], kind="stable")]
            for group in np.split(order, np.flatnonzero(np.diff(page_of[order])) + 1):
                page = page_of[group[0]]
                reach = (least[group] - slack - routed[group, page]) / np.maximum(length[group], 1e-300)
                members = self._members[page][np.searchsorted(self._distance[page], reach.min()):]
                scores = queries[group] @ self._points[members].T
                hits = (scores >= least[group][:, None]) & (own[group][:, None] != ids[members])
                for at, found in zip(*np.nonzero(hits)):
                    best[group[at]].append((-int(scores[at, found]), int(ids[members[found]]), int(members[found])))
                for query in group[hits.any(axis=1)]:
                    best[query] = sorted(best[query])[:count]
                    if len(best[query]) == count:
                        least[query] = -best[query][-1][0]
        found = [(query, row, -score) for query, rows in enumerate(best) for score, _, row in rows]
        return tuple(zip(*found)) if found else ((), (), ())


def _best(count: int):
    def best(query_ids, queries, ids, rows):
        limit = np.abs(queries).max() * np.abs(rows).max() * queries.shape[1]
        if limit >= 2 ** 53:  # beyond exact doubles: count with Python's integers
            queries, rows = (np.array([[int(x) for x in row] for row in part], dtype=object) for part in (queries, rows))
        at, found, score = MetricTree(rows).search(queries, query_ids, ids, count)
        score = [min(max(x, -2 ** 63), 2 ** 63 - 1) for x in score]
        return np.array(at, np.int64), np.array(found, np.int64), np.array(score, np.int64)
    return best


def largest_products(rows: DataFrame, every: int = 50, count: int = 5, scale: int = 256) -> DataFrame:
    """The rows with the largest inner product for each row whose ``vec_id`` is divisible by ``every``.

    Each component x of ``embedding`` becomes floor(``scale`` * x), so that
    scores are exact integers (held within 64 bits).  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, ties to the smaller ``vec_id``.
    Rows without an id, without a vector or with missing or non-finite
    components take no part; vectors are compared with those of the same
    length only; rows that share a query's id count as the query itself.
    """
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    rows = usable_vectors(rows).withColumn("vector", whole)
    queries = rows.where(F.col("vec_id") % every == 0).dropDuplicates(["vec_id"])
    pairs = search_cells(rows, queries, ["size"], _best(count), "long")
    return ranked(pairs, F.desc("score"), count)
