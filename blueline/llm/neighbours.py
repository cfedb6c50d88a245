"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation, made of sign flips and fast Hadamard transforms,
turns each unit vector; its bucket is the signed axis nearest to it.  Near
vectors often share a bucket, and a query also probes the buckets of its
next-nearest axes, in several tables.  The exact distance ranks what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blueline.llm.vectors import matrix, ranked, search_cells, usable_vectors
from blueline.session import stored

#: Queries whose distances to a cell's rows are held at a time: 16 MB for a full cell.
QUERY_BLOCK = 256


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """Three rounds of sign flips and Hadamard transforms, the same for each table number."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    turned = np.zeros((len(vectors), width))
    turned[:, :vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    signs = np.random.default_rng([width, table]).choice([-1.0, 1.0], (3, width))
    for flips in signs:
        turned = turned * flips
        step = 1
        while step < width:
            pairs = turned.reshape(len(vectors), -1, 2, step)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
            turned = turned.reshape(len(vectors), width)
            step *= 2
        turned = turned / width ** 0.5
    return turned


def probed_axes(vectors: np.ndarray, table: int) -> np.ndarray:
    """All signed axes for each vector, nearest first."""
    turned = rotate(vectors, table)
    return np.argsort(-np.concatenate([turned, -turned], axis=1), axis=1, kind="stable")


def _buckets(tables: int, probes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                vectors = matrix(part.column("vector"))
                for table in range(tables):
                    axes = probed_axes(vectors, table)[:, :probes]
                    row = pa.array(np.repeat(np.arange(len(vectors)), axes.shape[1]))
                    yield pa.record_batch({
                        "size": part.column("size").take(row), "table": pa.array(np.full(len(row), table, np.int32)),
                        "bucket": pa.array(axes.ravel().astype(np.int32)), "vec_id": part.column("vec_id").take(row),
                        "vector": part.column("vector").take(row)})
    return run


def _nearest(count: int):
    def in_block(query_ids, queries, ids, rows, squares):
        rough = (queries ** 2).sum(1)[:, None] + squares - 2 * queries @ rows.T
        rough[query_ids[:, None] == ids] = np.inf
        last = np.partition(rough, min(count, len(ids)) - 1, axis=1)[:, min(count, len(ids)) - 1]
        at, found = np.nonzero((rough <= last[:, None] + 1e-9 * (1 + np.abs(last[:, None]))) & np.isfinite(rough))
        exact = np.concatenate([np.sqrt(((queries[at[k:k + 65536]] - rows[found[k:k + 65536]]) ** 2).sum(1))
                                for k in range(0, len(at), 65536)] or [np.zeros(0)])
        order = np.lexsort([ids[found], exact, at])
        at, found, exact = at[order], found[order], exact[order]
        place = np.arange(len(at)) - np.searchsorted(at, at)
        return at[place < count], found[place < count], exact[place < count]

    def nearest(query_ids, queries, ids, rows):
        squares, parts = (rows ** 2).sum(1), []
        for start in range(0, len(query_ids), QUERY_BLOCK):
            block = slice(start, start + QUERY_BLOCK)
            at, found, exact = in_block(query_ids[block], queries[block], ids, rows, squares)
            parts.append((at + start, found, exact))
        return tuple(map(np.concatenate, zip(*parts)))
    return nearest


def fitted_probes(rows: DataFrame, tables: int, count: int, sample: int, recall: float) -> int:
    """Fewest probes a table with which ``recall`` of the true neighbours of ``sample`` vectors is found.

    The true neighbours come from comparing the sample with every row.
    """
    chosen = rows.orderBy(F.xxhash64("vec_id", F.lit(7))).limit(sample)
    chosen = stored(chosen)
    true = ranked(search_cells(rows, chosen, ["size"], _nearest(count), "double"), F.asc("score"), count)
    vectors = rows.dropDuplicates(["vec_id"])
    pairs = (true.join(vectors.select("vec_id", F.col("vector").alias("row")), "vec_id")
             .join(chosen.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")), "query_id")
             .select("query", "row").toArrow())
    needed = []
    for query, row in zip(pairs["query"].to_pylist(), pairs["row"].to_pylist()):
        both = np.array([query, row])
        needed.append(min(int(np.flatnonzero(order[0] == order[1, 0])[0])
                          for order in (probed_axes(both, table) for table in range(tables))))
    return int(np.quantile(needed, recall, method="higher")) + 1 if needed else 1


def nearest_neighbours(rows: DataFrame, every: int = 100, count: int = 10, tables: int = 3, sample: int = 100,
                       recall: float = 0.96) -> DataFrame:
    """The nearest rows found for each row whose ``vec_id`` is divisible by ``every``.

    Nearness is the Euclidean distance of the vectors in ``embedding``, which
    should have about unit length: buckets depend on directions only.  The
    number of buckets that a query probes is fitted so that ``recall`` of the
    true neighbours of ``sample`` vectors share a probed bucket.  A query whose
    buckets hold fewer than ``count`` rows is compared with all rows.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the distance),
    ties to the smaller ``vec_id``.  Rows without an id, without a vector,
    with missing or non-finite components or with zeros only take no part;
    rows that share a query's id count as the query itself.
    """
    rows = stored(usable_vectors(rows).where(F.exists("vector", lambda x: x != 0)))
    probes = fitted_probes(rows, tables, count, sample, recall)
    queries = rows.where(F.col("vec_id") % every == 0).dropDuplicates(["vec_id"])
    schema = "size int, table int, bucket int, vec_id long, vector array<double>"
    pairs = search_cells(rows.mapInArrow(_buckets(tables, 1), schema), queries.mapInArrow(_buckets(tables, probes), schema),
                         ["size", "table", "bucket"], _nearest(count), "double")
    found = stored(ranked(pairs, F.asc("score"), count))
    full = found.where(F.col("rank") == count).select("query_id")
    short = stored(queries.join(full, F.col("vec_id") == F.col("query_id"), "left_anti"))
    rest = ranked(search_cells(rows, short, ["size"], _nearest(count), "double"), F.asc("score"), count)
    return found.join(full, "query_id", "left_semi").select(found.columns).unionByName(rest)
