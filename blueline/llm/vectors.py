"""Searching all vectors for many queries in cells of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blueline.session import stored

#: Most rows, and most queries, that one task compares at a time.
CELL_ROWS = 8192


def usable_vectors(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``vec_id``, ``vector`` (doubles) and ``size`` of the rows whose id and components are all present and finite."""
    finite = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (rows.where(F.col(id_column).isNotNull() & (F.size(vector_column) > 0) & finite)
            .select(F.col(id_column).cast("long").alias("vec_id"),
                    F.col(vector_column).cast("array<double>").alias("vector"), F.size(vector_column).alias("size")))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def search_cells(rows: DataFrame, queries: DataFrame, keys: list[str], best: Callable, kind: str) -> DataFrame:
    """Compare the queries and rows that agree in ``keys``.

    Large groups are dealt out over a grid: each row goes to one slice of
    rows, each query to one slice of queries, and every cell of the grid is
    a task's work of at most about ``CELL_ROWS`` of either.  ``best`` gets
    ids and vectors of a cell's queries and rows and returns arrays
    (position of the query, position of the row, score of type ``kind``).
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def slices(table: DataFrame, name: str) -> DataFrame:
        counts = table.groupBy(*keys).count()
        total = counts.agg(F.sum("count")).first()[0] or 0
        share = min(CELL_ROWS, max(256, -(-total // partitions)))
        return counts.select(*keys, F.ceil(F.col("count") / share).alias(name))

    rows, queries = stored(rows), stored(queries)
    grid = stored(slices(rows, "row_slices").join(slices(queries, "query_slices"), keys))
    own = F.xxhash64("vec_id")

    def deal(table: DataFrame, at: str, across: str) -> DataFrame:
        others = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{across}_slices") - 1))
        return (table.join(grid, keys).withColumn(f"{at}_slice", F.pmod(own, F.col(f"{at}_slices")))
                .select(*keys, "vec_id", "vector", f"{at}_slice", others.alias(f"{across}_slice")))

    cell = [*keys, "row_slice", "query_slice"]

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, query_ids = right["vec_id"].to_numpy(), left["vec_id"].to_numpy()
        if len(ids) and len(query_ids):
            at, found, score = best(query_ids, matrix(left["vector"]), ids, matrix(right["vector"]))
        else:
            at = found = score = np.zeros(0, np.int64)
        return pa.table({"query_id": query_ids[at], "vec_id": ids[found],
                         "score": pa.array(score, pa.float64() if kind == "double" else pa.int64())})

    return (deal(queries, "query", "row").groupBy(*cell).cogroup(deal(rows, "row", "query").groupBy(*cell))
            .applyInArrow(compare, f"query_id long, vec_id long, score {kind}"))


def ranked(pairs: DataFrame, order: Column, count: int) -> DataFrame:
    """The first ``count`` distinct pairs of each query: ``query_id``, ``rank``, ``vec_id``, ``score``."""
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return (pairs.distinct().withColumn("rank", place).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
