"""Consecutive surrogate keys without a single-task window.

A global ``row_number()`` moves every row into one task.  Here the rows are
range-partitioned and sorted by the key order, each partition numbers its
own rows, and a tiny per-partition count table supplies the offsets.  The
work stays parallel and only one number per partition meets in one place.

The numbered rows are written once and read back before they are counted.
Counts and rows then come from the same partitions; evaluating the sort a
second time for the counts could divide the rows differently.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blueline.session import stored

_PID, _LOCAL = "__pid", "__local"


def _number_partitions(tagged: DataFrame, name: str) -> DataFrame:
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PID, (F.sum("__n").over(Window.orderBy(_PID)) - F.col("__n")).alias("__offset"))
    return (tagged.join(F.broadcast(offsets), _PID)
            .withColumn(name, F.col("__offset") + F.col(_LOCAL) + 1)
            .drop(_PID, _LOCAL, "__offset"))


def _tag(df: DataFrame) -> DataFrame:
    return (df.withColumn(_PID, F.spark_partition_id().cast("long"))
              .withColumn(_LOCAL, F.monotonically_increasing_id()
                          - F.shiftleft(F.col(_PID), 33)))


def add_surrogate_key(df: DataFrame, order_by: Sequence[Column | str], name: str = "id") -> DataFrame:
    """Add ``name`` = 1..N following ``order_by`` (ties in arbitrary order).

    The offsets table holds one row per partition, so the broadcast is
    bounded by the partition count, not by the data.
    """
    ordered = df.orderBy(*order_by)
    out = _number_partitions(stored(_tag(ordered)), name)
    cols = [name] + [c for c in df.columns]
    return out.select(*cols)


def _same(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    return reduce(Column.__and__, (left[c].eqNullSafe(right[c]) for c in columns))


def extend_keys(registry: DataFrame | None, members: DataFrame, natural: Sequence[str], name: str = "id") -> DataFrame:
    """A registry from natural to surrogate keys after ``members`` have been added to it.

    Members that the registry knows keep their keys for good; new ones get the
    numbers that follow, in the order of their natural keys (NULL first, and
    equal to NULL).  Members that no longer occur stay in the registry, so that
    nobody else gets their keys.
    """
    members = members.select(*natural).distinct()
    order = [F.col(c).asc_nulls_first() for c in natural]
    if registry is None:
        return add_surrogate_key(members, order, name)
    new = members.join(registry, _same(members, registry, natural), "left_anti")
    last = registry.agg(F.max(name)).first()[0] or 0
    return registry.unionByName(add_surrogate_key(new, order, name).withColumn(name, F.col(name) + last))


def with_registered_keys(rows: DataFrame, registry: DataFrame, natural: Sequence[str], name: str = "id") -> DataFrame:
    """``rows`` with the key that ``registry`` gives each, in place of any column ``name`` they have."""
    rows = rows.drop(name)
    return rows.join(registry, _same(rows, registry, natural)).select(registry[name], *(rows[c] for c in rows.columns))


def add_row_ids(df: DataFrame, name: str = "id") -> DataFrame:
    """Distinct consecutive ids 1..N in the current partition order (no sort).

    Deterministic when ``df`` is a scan of stored files.
    """
    out = _number_partitions(_tag(df), name)
    return out.select(name, *df.columns)
