"""Integrity checks written as queries that return the violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, key: str, label: str) -> DataFrame:
    """(dimension, id, rows) for every NULL or repeated key value."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col(key).isNull() | (F.col("rows") > 1))
            .select(F.lit(label).alias("dimension"), F.col(key).cast("long").alias("id"), "rows"))


def check_foreign_keys(child: DataFrame, parents: Mapping[str, DataFrame], parent_key: str = "id") -> DataFrame:
    """(key_column, key_value, rows) for every non-NULL key with no parent row.

    One scan of ``child`` counts the values of all keys (map-side), so only
    distinct values meet the parent keys in the anti-join.
    """
    keys = F.array(*(F.struct(F.lit(column).alias("key_column"), F.col(column).cast("long").alias("key_value"))
                     for column in parents))
    counts = (child.select(F.explode(keys).alias("k")).select("k.*").filter("key_value IS NOT NULL")
              .groupBy("key_column", "key_value").agg(F.count(F.lit(1)).alias("rows")))
    known = union_all([parent.select(F.lit(column).alias("key_column"), F.col(parent_key).cast("long").alias("key_value"))
                       for column, parent in parents.items()])
    return counts.join(known, ["key_column", "key_value"], "left_anti")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def profile_columns(table: DataFrame) -> DataFrame:
    """One row per column: its rows, NULLs, different values, lengths and most frequent value.

    Values are compared as text, exactly; of equally frequent ones the first
    in code-point order is taken.  Equal values are counted together before
    anything else, so a frequent value does not weigh on one task.
    """
    names = F.array(*(F.struct(F.lit(name).alias("column_name"), F.col(f"`{name}`").cast("string").alias("value")) for name in table.columns))
    counts = table.select(F.explode(names).alias("c")).groupBy("c.column_name", "c.value").agg(F.count(F.lit(1)).alias("n"))
    every = table.sparkSession.createDataFrame([(name, None, 0) for name in table.columns], "column_name string, value string, n long")
    value, n = F.col("value"), F.col("n")
    top = F.min(F.when(value.isNotNull(), F.struct((-n).alias("n"), value.alias("value"))))
    return counts.union(every).groupBy("column_name").agg(
        F.sum(n).alias("rows"), F.sum(F.when(value.isNull(), n).otherwise(0)).alias("nulls"), F.count(value).alias("distinct_values"),
        F.min(F.length(value)).alias("min_length"), F.max(F.length(value)).alias("max_length"),
        top["value"].alias("top_value"), F.coalesce(-top["n"], F.lit(0)).alias("top_rows"))
