"""Operators over ordered sheets, where row order carries meaning.

Spark keeps no row order, so every sheet carries ``sheet_id`` and ``row_no``
and these operators use explicit windows over parts of a sheet.  No task holds
a whole sheet, however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_down(df: DataFrame, value: Column, name: str, order_by: str = "row_no",
              partition_by: str = "sheet_id", block_rows: int = 100_000) -> DataFrame:
    """``name`` = ``value`` or, when NULL, the last non-NULL value above it.

    ``order_by`` is a row number.  Values are carried down within blocks of
    ``block_rows`` numbers first; then each block hands its last value to the
    blocks below it, one row per block.
    """
    rows = df.withColumns({"__value": value, "__block": F.floor(F.col(order_by) / block_rows)})
    within = (Window.partitionBy(partition_by, "__block").orderBy(order_by)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    above = Window.partitionBy("__sheet").orderBy("__at").rowsBetween(Window.unboundedPreceding, -1)
    place = F.when(F.col("__value").isNotNull(), F.col(order_by))
    blocks = (rows.groupBy(F.col(partition_by).alias("__sheet"), F.col("__block").alias("__at"))
              .agg(F.max_by("__value", place).alias("__last"))
              .select("__sheet", "__at", F.last("__last", ignorenulls=True).over(above).alias("__above")))
    filled = rows.withColumn("__value", F.last("__value", ignorenulls=True).over(within)).join(
        blocks, F.col(partition_by).eqNullSafe(F.col("__sheet")) & F.col("__block").eqNullSafe(F.col("__at")))
    kept = [c for c in df.columns if c != name]
    return filled.select(*kept, F.coalesce("__value", "__above").alias(name))


def carry_section_header(df: DataFrame, label: Column, is_header: Column, name: str,
                         order_by: str = "row_no", partition_by: str = "sheet_id") -> DataFrame:
    """Copy each heading row's label to the rows beneath it, as column ``name``."""
    return fill_down(df, F.when(is_header, label), name, order_by, partition_by)
