"""Wide-to-long and long-to-wide reshaping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_cells(df: DataFrame, ids: Sequence[str | Column],
                  cells: Sequence[tuple[Mapping[str, object], Column]],
                  value_name: str = "value", keep_nulls: bool = True) -> DataFrame:
    """Wide to long: one output row per input row and listed cell.

    ``cells`` pairs the attributes that describe a cell (for instance
    ``{"weapon_type": "Firearm", "gender": "Male"}``) with the Column giving
    its value, so headers that carry two attributes unpivot into two
    columns at once.  With ``keep_nulls=False`` NULL cells give no row.
    """
    if not cells:
        raise ValueError("no cells to unpivot")
    attr_names = list(cells[0][0].keys())
    structs = []
    for attrs, value in cells:
        fields = [F.lit(attrs[a]).alias(a) for a in attr_names]
        structs.append(F.struct(*fields, value.alias(value_name)))
    out = df.select(*ids, F.inline(F.array(*structs)))
    if not keep_nulls:
        out = out.filter(F.col(value_name).isNotNull())
    return out


def pivot_by_labels(df: DataFrame, keys: Sequence[str], label: Column,
                    value: Column, mapping: Mapping[str, str], agg: str = "sum") -> DataFrame:
    """Long to wide: one column per listed label, aggregated per key.

    Listed labels only; unlisted labels are ignored and an absent label
    gives NULL.  Written as conditional aggregates, so the plan is one hash
    aggregate with partial (map-side) aggregation.
    """
    fn = {"sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max}[agg]
    exprs = [fn(F.when(label == F.lit(src), value)).alias(dst) for src, dst in mapping.items()]
    return df.groupBy(*keys).agg(*exprs)
