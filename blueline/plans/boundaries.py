"""Boundary tables: parsed, cleaned and oriented polygons with key, box and area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blueline.functions.geometry import bbox, clean_polygons, ellipsoid_area_km2, parse_wkt
from blueline.operators.keys import add_surrogate_key


def _boundary_table(df: DataFrame, wkt: str, code: str, name: str, digits: int) -> DataFrame:
    """Key the text rows by code, then parse, clean, orient and measure them.

    Keys are assigned before parsing, so the sort behind them moves text,
    not nested polygon arrays.  The geometry work is CPU-heavy per row on a
    table bounded by the geography, so it is spread over the cluster's
    default parallelism rather than left in the few partitions a small
    text table coalesces into.
    """
    keyed = add_surrogate_key(df.select(F.col(name).alias("area_name"), F.col(code).alias("area_code"),
                                        F.col(wkt).alias("__wkt")), ["area_code"])
    keyed = keyed.repartition(df.sparkSession.sparkContext.defaultParallelism)
    shaped = keyed.withColumn("polygons", clean_polygons(parse_wkt(F.col("__wkt"))))
    return shaped.select("id", "area_name", "area_code",
                         F.round(ellipsoid_area_km2(F.col("polygons")), digits).alias("area_km2"),
                         "polygons", bbox(F.col("polygons")).alias("bbox"))


def force_boundaries(force_shapes: DataFrame) -> DataFrame:
    """One row per force: id (by code), name, code, km² (2 places), polygons, box."""
    return _boundary_table(force_shapes, "WKT", "pfa16cd", "pfa16nm", 2)


def lsoa_boundaries(lsoa_shapes: DataFrame) -> DataFrame:
    """One row per LSOA code; a code with several rows keeps its smallest WKT text.

    The choice is a grouped minimum, so it is combined map-side before the
    shuffle.  Area is rounded to 6 places.
    """
    one = (lsoa_shapes.groupBy("lsoa11cd")
           .agg(F.min(F.struct("WKT", "lsoa11nm")).alias("s"))
           .select("lsoa11cd", "s.WKT", "s.lsoa11nm"))
    t = _boundary_table(one, "WKT", "lsoa11cd", "lsoa11nm", 6)
    return t.select("id", F.col("area_name").alias("lsoa_name"), F.col("area_code").alias("lsoa_code"),
                    "area_km2", "polygons", "bbox")
