"""Placing incidents in force and LSOA boundaries by location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blueline.functions.geometry import polygons_contain
from blueline.operators.spatial import spatial_join


def locate_street(street: DataFrame, force_index: DataFrame, cell_size: float) -> DataFrame:
    """Clean street rows with the force whose polygon contains the point.

    A point on a shared force edge gives a row per force; a point in no
    force gives none.  The LSOA stays as the file gives it.
    """
    pts = street.select("year", "month", "longitude", "latitude", "lsoa_code", "lsoa_name",
                        "crime_type", "last_outcome")
    return spatial_join(pts, force_index, cell_size)


def locate_stop_search(searches: DataFrame, force_index: DataFrame, force_cell: float,
                       lsoa_index: DataFrame, lsoa_cell: float) -> DataFrame:
    """Searches with the force and the LSOA containing the point; both must match."""
    pts = searches.select("searched_at", "search_type", "gender", "age_range", "legislation",
                          "object_of_search", "outcome", "police_operation",
                          "longitude", "latitude")
    in_force = spatial_join(pts, force_index, force_cell)
    return spatial_join(in_force, lsoa_index, lsoa_cell)


def point_lsoa_agreement(located: DataFrame, lsoas: DataFrame) -> DataFrame:
    """Per force: located street rows inside, outside or without their file's LSOA polygon.

    Incidents are first counted per (force, LSOA code, point): published
    points are snapped to a limited set of map points, so this map-side
    aggregate shrinks the rows before the keyed left join on ``lsoa_code``
    (one boundary row per code, so no fan-out) and the containment test
    runs once per distinct point.  Rows without an LSOA code have no
    polygon by definition and skip the join.
    """
    pts = (located.groupBy("force_code", "lsoa_code", "longitude", "latitude")
           .agg(F.count(F.lit(1)).alias("n")))
    polys = lsoas.select(F.col("lsoa_code").alias("__code"), F.col("polygons").alias("__polys"))
    keyed = pts.filter(F.col("lsoa_code").isNotNull())
    j = keyed.join(polys, keyed["lsoa_code"] == polys["__code"], "left")
    status = (F.when(F.col("__polys").isNull(), "no_polygon")
              .when(polygons_contain(F.col("__polys"), "longitude", "latitude"), "inside")
              .otherwise("outside"))
    s = j.select("force_code", "n", status.alias("status")).unionByName(
        pts.filter(F.col("lsoa_code").isNull()).select("force_code", "n", F.lit("no_polygon").alias("status")))
    return (s.groupBy("force_code").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("status") == "inside", F.col("n")).otherwise(0)).alias("inside"),
        F.sum(F.when(F.col("status") == "outside", F.col("n")).otherwise(0)).alias("outside"),
        F.sum(F.when(F.col("status") == "no_polygon", F.col("n")).otherwise(0)).alias("no_polygon")))
