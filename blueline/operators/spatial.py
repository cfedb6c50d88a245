"""Distributed point-in-polygon join on a uniform grid.

Polygons are cut into an index of grid cells: for each boundary and cell,
the ring edges that a point in that cell must look at.  A point falls in
exactly one cell (``floor(lon / size), floor(lat / size)``), so the join is a
plain equi-join on the cell and every (point, boundary) pair meets at most
once -- the partition-based spatial merge join idea.  The exact test then
runs on the few edges of that cell:

* an edge is listed for every cell of its latitude band from the
  boundary's western edge up to the edge's eastern end, so a ray cast from a
  point towards +lon sees every edge it can cross;
* the point is contained when it lies on one of those edges or the ray
  crosses an odd number of them (even-odd rule over all rings, so holes are
  excluded and shell and hole edges count as inside).

The index grows with the boundaries, not with the incidents, and is
stored once and reused by every join against the same boundaries.  The
point side is never replicated; hot cells are split by adaptive skew-join
handling, and a small index is broadcast by the optimizer's size check.
"""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from blueline.functions.geometry import edges_contain, edges_touch, polygon_edges

#: Mean radius of the Earth in metres.
EARTH_RADIUS_M = 6_371_008.8
#: Pairs of places whose distance is looked at together.
BLOCK = 1 << 19


def choose_cell_size(boundaries: DataFrame, bbox_col: str = "bbox") -> float:
    """A power-of-two cell size of about half the median boundary extent.

    Power-of-two sizes keep ``floor(coordinate / size)`` exact for
    binary-fraction coordinates.  Only one number reaches the driver.
    """
    b = F.col(bbox_col)
    extent = F.greatest(b["max_lon"] - b["min_lon"], b["max_lat"] - b["min_lat"])
    row = boundaries.select(F.percentile_approx(extent, 0.5).alias("m")).first()
    median = row["m"] if row and row["m"] else 1.0
    return 2.0 ** math.floor(math.log2(max(median, 1e-6) / 2.0))


def build_cell_index(boundaries: DataFrame, keys: Sequence[str], cell_size: float,
                     polygons_col: str = "polygons", bbox_col: str = "bbox") -> DataFrame:
    """One row per (boundary, cell) with the edges a point in that cell must test."""
    c = float(cell_size)
    edges = boundaries.select(
        *keys, F.floor(F.col(bbox_col)["min_lon"] / c).alias("__cx0"),
        F.explode(polygon_edges(F.col(polygons_col))).alias("e"))
    e = F.col("e")
    cells = (edges
             .withColumn("cell_x", F.explode(F.sequence(
                 F.col("__cx0"), F.floor(F.greatest(e["x1"], e["x2"]) / c))))
             .withColumn("cell_y", F.explode(F.sequence(
                 F.floor(F.least(e["y1"], e["y2"]) / c), F.floor(F.greatest(e["y1"], e["y2"]) / c)))))
    return (cells.groupBy(*keys, "cell_x", "cell_y")
            .agg(F.collect_list(e).alias("edges")))


def spatial_join(points: DataFrame, index: DataFrame, cell_size: float,
                 lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Inner join of points with every indexed boundary containing them.

    A point on a shared edge matches each boundary; a NULL coordinate or a
    point outside all boundaries matches none.  Output columns are the
    point columns followed by the index key columns.
    """
    c = float(cell_size)
    keys = [k for k in index.columns if k not in ("cell_x", "cell_y", "edges")]
    px, py = F.col(lon), F.col(lat)
    located = points.withColumn("__cx", F.floor(px / c)).withColumn("__cy", F.floor(py / c))
    joined = located.join(
        index.withColumnRenamed("cell_x", "__cx").withColumnRenamed("cell_y", "__cy"),
        ["__cx", "__cy"], "inner")
    return (joined.filter(edges_contain(F.col("edges"), px, py))
            .select(*points.columns, *keys))


def _pairs(rows: dict[str, np.ndarray], first: np.ndarray, second: np.ndarray) -> dict[str, np.ndarray]:
    """Each pair of places as a row."""
    return {f"{prefix}{name}": rows[name][at] for prefix, at in (("", first), ("near_", second)) for name in ("longitude", "latitude")}


def _meet(metres: float, same: Sequence[str], summary: Callable[..., dict[str, np.ndarray]], empty: pa.Table):
    """Compare the places of one cube with all around it, in blocks of a few MB."""
    angle = metres / EARTH_RADIUS_M
    furthest = math.cos(min(angle, math.pi))
    slack = 1e-14  # rounding of the products below

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        if not pc.any(table["home"]).as_py():
            return empty
        rows = {name: table[name].to_numpy() for name in table.column_names if name not in same}
        lon, lat = np.radians(rows["longitude"]), np.radians(rows["latitude"])
        points = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])
        home = np.flatnonzero(rows["home"])
        found = []
        size = max(1, BLOCK // len(lon))
        for low in range(0, len(home), size):
            block = home[low:low + size]
            cosine = points[:, block].T @ points
            first, second = np.divmod(np.flatnonzero(cosine >= furthest - slack), len(lon))
            edge = np.flatnonzero(cosine[first, second] <= furthest + slack)
            first = block[first]
            a, b = first[edge], second[edge]
            chord = np.sin((lat[b] - lat[a]) / 2) ** 2 + np.cos(lat[a]) * np.cos(lat[b]) * np.sin((lon[b] - lon[a]) / 2) ** 2
            far = edge[2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(chord, 1))) > metres]
            if len(far):
                first, second = np.delete(first, far), np.delete(second, far)
            found.append(pa.table(summary(rows, first, second)))
        result = pa.concat_tables(found)
        for at, name in enumerate(same):
            result = result.add_column(at, name, pa.repeat(key[at], len(result)))
        return result
    return run


def near_places(places: DataFrame, metres: float, same: Sequence[str] = (), summary: Callable[..., dict[str, np.ndarray]] = _pairs,
                schema: str = "longitude double, latitude double, near_longitude double, near_latitude double") -> DataFrame:
    """Pairs of places (``longitude``, ``latitude``) at most ``metres`` apart on the globe, each with itself.

    The second place is in ``near_longitude`` and ``near_latitude``; every
    pair comes in both orders.  Only places equal in the columns ``same`` meet;
    these columns come first in the result.  Where places are dense, their
    pairs are far more than the places: ``summary`` then gets them in blocks,
    as the columns of the places and the positions of both members in these,
    and returns the columns of ``schema`` to keep instead.

    Places are put into cubes of four times ``metres`` around the globe's
    surface, so that a place's surroundings meet at most eight cubes and three
    or four on average, at the poles and the date line as well.
    """
    lon, lat = F.radians("longitude"), F.radians("latitude")
    reach = metres * (1 + 1e-9) + 0.001  # room for rounding; distances are checked when places meet
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cube = lambda along, shift: F.floor((along * EARTH_RADIUS_M + shift) / (4 * reach))
    around = places
    for axis, along in axes.items():
        around = around.withColumn(axis, F.explode(F.sequence(cube(along, -reach), cube(along, reach))))
    home = functools.reduce(operator.and_, (F.col(axis) == cube(along, 0) for axis, along in axes.items()))
    result = T.StructType([*(places.schema[name] for name in same), *T.DataType.fromDDL(schema)])
    return (around.withColumn("home", home).groupBy(*same, *axes)
            .applyInArrow(_meet(metres, same, summary, to_arrow_schema(result).empty_table()), result))


def touching_areas(areas: DataFrame, key: str, cell_size: float, polygons_col: str = "polygons") -> DataFrame:
    """Pairs of areas (``a`` < ``b``, values of ``key``) that share at least one point.

    Edges and corners count, the inside of a hole does not.  Areas meet where
    two of their edges in the same grid cell touch, or where one area holds a
    corner of the other.  Only areas with edges in the same cell are compared,
    so the work grows with the length of the borders.
    """
    c = float(cell_size)
    polygons = F.col(polygons_col)
    edges = areas.select(F.col(key).alias("area"), F.explode(polygon_edges(polygons)).alias("e"))
    cells = lambda low, high: F.sequence(F.floor(F.least(low, high) / c), F.floor(F.greatest(low, high) / c))
    in_cells = (edges.withColumn("x", F.explode(cells(F.col("e.x1"), F.col("e.x2"))))
                .withColumn("y", F.explode(cells(F.col("e.y1"), F.col("e.y2"))))
                .groupBy("area", "x", "y").agg(F.collect_list("e").alias("edges")))
    left = in_cells.select(F.col("area").alias("a"), "x", "y", F.col("edges").alias("left"))
    right = in_cells.select(F.col("area").alias("b"), "x", "y", F.col("edges").alias("right"))
    crossing = (left.join(right, ["x", "y"]).where("a < b")
                .where(F.exists("left", lambda e: F.exists("right", lambda f: edges_touch(e, f)))).select("a", "b"))
    corner = F.explode(F.transform(polygons, lambda p: p[0][0]))
    corners = areas.select(F.col(key).alias("corner_of"), corner.alias("p")).select("corner_of", "p.lon", "p.lat")
    index = build_cell_index(areas, [key], c, polygons_col)
    inside = (spatial_join(corners, index, c, "lon", "lat").where(F.col(key) != F.col("corner_of"))
              .select(F.least("corner_of", key).alias("a"), F.greatest("corner_of", key).alias("b")))
    return crossing.union(inside).distinct()
