"""Boundary polygons as nested arrays, handled with Spark higher-order functions.

A boundary value is ``array<polygon>``; a polygon is ``array<ring>`` with the
shell first; a ring is ``array<struct<lon double, lat double>>``.  Everything
here is a Column expression, so polygons are parsed, cleaned, oriented and
measured inside the JVM, one row per boundary, in parallel.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from blueline.functions.text import as_column

POINT = "struct<lon:double,lat:double>"
POLYGONS = f"array<array<array<{POINT}>>>"

# WGS84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563

_NUM = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"


def parse_wkt(c) -> Column:
    """``POLYGON`` or ``MULTIPOLYGON`` text (lon lat order) as nested arrays.

    Surrounding double quotes are removed.  The text is rewritten into JSON
    arrays by regular expressions and read with ``from_json``.
    """
    s = F.trim(F.regexp_replace(F.trim(as_column(c)), r'^"+|"+$', ""))
    is_multi = F.upper(s).startswith("MULTIPOLYGON")
    body = F.regexp_replace(s, r"^[A-Za-z]+\s*", "")
    body = F.regexp_replace(body, rf"({_NUM})\s+({_NUM})", '["$1","$2"]')
    body = F.translate(body, "()", "[]")
    json = F.when(is_multi, body).otherwise(F.concat(F.lit("["), body, F.lit("]")))
    raw = F.from_json(json, "array<array<array<array<string>>>>")
    return F.transform(raw, lambda p: F.transform(p, lambda r: F.transform(
        r, lambda pt: F.struct(pt[0].cast("double").alias("lon"),
                               pt[1].cast("double").alias("lat")))))


def close_ring(r: Column) -> Column:
    first = F.element_at(r, 1)
    last = F.element_at(r, -1)
    return F.when((F.size(r) > 0) & (first != last), F.concat(r, F.array(first))).otherwise(r)


def drop_repeated_vertices(r: Column) -> Column:
    """Remove consecutive repeated vertices."""
    return F.filter(r, lambda x, i: (i == 0) | (x != F.element_at(r, i)))


def signed_ring_area(r: Column) -> Column:
    """Shoelace area in the lon-lat plane; positive for counter-clockwise rings."""
    n = F.size(r)
    a = F.slice(r, 1, n - 1)
    b = F.slice(r, 2, n - 1)
    terms = F.zip_with(a, b, lambda p, q: p["lon"] * q["lat"] - q["lon"] * p["lat"])
    return F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t) / 2.0


def clean_polygons(polys: Column, min_vertices: int = 4) -> Column:
    """Close rings, drop repeated vertices and degenerate rings, fix orientation.

    A polygon whose shell degenerates is dropped with its holes.  Shells end
    up counter-clockwise and holes clockwise; a ring running the wrong way
    is reversed.
    """
    cleaned = F.transform(polys, lambda p: F.transform(
        p, lambda r: drop_repeated_vertices(close_ring(r))))
    kept = F.filter(cleaned, lambda p: F.size(F.element_at(p, 1)) >= min_vertices)
    kept = F.transform(kept, lambda p: F.filter(p, lambda r: F.size(r) >= min_vertices))

    def orient(r, i):
        area = signed_ring_area(r)
        right_way = ((i == 0) & (area >= 0)) | ((i > 0) & (area <= 0))
        return F.when(right_way, r).otherwise(F.reverse(r))

    return F.transform(kept, lambda p: F.transform(p, orient))


def bbox(polys: Column) -> Column:
    pts = F.flatten(F.flatten(polys))
    lons = F.transform(pts, lambda p: p["lon"])
    lats = F.transform(pts, lambda p: p["lat"])
    return F.struct(F.array_min(lons).alias("min_lon"), F.array_min(lats).alias("min_lat"),
                    F.array_max(lons).alias("max_lon"), F.array_max(lats).alias("max_lat"))


def _authalic_q(sin_phi: Column, e: float) -> Column:
    e2 = e * e
    return (1 - e2) * (sin_phi / (1 - e2 * sin_phi * sin_phi)
                       - (1 / (2 * e)) * F.log((1 - e * sin_phi) / (1 + e * sin_phi)))


def ellipsoid_area_km2(polys: Column) -> Column:
    """Area on the WGS84 ellipsoid in km², shells minus holes.

    Each vertex is mapped to the cylindrical equal-area projection of the
    ellipsoid (longitude and the sine of the authalic latitude), where the
    shoelace formula gives true area.  Edges are straight in that
    projection, a close match to geodesic edges for densely drawn borders.
    """
    e2 = WGS84_F * (2 - WGS84_F)
    e = math.sqrt(e2)
    q_p = (1 - e2) * (1 / (1 - e2) - (1 / (2 * e)) * math.log((1 - e) / (1 + e)))
    scale = WGS84_A * WGS84_A / 2.0  # R_q^2 / q_p with R_q^2 = a^2 q_p / 2

    def ring_area(r):
        proj = F.transform(r, lambda p: F.struct(
            F.radians(p["lon"]).alias("x"),
            _authalic_q(F.sin(F.radians(p["lat"])), e).alias("y")))
        n = F.size(proj)
        terms = F.zip_with(F.slice(proj, 1, n - 1), F.slice(proj, 2, n - 1),
                           lambda p, q: p["x"] * q["y"] - q["x"] * p["y"])
        return F.abs(F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)) / 2.0 * scale

    def polygon_area(p):
        shell = ring_area(F.element_at(p, 1))
        holes = F.aggregate(F.slice(p, 2, F.greatest(F.size(p) - 1, F.lit(0))), F.lit(0.0),
                            lambda acc, r: acc + ring_area(r))
        return shell - holes

    total = F.aggregate(F.transform(polys, polygon_area), F.lit(0.0), lambda acc, a: acc + a)
    return total / 1.0e6


def polygon_edges(polys: Column) -> Column:
    """All ring edges of a boundary as ``array<struct<x1,y1,x2,y2>>``."""
    def ring_edges(r):
        n = F.size(r)
        return F.zip_with(F.slice(r, 1, n - 1), F.slice(r, 2, n - 1), lambda a, b: F.struct(
            a["lon"].alias("x1"), a["lat"].alias("y1"), b["lon"].alias("x2"), b["lat"].alias("y2")))
    return F.flatten(F.transform(polys, lambda p: F.flatten(F.transform(p, ring_edges))))


def on_edge(e: Column, px: Column, py: Column) -> Column:
    """True when the point lies on the closed segment ``e``."""
    cross = (px - e["x1"]) * (e["y2"] - e["y1"]) - (py - e["y1"]) * (e["x2"] - e["x1"])
    return ((cross == 0)
            & (px >= F.least(e["x1"], e["x2"])) & (px <= F.greatest(e["x1"], e["x2"]))
            & (py >= F.least(e["y1"], e["y2"])) & (py <= F.greatest(e["y1"], e["y2"])))


def edges_touch(a: Column, b: Column) -> Column:
    """True when two closed segments share a point: their boxes overlap and neither lies on one side of the other."""
    def side(e, x, y):
        return F.signum((x - e["x1"]) * (e["y2"] - e["y1"]) - (y - e["y1"]) * (e["x2"] - e["x1"]))

    def overlap(low, high):
        return ((F.least(a[low], a[high]) <= F.greatest(b[low], b[high]))
                & (F.least(b[low], b[high]) <= F.greatest(a[low], a[high])))
    return (overlap("x1", "x2") & overlap("y1", "y2")
            & (side(a, b["x1"], b["y1"]) * side(a, b["x2"], b["y2"]) <= 0)
            & (side(b, a["x1"], a["y1"]) * side(b, a["x2"], a["y2"]) <= 0))


def ray_crosses(e: Column, px: Column, py: Column) -> Column:
    """Even-odd rule: does a ray from the point towards +lon cross edge ``e``?"""
    straddles = (e["y1"] > py) != (e["y2"] > py)
    x_at = e["x1"] + (py - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])
    return straddles & (px < x_at)


def edges_contain(edges: Column, px: Column, py: Column) -> Column:
    """Point in the region bounded by ``edges``: on an edge, or an odd crossing count.

    Edges are straight lines in the lon-lat plane.  With every ring of every
    polygon included, the even-odd rule puts points inside shells and
    outside holes; a point on a shell or hole edge counts as inside.
    """
    return (F.exists(edges, lambda e: on_edge(e, px, py))
            | (F.size(F.filter(edges, lambda e: ray_crosses(e, px, py))) % 2 == 1))


def polygons_contain(polys: Column, px, py) -> Column:
    """Containment test against a whole boundary value (edges count, holes do not)."""
    px, py = as_column(px), as_column(py)
    return edges_contain(polygon_edges(polys), px, py)


def with_point(lon, lat) -> Column:
    """A point struct; NULL when either coordinate is NULL."""
    lon, lat = as_column(lon), as_column(lat)
    return F.when(lon.isNotNull() & lat.isNotNull(), F.struct(lon.alias("lon"), lat.alias("lat")))
