"""Boundary parsing, cleaning, orientation, area and containment."""

from pyspark.sql import functions as F

from blueline.functions.geometry import (
    bbox, clean_polygons, ellipsoid_area_km2, parse_wkt, polygons_contain, signed_ring_area)

SQUARE_CCW = "POLYGON ((0 50, 1 50, 1 51, 0 51, 0 50))"
SQUARE_CW = '"POLYGON ((0 50, 0 51, 1 51, 1 50, 0 50))"'


def shapes(spark, wkts):
    df = spark.createDataFrame([(w,) for w in wkts], "wkt string")
    return df.select(clean_polygons(parse_wkt(F.col("wkt"))).alias("p"))


def test_both_windings_give_same_positive_area(spark):
    rows = shapes(spark, [SQUARE_CCW, SQUARE_CW]).select(
        ellipsoid_area_km2(F.col("p")).alias("a"),
        signed_ring_area(F.element_at(F.element_at("p", 1), 1)).alias("s")).collect()
    a1, a2 = rows[0]["a"], rows[1]["a"]
    assert abs(a1 - a2) < 1e-9
    # One degree square at 50-51N on WGS84: about 7,800 km².
    assert 7700 < a1 < 7900
    assert rows[0]["s"] > 0 and rows[1]["s"] > 0


def test_unclosed_ring_repeated_vertex_and_degenerate_ring(spark):
    wkt = "MULTIPOLYGON (((0 0, 2 0, 2 0, 2 2, 0 2)), ((5 5, 6 5, 5 5)))"
    p = shapes(spark, [wkt]).first()["p"]
    assert len(p) == 1
    ring = [(pt["lon"], pt["lat"]) for pt in p[0][0]]
    assert ring == [(0, 0), (2, 0), (2, 2), (0, 2), (0, 0)]


def test_hole_is_clockwise_and_subtracted(spark):
    wkt = "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 3 1, 3 3, 1 3, 1 1))"
    df = shapes(spark, [wkt])
    r = df.select(signed_ring_area(F.element_at(F.element_at("p", 1), 2)).alias("h"),
                  ellipsoid_area_km2(F.col("p")).alias("a"), bbox(F.col("p")).alias("b")).first()
    assert r["h"] < 0
    full = shapes(spark, ["POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))"]).select(
        ellipsoid_area_km2(F.col("p"))).first()[0]
    assert r["a"] < full * 0.8
    assert (r["b"]["min_lon"], r["b"]["max_lat"]) == (0.0, 4.0)


def test_containment_edges_count_holes_do_not(spark):
    wkt = "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 3 1, 3 3, 1 3, 1 1))"
    pts = [(0.5, 0.5, True), (2.0, 2.0, False), (1.0, 2.0, True), (4.0, 2.0, True),
           (5.0, 1.0, False), (0.0, 0.0, True)]
    poly = shapes(spark, [wkt]).first()["p"]
    df = spark.createDataFrame([(x, y, e) for x, y, e in pts], "x double, y double, e boolean")
    df = df.withColumn("p", F.lit(None).cast("string"))
    got = (df.crossJoin(shapes(spark, [wkt]).withColumnRenamed("p", "poly"))
           .select("e", polygons_contain(F.col("poly"), "x", "y").alias("c")).collect())
    assert poly is not None
    assert all(r["e"] == r["c"] for r in got)


def test_rectangle_area_equals_integrated_ellipsoid_area(spark):
    import math
    a, f = 6378137.0, 1 / 298.257223563
    e2 = f * (2 - f)

    def element(phi):
        s = math.sin(phi)
        w = 1 - e2 * s * s
        return (a * (1 - e2) / w ** 1.5) * (a / math.sqrt(w)) * math.cos(phi)

    lat0, lat1, width = 52.25, 52.75, 0.5
    n = 20000
    h = math.radians(lat1 - lat0) / n
    expected = sum(element(math.radians(lat0) + (i + 0.5) * h) for i in range(n)) * h * math.radians(width) / 1e6
    wkt = f"POLYGON ((-3 {lat0}, -2.5 {lat0}, -2.5 {lat1}, -3 {lat1}, -3 {lat0}))"
    got = shapes(spark, [wkt]).select(ellipsoid_area_km2(F.col("p"))).first()[0]
    assert abs(got - expected) / expected < 1e-6
