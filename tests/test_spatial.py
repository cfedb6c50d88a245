"""The grid spatial join equals a brute-force containment test."""

import random

from pyspark.sql import functions as F

from blueline.functions.geometry import bbox, clean_polygons, parse_wkt, polygons_contain
from blueline.operators.spatial import build_cell_index, choose_cell_size, spatial_join, touching_areas

# Made-up boundaries for the test: a grid of squares, one with a hole filled by an
# island of another area, one multipolygon, one clockwise ring.
AREAS = [
    ("A", "POLYGON ((0 0, 0.5 0, 0.5 0.5, 0 0.5, 0 0), (0.125 0.125, 0.375 0.125, 0.375 0.375, 0.125 0.375, 0.125 0.125))"),
    ("B", "POLYGON ((0.125 0.125, 0.375 0.125, 0.375 0.375, 0.125 0.375, 0.125 0.125))"),
    ("C", "POLYGON ((0.5 0, 0.5 0.5, 1 0.5, 1 0, 0.5 0))"),
    ("D", "MULTIPOLYGON (((0 0.5, 0.5 0.5, 0.5 1, 0 1, 0 0.5)), ((2 2, 2.25 2, 2.25 2.25, 2 2.25, 2 2)))"),
    ("E", "POLYGON ((0.5 0.5, 1 0.5, 0.75 1, 0.5 0.5))"),
]


def areas_of(spark, rows):
    df = spark.createDataFrame(rows, "code string, wkt string")
    p = clean_polygons(parse_wkt(F.col("wkt")))
    return df.select("code", p.alias("polygons")).withColumn("bbox", bbox(F.col("polygons")))


def boundaries(spark):
    return areas_of(spark, AREAS)


def points(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # Exact grid points hit edges and vertices; others are random.
        if i % 3 == 0:
            x, y = rnd.randint(-1, 9) / 8, rnd.randint(-1, 9) / 8
        else:
            x, y = rnd.uniform(-0.2, 1.2), rnd.uniform(-0.2, 1.2)
        rows.append((i, x, y))
    rows += [(n, None, 0.3), (n + 1, 2.1, 2.1), (n + 1, 2.1, 2.1)]
    return spark.createDataFrame(rows, "pid long, longitude double, latitude double")


def brute_force(spark, pts, bounds):
    j = pts.crossJoin(bounds.select("code", "polygons"))
    return (j.filter(F.col("longitude").isNotNull()
                     & polygons_contain(F.col("polygons"), "longitude", "latitude"))
            .select("pid", "longitude", "latitude", "code"))


def test_grid_join_equals_brute_force_at_any_cell_size(spark):
    bounds = boundaries(spark)
    pts = points(spark)
    expected = sorted(tuple(r) for r in brute_force(spark, pts, bounds).collect())
    assert len(expected) > 100
    for cell in (0.0625, 0.25, 1.0, choose_cell_size(bounds)):
        index = build_cell_index(bounds, ["code"], cell)
        got = sorted(tuple(r) for r in spatial_join(pts, index, cell).collect())
        assert got == expected, cell


def test_shared_edge_hole_and_island(spark):
    bounds = boundaries(spark)
    cell = 0.25
    index = build_cell_index(bounds, ["code"], cell)
    pts = spark.createDataFrame([(1, 0.5, 0.25), (2, 0.25, 0.25), (3, 0.05, 0.05), (4, 3.0, 3.0)],
                                "pid long, longitude double, latitude double")
    got = sorted((r["pid"], r["code"]) for r in spatial_join(pts, index, cell).collect())
    assert got == [(1, "A"), (1, "C"), (2, "B"), (3, "A")]


def test_random_boxes_and_points_property(spark):
    """Random axis-aligned and triangular boundaries on a 1/16 grid: grid join equals brute force."""
    from hypothesis import given, settings
    from hypothesis import strategies as st

    coord = st.integers(min_value=0, max_value=16).map(lambda v: v / 16)

    @settings(max_examples=4, deadline=None)
    @given(st.lists(st.tuples(coord, coord, coord, coord, st.booleans()), min_size=1, max_size=4),
           st.lists(st.tuples(coord, coord), min_size=1, max_size=30))
    def check(shapes, pts):
        wkts = []
        for i, (x0, y0, x1, y1, tri) in enumerate(shapes):
            lo_x, hi_x, lo_y, hi_y = min(x0, x1), max(x0, x1) + 1 / 16, min(y0, y1), max(y0, y1) + 1 / 16
            if tri:
                ring = f"{lo_x} {lo_y}, {hi_x} {lo_y}, {lo_x} {hi_y}, {lo_x} {lo_y}"
            else:
                ring = f"{lo_x} {lo_y}, {lo_x} {hi_y}, {hi_x} {hi_y}, {hi_x} {lo_y}, {lo_x} {lo_y}"
            wkts.append((f"S{i}", f"POLYGON (({ring}))"))
        df = spark.createDataFrame(wkts, "code string, wkt string")
        p = clean_polygons(parse_wkt(F.col("wkt")))
        bounds = df.select("code", p.alias("polygons")).withColumn("bbox", bbox(F.col("polygons")))
        points_df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pts)],
                                          "pid long, longitude double, latitude double")
        expected = sorted(tuple(r) for r in brute_force(spark, points_df, bounds).collect())
        for cell in (0.125, choose_cell_size(bounds)):
            index = build_cell_index(bounds, ["code"], cell)
            assert sorted(tuple(r) for r in spatial_join(points_df, index, cell).collect()) == expected

    check()


def share_a_point(a, b):
    """Whether two areas of boxes, each with boxes cut out, have a common point: exact on a grid finer than all corners."""
    def holds(area, x, y):
        inside = lambda box, open_: all(low < v < high if open_ else low <= v <= high for v, low, high in ((x, *box[::2]), (y, *box[1::2])))
        return any(inside(shell, False) and not any(inside(hole, True) for hole in holes) for shell, *holes in area)
    return any(holds(a, x / 2, y / 2) and holds(b, x / 2, y / 2) for x in range(-2, 26) for y in range(-2, 26))


def test_touching_areas_equal_brute_force(spark):
    # Made-up areas of boxes on whole numbers: (shell, holes...) with x0, y0, x1, y1 each.
    areas = {
        "a": [[(0, 0, 4, 4), (1, 1, 3, 3)]], "in hole": [[(1.5, 1.5, 2.5, 2.5)]], "fills hole": [[(1, 1, 3, 3)]],
        "corner": [[(4, 4, 6, 6)]], "part of edge": [[(4, 1, 5, 2)]], "apart": [[(8, 0, 9, 1)]],
        "two parts": [[(10, 10, 11, 11)], [(6, 5, 7, 5.5)]], "within": [[(4.5, 4.5, 5, 5)]], "around": [[(7.5, -0.5, 9.5, 1.5)]]}
    ring = lambda x0, y0, x1, y1: f"({x0} {y0}, {x1} {y0}, {x1} {y1}, {x0} {y1}, {x0} {y0})"
    wkt = {name: "MULTIPOLYGON (" + ", ".join("(" + ", ".join(ring(*box) for box in part) + ")" for part in parts) + ")"
           for name, parts in areas.items()}
    expected = sorted((a, b) for a in areas for b in areas if a < b and share_a_point(areas[a], areas[b]))
    assert ("a", "fills hole") in expected and ("a", "in hole") not in expected and ("a", "corner") in expected
    for cell in (0.5, 2.0, 64.0):
        found = touching_areas(areas_of(spark, list(wkt.items())), "code", cell)
        assert sorted(map(tuple, found.collect())) == expected, cell
