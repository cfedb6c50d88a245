"""Relational operators on small hand-written frames, odd rows included."""

from pyspark.sql import functions as F

from blueline.functions.measures import coalesce_series, combine_measures
from blueline.operators import relational as R


def rows(df, *cols):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_exclude_categories_and_total_rows(spark):
    df = spark.createDataFrame([("Burglary",), (None,), ("Drugs",), (" burglary ",)], "t string")
    assert rows(R.exclude_categories(df, "t", ["Burglary"])) == [("Drugs",)]
    labels = spark.createDataFrame([("*England",), ("East ",), ("WALES",), ("North Wales",), (None,)], "l string")
    kept = R.drop_total_rows(labels, "l", exact=["East", "Wales"], prefixes=["*"])
    assert rows(kept) == [("North Wales",)]


def test_delete_where_keeps_null_tests(spark):
    df = spark.createDataFrame([("Year ending June",), (None,), ("2008/09",)], "t string")
    out = R.delete_where(df, F.col("t").startswith("Year ending"))
    assert sorted(r["t"] or "" for r in out.collect()) == ["", "2008/09"]


def test_repair_shifted_moves_left_only_when_marked(spark):
    df = spark.createDataFrame([('x"', "a", "b", "c,d"), ("x", "a", "b", "c,d")], "m string, p string, q string, r string")
    out = R.repair_shifted(df, F.col("m").endswith('"'), ["m", "p", "q"], last=F.substring_index("r", ",", 1))
    assert rows(out) == [("a", "b", "c", "c,d"), ("x", "a", "b", "c,d")]


def test_known_keys_and_constants(spark):
    # Made-up area names and keys for the test.
    right = spark.createDataFrame([("Northumbria", 1), ("City of London", 2)], "name string, id int")
    assert rows(R.with_constants(right.select("id"), {"year": 2017})) == [(1, 2017), (2, 2017)]
    assert rows(R.keep_known_keys(right, right.filter("id = 1"), ["name"]), "id") == [(1,)]


def test_windows_and_groups(spark):
    # Made-up area figures for the test.
    df = spark.createDataFrame([("West Midlands", 2017, 900), ("West Midlands", 2017, 600), ("Kent", 2017, 5)],
                               "area string, year int, v int")
    assert rows(R.partition_min(df, ["area", "year"], "v"), "v") == [(5,), (600,), (600,)]
    assert rows(R.min_by_group(df, ["area"], ["v"])) == [("Kent", 5), ("West Midlands", 600)]


def test_sets_grids_and_heads(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (2, "y")], "k int, w string")
    assert R.union_all(a, b).count() == 3
    years = spark.createDataFrame([(2016,), (2017,), (2017,)], "year int")
    forces = spark.createDataFrame([("F1",), ("F2",)], "force string")
    assert R.dense_grid([years, forces]).count() == 4
    sheet = spark.createDataFrame([(i,) for i in range(1, 30)], "row_no int")
    assert R.head_rows(sheet, 10, first_row=2).count() == 10


def test_measures(spark):
    df = spark.createDataFrame([(10, None, None, 3), (10, 2, 7, None)], "a int, b int, c int, d int")
    got = [tuple(r) for r in df.select(combine_measures("a", "b").alias("s"),
                                       coalesce_series("c", "d").alias("x")).collect()]
    assert sorted(got, key=str) == sorted([(None, 3), (12, 7)], key=str)
