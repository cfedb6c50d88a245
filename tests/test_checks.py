"""Integrity checks return exactly the violations."""

from blueline.operators.checks import check_foreign_keys, check_unique


def test_check_unique_reports_null_and_repeated_keys(spark):
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "e")], "id long, v string")
    got = sorted(((r["dimension"], r["id"], r["rows"]) for r in check_unique(dim, "id", "dim_x").collect()), key=str)
    assert got == sorted([("dim_x", 2, 2), ("dim_x", None, 2)], key=str)
    clean = spark.createDataFrame([(1,), (2,)], "id long")
    assert check_unique(clean, "id", "dim_y").count() == 0


def test_check_foreign_keys_counts_orphans_and_allows_nulls(spark):
    fact = spark.createDataFrame([(1, 10), (1, None), (7, 10), (7, 11), (None, 12)], "a_id long, b_id long")
    a = spark.createDataFrame([(1,), (2,)], "id long")
    b = spark.createDataFrame([(10,), (11,)], "id long")
    got = sorted(tuple(r) for r in check_foreign_keys(fact, {"a_id": a, "b_id": b}).collect())
    assert got == [("a_id", 7, 2), ("b_id", 12, 1)]
