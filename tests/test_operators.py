"""Reshaping, ordered-sheet operators and surrogate keys."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from blueline.operators.keys import add_row_ids, add_surrogate_key
from blueline.operators.ordered import carry_section_header, fill_down
from blueline.operators.reshape import pivot_by_labels, unpivot_cells


def test_fill_down_runs_of_any_length(spark):
    df = spark.createDataFrame([("s", i + 1, v) for i, v in enumerate([None, 2001, None, None, 2002])],
                               "sheet_id string, row_no int, v int")
    got = [r["f"] for r in fill_down(df, F.col("v"), "f").orderBy("row_no").collect()]
    assert got == [None, 2001, 2001, 2001, 2002]


def test_fill_down_in_blocks_equals_one_window_a_sheet(spark):
    rows = [(f"s{i % 3}" if i % 4 else None, i, None if i % 7 or i < 20 else i) for i in range(300)]
    df = spark.createDataFrame(rows, "sheet_id string, row_no int, v int").repartition(4)
    whole = Window.partitionBy("sheet_id").orderBy("row_no").rowsBetween(Window.unboundedPreceding, 0)
    expected = df.withColumn("f", F.last("v", ignorenulls=True).over(whole))
    for block_rows in (1, 10, 1000):
        found = fill_down(df, F.col("v"), "f", block_rows=block_rows)
        assert found.exceptAll(expected).isEmpty() and found.count() == 300


def test_carry_section_header(spark):
    labels = ["Cannabis", "London", "Wales", "Ecstasy", "London"]
    df = spark.createDataFrame([("s", i + 1, v) for i, v in enumerate(labels)],
                               "sheet_id string, row_no int, label string")
    head = F.col("label").isin("Cannabis", "Ecstasy")
    got = [r["drug"] for r in carry_section_header(df, F.col("label"), head, "drug").orderBy("row_no").collect()]
    assert got == ["Cannabis"] * 3 + ["Ecstasy"] * 2


def test_surrogate_keys_are_consecutive_and_ordered(spark):
    df = spark.range(0, 5000, 1, 13).select((F.col("id") * 7919 % 5000).alias("k"))
    out = add_surrogate_key(df.repartition(7), ["k"]).collect()
    ids = sorted((r["id"], r["k"]) for r in out)
    assert [i for i, _ in ids] == list(range(1, 5001))
    assert [k for _, k in ids] == sorted(k for _, k in ids)
    ids2 = sorted(r["id"] for r in add_row_ids(df.repartition(5)).collect())
    assert ids2 == list(range(1, 5001))


def test_unpivot_then_pivot_round_trip(spark):
    df = spark.createDataFrame([("a", 5, None), ("b", 1, 2)], "k string, x int, y int")
    long = unpivot_cells(df, ["k"], [({"name": "x"}, F.col("x")), ({"name": "y"}, F.col("y"))])
    assert long.count() == 4
    assert unpivot_cells(df, ["k"], [({"name": "x"}, F.col("x")), ({"name": "y"}, F.col("y"))],
                         keep_nulls=False).count() == 3
    wide = pivot_by_labels(long, ["k"], F.col("name"), F.col("value"), {"x": "x", "y": "y"})
    assert sorted(tuple(r) for r in wide.collect()) == [("a", 5, None), ("b", 1, 2)]


def test_surrogate_keys_of_wide_rows_lose_none(spark):
    """Rows that fill several shuffle partitions, under Spark's default of merging small ones."""
    df = spark.range(44_000).select(F.lpad(F.col("id").cast("string"), 6, "0").alias("code"),
                                    F.repeat(F.sha2(F.col("id").cast("string"), 512), 12).alias("border"))
    out = add_surrogate_key(df.repartition(16), ["code"])
    assert out.count() == 44_000
    assert out.filter(F.col("id") != F.col("code").cast("long") + 1).count() == 0
