"""Tables that change together and month by month."""

import pytest
from pyspark.errors import AnalysisException

from blueline.sources.tableset import TableSet


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def months(spark):
    return lambda *data: spark.createDataFrame(data, "year int, v string, month int")


def test_changes_are_seen_together_after_the_commit(spark, tmp_path, months):
    tables = TableSet(spark, str(tmp_path))
    tables.write("names", spark.createDataFrame([("a", 1)], "name string, n int"))
    tables.append("rows", months((2017, "x", 1), (2017, "y", 2), (None, "z", None)))
    assert "names" not in TableSet(spark, str(tmp_path)) and "names" in tables
    assert tables.commit() == 1
    again = TableSet(spark, str(tmp_path))
    assert rows(again.read("rows")) == [(2017, "x", 1), (2017, "y", 2), (None, "z", None)]
    assert rows(again.read("names")) == [("a", 1)]
    assert again.months("rows") == {(2017, 1), (2017, 2), (None, None)}


def test_only_the_given_months_change_and_may_become_empty(spark, tmp_path, months):
    tables = TableSet(spark, str(tmp_path))
    tables.append("rows", months((2017, "x", 1), (2017, "y", 2), (2018, "z", 1)))
    tables.commit()
    before = set(tables.read("rows", [(2018, 1)]).inputFiles())
    tables.write_months("rows", months((2017, "new", 2)), [(2017, 1), (2017, 2)])
    assert rows(tables.read("rows")) == [(2017, "new", 2), (2018, "z", 1)]
    assert before < set(tables.read("rows").inputFiles())
    tables.write_months("rows", months(), [(2017, 2), (2018, 1)])
    assert rows(tables.read("rows")) == [] and tables.read("rows").columns == ["year", "v", "month"]
    tables.append("rows", months((2017, "late", 2)))
    tables.append("rows", months((2017, "later", 2)))
    tables.commit()
    assert rows(TableSet(spark, str(tmp_path)).read("rows")) == [(2017, "late", 2), (2017, "later", 2)]
    assert rows(TableSet(spark, str(tmp_path), version=1).read("rows")) == [(2017, "x", 1), (2017, "y", 2), (2018, "z", 1)]


def test_a_second_writer_cannot_overwrite_a_commit(spark, tmp_path, months):
    first, second = TableSet(spark, str(tmp_path)), TableSet(spark, str(tmp_path))
    first.append("rows", months((2017, "x", 1)))
    second.append("rows", months((2017, "y", 1)))
    first.commit()
    with pytest.raises(AnalysisException):
        second.commit()
    assert rows(TableSet(spark, str(tmp_path)).read("rows")) == [(2017, "x", 1)]
    with pytest.raises(ValueError):
        TableSet(spark, str(tmp_path), version=7)
