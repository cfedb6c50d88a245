import glob

import pytest

from blueline.session import stored, stored_result, warehouse_root


def _steps(spark):
    return set(glob.glob(warehouse_root(spark).removeprefix("file:") + "/step*"))


def test_steps_go_once_their_result_is_stored(spark):
    @stored_result
    def doubled(rows):
        return stored(rows.selectExpr("2 * id AS id"))

    @stored_result
    def summed(rows):
        return doubled(rows).union(stored(rows)).selectExpr("sum(id) AS total")

    before = stored(spark.range(5))
    known = _steps(spark)
    result = summed(before)
    assert len(_steps(spark) - known) == 1 and known <= _steps(spark)
    assert result.first().total == 30 and before.count() == 5


def test_steps_go_if_the_work_fails(spark):
    @stored_result
    def fails(rows):
        stored(rows)
        raise ValueError("stopped for the test")

    known = _steps(spark)
    with pytest.raises(ValueError):
        fails(spark.range(3))
    assert _steps(spark) == known
    again = stored(spark.range(3))
    assert again.count() == 3 and len(_steps(spark) - known) == 1
