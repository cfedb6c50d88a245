"""Each query with reference SQL equals that SQL's result, on normal and odd data."""

import pytest

from blueline.plans import jobs
from blueline.plans.oracles import oracle_queries
from tests.compare import duckdb_rows, duckdb_types, same_bag, spark_rows, type_mismatches
from tests.conftest import data_dir

ORACLES = oracle_queries()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql(spark, name, scale):
    source = data_dir(scale)
    df = getattr(jobs, name)(spark, source)
    cols, rows = spark_rows(df)
    sql_cols, sql_rows = duckdb_rows(source, ORACLES[name])
    assert cols == sql_cols
    assert type_mismatches(df.schema, duckdb_types(source, ORACLES[name])) == []
    ok, why = same_bag(rows, sql_rows)
    assert ok, why
