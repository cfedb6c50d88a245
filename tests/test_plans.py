"""Physical plans of the incident-sized stages: JVM-side, no cartesian products,
no incident shuffle for dimension keys, and results that do not depend on partitioning."""

from pyspark.sql import functions as F

from blueline.plans import analytics as A
from blueline.plans import cleanse as C
from blueline.plans import locate as L
from blueline.plans import star as D
from blueline.plans.pipeline import Pipeline
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_incident_plans_stay_jvm_side_without_cartesian_products(spark):
    p = Pipeline(spark, data_dir("sf0.001"))
    idx, cell = p.force_index()
    located = L.locate_street(p.clean_street(), idx, cell)
    p.warm_model()
    fact = D.resolve_fact_keys(D.number_incidents(p.conform_incidents()), p.dims())
    cells = A.fact_cells(p.fact_incidents(), p.dim("dim_geo"), p.dim("dim_date"), p.dim("dim_crime_outcome"))
    for df in (C.clean_street(p.raw("street_records")), located, fact, cells):
        text = plan_text(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in text, bad


def test_fact_keys_never_shuffle_the_incidents(spark):
    p = Pipeline(spark, data_dir("sf0.001"))
    p.warm_model()
    fact = D.resolve_fact_keys(D.number_incidents(p.conform_incidents()), p.dims())
    text = plan_text(fact)
    assert "SortMergeJoin" not in text
    assert fact.count() == p.conform_incidents().count()


def test_cleansing_does_not_depend_on_partitioning(spark):
    raw = Pipeline(spark, data_dir("odd")).raw("street_records")
    a = sorted(map(tuple, C.clean_street(raw).drop("point").collect()), key=str)
    b = sorted(map(tuple, C.clean_street(raw.repartition(7, F.col("month"))).drop("point").collect()), key=str)
    assert a == b


def test_street_scan_is_pruned_and_filtered(spark):
    raw = Pipeline(spark, data_dir("sf0.001")).raw("street_records")
    plan = C.clean_street(raw)._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(longitude)" in plan
    # Columns the job never uses are not read from the files.
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "reported_by" not in scan and "location" not in scan
