"""Funnel of incidents, expected dimension members, hotspot areas and the dashboard's map."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from blueline.operators.components import connected_components
from blueline.operators.relational import count_containing
from blueline.plans import analytics as A
from blueline.plans import jobs
from blueline.plans.audit import FUNNEL_STEPS, expected_members
from blueline.plans.pipeline import pipeline_for
from tests.conftest import data_dir


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_funnel_accounts_for_every_incident(spark, scale):
    source = data_dir(scale)
    rows = jobs.incident_funnel(spark, source).collect()
    assert len({(r.source, r.year, r.month) for r in rows}) == len(rows)
    assert all(r.raw_rows >= 1 and r.clean_rows <= r.raw_rows for r in rows)
    assert all(max(r.with_date, r.with_area, r.with_population) <= r.conformed_rows <= r.located_rows for r in rows)
    total = {step: sum(r[step] for r in rows) for step in FUNNEL_STEPS}
    p, fact = pipeline_for(spark, source), jobs.fact_incidents(spark, source)
    assert total == {
        "raw_rows": p.raw("street_records").count() + p.raw("search_records").count(),
        "clean_rows": p.clean_street().count() + p.clean_stop_search().count(),
        "located_rows": p.locate_street().count() + p.locate_stop_search().count(),
        "conformed_rows": fact.count(), "with_date": fact.where("date_id IS NOT NULL").count(),
        "with_area": fact.where("geo_id IS NOT NULL").count(), "with_population": fact.where("population_id IS NOT NULL").count()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_dimensions_have_the_members_that_inputs_call_for(spark, scale):
    rows = jobs.check_dimension_rows(spark, data_dir(scale)).collect()
    assert len(rows) == 8 and all(r.rows == r.expected for r in rows), rows
    assert {r.dimension: r.expected for r in rows}["dim_date"] == 166


def test_a_build_with_a_lost_member_fails_with_its_dimension(spark):
    job = pipeline_for(spark, data_dir("sf0.001"))
    broken = job.variant(stages={"area_hierarchy": job.area_hierarchy(), "stop_search": job.clean_stop_search()})
    broken.verify_dimensions()
    broken._done["dim_search_details"] = broken.dim("dim_search_details").where("id > 1")
    with pytest.raises(ValueError, match="dim_search_details has"):
        broken.verify_dimensions()


def test_expected_members_of_empty_inputs(spark):
    empty = lambda *names: spark.createDataFrame([], ", ".join(f"{name} string" for name in names))
    found = expected_members(empty("lsoa_code", "force_code", "region_code"), {"lsoa_code": empty("lsoa_code")}, empty("lsoa_code"),
                             empty("year"), empty("search_type", "gender", "age_range", "legislation"), date(2005, 2, 1))
    assert dict(map(tuple, found.collect())) == {
        "dim_geo": 0, "dim_population": 0, "dim_date": 1, "dim_crime_outcome": 12, "dim_yearly_force": 0, "dim_yearly_region": 0,
        "dim_yearly_nation": 1, "dim_search_details": 1}


def test_labels_are_counted_in_texts(spark):
    labels = spark.createDataFrame([("ab",), ("AB",), ("b",), (None,), ("",), ("%",), ("abcd",)], "label string")
    texts = spark.createDataFrame([("xAbab",), ("b",), ("b",), (None,), ("",), ("5%",)], "text string")
    found = bag(count_containing(labels, "label", texts, "text", "n"))
    assert found == sorted([("ab", 1), ("AB", 1), ("b", 3), (None, 0), ("", 0), ("%", 1), ("abcd", 0)], key=str)


def test_components_of_long_chains_and_stars(spark):
    chain = [(f"c{i:04}", f"c{i + 1:04}") for i in range(300)]
    star = [("hub", f"s{i}") for i in range(50)] + [("x", "x")]
    found = dict(map(tuple, connected_components(spark.createDataFrame(chain + star, "a string, b string")).collect()))
    assert found == {f"c{i:04}": "c0000" for i in range(1, 301)} | {f"s{i}": "hub" for i in range(50)}


def test_hotspots_join_over_corners_but_not_over_cold_areas(spark):
    from tests.test_spatial import areas_of
    # Made-up areas: b and c touch at a corner, d is cold, e lies apart.
    box = lambda x, y: f"POLYGON (({x} {y}, {x + 1} {y}, {x + 1} {y + 1}, {x} {y + 1}, {x} {y}))"
    bounds = areas_of(spark, [("c", box(0, 0)), ("b", box(1, 1)), ("d", box(2, 2)), ("e", box(3, 3)), ("f", box(9, 9))])
    rates = [(code, 2017, n, 1000.0, float(n)) for code, n in (("b", 30), ("c", 40), ("d", 1), ("e", 50), ("f", 0))]
    rates += [("b", 2018, 10, 1000.0, 10.0), ("c", 2018, 1, 1000.0, 1.0), ("d", 2018, 9, None, None)]
    table = spark.createDataFrame(rates, "lsoa_code string, year int, incidents long, population double, rate double")
    found = bag(A.hotspot_clusters(table, bounds.withColumnRenamed("code", "lsoa_code"), 0.5, times=1.0))
    assert found == [(2017, "b", 30, 30.0, "b", 2, 70), (2017, "c", 40, 40.0, "b", 2, 70), (2017, "e", 50, 50.0, "e", 1, 50),
                     (2018, "b", 10, 10.0, "b", 1, 10)]


def test_hotspots_of_stored_tables(spark):
    source = data_dir("sf0.01")
    rows = jobs.hotspot_clusters(spark, source, times=1.5).collect()
    assert rows and len({(r.year, r.lsoa_code) for r in rows}) == len(rows)
    members = {}
    for r in rows:
        members.setdefault((r.year, r.cluster_code), []).append(r)
    for (_, code), found in members.items():
        assert code == min(r.lsoa_code for r in found)
        assert {(r.cluster_lsoas, r.cluster_incidents) for r in found} == {(len(found), sum(r.incidents for r in found))}
    assert max(map(len, members.values())) > 1


def test_map_without_filters_equals_incidents_by_area(spark):
    source = data_dir("sf0.001")
    by_area = jobs.crime_by_area(spark, source).where("year = 2016")
    for level in A.LEVELS:
        expected = by_area.where(F.col("level") == level).groupBy("area_code", "area_name").agg(F.sum("incidents"))
        assert bag(jobs.dashboard_map(spark, source, level=level, year=2016, regions=None, more_than=0)) == bag(expected)
    drugs = by_area.where("level = 'region' AND crime_type = 'Drugs' AND area_name = 'Capital'").select("area_code", "area_name", "incidents")
    assert bag(jobs.dashboard_map(spark, source, level="region", year=2016, regions=["CAPITAL"], crime_type="drugs", more_than=0)) == bag(drugs)
    with pytest.raises(ValueError):
        jobs.dashboard_map(spark, source, level="street")
