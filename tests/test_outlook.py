"""Near repeats, the yearly forecast, the dashboard's flat table and feed profiles."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from blueline.operators.checks import profile_columns
from blueline.operators.spatial import near_places
from blueline.plans import jobs
from blueline.plans import outlook as O
from blueline.plans.pipeline import pipeline_for
from tests.conftest import data_dir


def test_places_meet_over_the_date_line_and_at_the_pole(spark):
    places = [(179.999, 0.0), (-179.999, 0.0), (0.0, 90.0), (120.0, 89.999), (10.0, 50.0), (10.0, 50.01)]
    table = spark.createDataFrame(places, "longitude double, latitude double")
    found = {((r[0], r[1]), (r[2], r[3])) for r in near_places(table, 500.0).collect()}
    twins = [(places[0], places[1]), (places[2], places[3])]
    assert found == {(p, p) for p in places} | set(twins) | {(b, a) for a, b in twins}
    assert near_places(table, 0.0).count() == len(places)


def test_repeats_are_counted_once_and_by_months_between(spark):
    # Made-up crimes: three at one point, one 100 m away, one far away, one without a month, and a repeated row.
    rows = [("a", 2017, 1, 0.0), ("a", 2017, 1, 0.0), ("b", 2017, 1, 0.0), ("c", 2017, 3, 0.0), ("d", 2018, 1, 0.0009),
            ("e", 2017, 3, 1.0), ("f", None, None, 0.0)]
    street = spark.createDataFrame([(i, "drugs ", y, m, 0.0, lat, lat) for i, y, m, lat in rows],
                                   "crime_id string, crime_type string, year int, month int, longitude double, latitude double, point double")
    types = spark.createDataFrame([("Drugs", "Drugs"), ("Other", "NULL")], "og string, crime_type string")
    found = {r.months_apart: r for r in O.near_repeat_crimes(street, types).collect()}
    assert {gap: r.near_pairs for gap, r in found.items() if r.near_pairs} == {0: 1, 2: 2, 10: 1, 12: 2}
    assert sorted(found) == list(range(13)) and found[1].ratio is None
    assert found[2].expected_pairs == pytest.approx(10 * 4 / 15)  # a-c, a-e, b-c, b-e among 15 pairs, 10 of them near
    assert O.near_repeat_crimes(street.limit(0), types).count() == 0


def test_pairs_of_crowded_crimes_are_not_stored(spark, monkeypatch):
    # Made-up crimes, all within 100 m: 40 months with 10 each, every one at a point of its own.
    rows = [(str(k), "drugs", 2011 + k // 120, k // 10 % 12 + 1, k * 1e-6, 50.0, 1.0) for k in range(400)]
    street = spark.createDataFrame(rows, "crime_id string, crime_type string, year int, month int, longitude double, latitude double, point double")
    types = spark.createDataFrame([("Drugs", "Drugs")], "og string, crime_type string")
    sizes, stored = [], O.stored
    monkeypatch.setattr(O, "stored", lambda df: sizes.append(df.count()) or stored(df))
    found = {r.months_apart: r.near_pairs for r in O.near_repeat_crimes(street, types).collect()}
    assert found == {0: 40 * 45, **{gap: 100 * (40 - gap) for gap in range(1, 13)}}
    assert max(sizes) <= len(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_beats_last_years_figures(spark, scale):
    source, start = data_dir(scale), date(2017, 8, 1)
    rows = jobs.lsoa_crime_forecast(spark, source, start).collect()
    p = pipeline_for(spark, source)
    known = {(r.lsoa_code, r.year, r.month): r.n for r in p.cells().groupBy("lsoa_code", "year", "month").agg(F.sum("n").alias("n")).collect()}
    assert len(rows) == 12 * p.dim("dim_geo").count() == len({(r.lsoa_code, r.year, r.month) for r in rows})
    assert all(r.forecast >= 0 and r.incidents == known.get((r.lsoa_code, r.year, r.month), 0) for r in rows)
    assert {(r.year, r.month) for r in rows} == {(2017, m) for m in range(8, 13)} | {(2018, m) for m in range(1, 8)}
    error = sum((r.forecast - r.incidents) ** 2 for r in rows)
    assert error <= 0.75 * sum((known.get((r.lsoa_code, r.year - 1, r.month), 0) - r.incidents) ** 2 for r in rows)


def test_forecast_ignores_later_incidents(spark):
    p, start = pipeline_for(spark, data_dir("sf0.001")), date(2016, 3, 1)
    forecast = lambda cells: {tuple(r) for r in O.lsoa_crime_forecast(cells, p.dim("dim_geo"), start).drop("incidents").collect()}
    before = p.cells().where("year * 12 + month < 2016 * 12 + 3")
    assert forecast(p.cells()) == forecast(before)
    assert {r[-1] for r in forecast(before.limit(0))} == {0.0}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_flat_table_holds_every_incident(spark, scale):
    source = data_dir(scale)
    flat = jobs.dashboard_extract(spark, source)
    keys = [c for c in flat.columns if c not in ("lsoa_name", "force_name", "region_name", "domain", "incidents")]
    assert flat.count() == flat.select(keys).distinct().count()
    assert flat.agg(F.sum("incidents")).first()[0] == jobs.fact_incidents(spark, source).count()
    areas = (flat.where("year IS NOT NULL AND lsoa_code IS NOT NULL").groupBy("lsoa_code", "year", "crime_type").agg(F.sum("incidents")))
    expected = jobs.crime_by_area(spark, source).where("level = 'lsoa'").select("area_code", "year", "crime_type", "incidents")
    assert {tuple(r) for r in areas.collect()} == {tuple(r) for r in expected.collect()}


def test_profile_of_empty_and_missing_values(spark):
    table = spark.createDataFrame([("b", None), ("", None), ("é", None), ("b", None), ("é", None), (None, None)], "`a.b` string, c string")
    found = {r.column_name: tuple(r)[1:] for r in profile_columns(table).collect()}
    assert found == {"a.b": (6, 1, 3, 0, 1, "b", 2), "c": (6, 6, 0, None, None, None, 0)}
    assert {tuple(r)[1:] for r in profile_columns(table.limit(0)).collect()} == {(0, 0, 0, None, None, None, 0)}
