"""Feed cleansing and modelling edge cases."""

import datetime

from pyspark.sql import functions as F

from blueline.plans import cleanse as C
from blueline.plans import star as D
from blueline.sources.feeds import OUTCOMES, STREET, split_unquoted

STREET_COLS = ", ".join(f"{c} string" for c in STREET.names) + ", source_file string"


def street(spark, rows):
    return spark.createDataFrame(rows, STREET_COLS)


def test_unquoted_split_then_repair_recovers_the_row(spark):
    # A made-up street line whose location holds a comma, read without honouring quotes.
    line = 'a1,2017-03,X,X,-1.5,52.5,"Shop, Mall",E01,Town 001A,Drugs,Open,'
    lines = spark.createDataFrame([(line, "f.csv")], "value string, source_file string")
    raw = split_unquoted(lines, STREET.names)
    r = raw.first()
    assert r["location"] == '"Shop' and r["lsoa_code"] == ' Mall"' and r["context"] == "Open,"
    clean = C.clean_street(raw).first()
    assert (clean["lsoa_code"], clean["lsoa_name"], clean["crime_type"], clean["last_outcome"]) == \
        ("E01", "Town 001A", "Drugs", "Open")
    assert clean["point"]["lon"] == -1.5


def test_street_scope_and_location_filters(spark):
    # Made-up street rows for the test.
    base = ["x", "2017-03", "F", "F", "-1.0", "52.0", "On or near A", "E01", "N", None, "o", None, "s"]
    rows = []
    for ct in ["Burglary", None, "Drugs", " vehicle CRIME ", "Weapons"]:
        r = list(base)
        r[9] = ct
        rows.append(tuple(r))
    no_lon = list(base)
    no_lon[9], no_lon[4], no_lon[5] = "Drugs", None, None
    rows.append(tuple(no_lon))
    out = C.clean_street(street(spark, rows)).collect()
    assert sorted(r["crime_type"] for r in out) == ["Drugs", "Weapons"]
    assert all(r["year"] == 2017 and r["month"] == 3 for r in out)


def test_outcomes_repair_and_street_filter(spark):
    # Made-up outcome updates and street rows for the test.
    cols = ", ".join(f"{c} string" for c in OUTCOMES.names) + ", source_file string"
    raw = spark.createDataFrame([
        ("c1", "2017-04", "F", "F", "-1", "52", '"A', 'B"', "E01", "Town 001A,Offender fined", "s"),
        ("c1", "2017-05", "F", "F", "-1", "52", "A", "E01", "Town 001A", "Under investigation", "s"),
        ("c2", "2017-05", "F", "F", "-1", "52", "A", "E01", "Town 001A", "Under investigation", "s")], cols)
    s = street(spark, [("c1", "2017-03", "F", "F", "-1.0", "52.0", "A", "E01", "N", "Drugs", "o", None, "s")] * 2)
    out = sorted(tuple(r) for r in C.clean_outcomes(raw, C.clean_street(s)).collect())
    assert len(out) == 2
    assert out[0][6:] == ("E01", "Town 001A", "Offender fined")


def test_search_cleaning(spark):
    # Made-up stop-and-search rows.
    cols = ("search_type string, search_date string, part_of_a_policing_operation string, "
            "policing_operation string, latitude string, longitude string, gender string, age_range string, "
            "self_defined_ethnicity string, officer_defined_ethnicity string, legislation string, "
            "object_of_search string, outcome string, outcome_linked_to_object_of_search string, "
            "removal_of_more_than_just_outer_clothing string, source_file string")
    raw = spark.createDataFrame([
        ("P", "2017-12-31T23:59:45+01:00", "True", None, "52.5", "-1.5", "Male", "under 10", "e1", "e2",
         "L", "Stolen goods", "Arrest", None, None, "f"),
        ("P", "2017-01-01T00:00:00Z", None, None, None, "-1.5", None, "over 34", None, None,
         None, None, None, None, None, "f")], cols)
    out = C.clean_stop_search(raw).collect()
    assert "self_defined_ethnicity" not in out[0].asDict()
    assert out[0]["searched_at"] == datetime.datetime(2018, 1, 1, 0, 0)
    assert (out[0]["age_range"], out[0]["object_of_search"], out[0]["police_operation"]) == ("0-10", "Theft", True)
    assert out[1]["point"] is None and out[1]["age_range"] == "34+" and out[1]["police_operation"] is None


def test_archive_overlap_keeps_smallest_archive_and_repeats(spark):
    # Made-up street rows in two archives for the test.
    row = ("x", "2015-08", "F", "F", "-1", "52", "A", "E01", "N", "Drugs", "o", None)
    df = street(spark, [row + ("2015-08/2015-08/a-street.csv",), row + ("2015-08/2015-08/a-street.csv",),
                        row + ("2018-07/2015-08/a-street.csv",), row + ("2018-07/2016-01/b-street.csv",)])
    out = sorted(r["source_file"] for r in C.archive_overlap_dedup(df).collect())
    assert out == ["2015-08/2015-08/a-street.csv"] * 2 + ["2018-07/2016-01/b-street.csv"]


def test_calendar_and_crime_outcome_members(spark):
    dates = D.dim_date(spark, datetime.date(2005, 1, 1), datetime.date(2018, 10, 15))
    assert dates.count() == 166
    last = dates.orderBy(F.col("id").desc()).first()
    assert (last["year"], last["month"], last["quarter"], last["season"]) == (2018, 10, 4, "Autumn")
    co = D.dim_crime_outcome(spark).collect()
    assert len(co) == 12 and sorted(r["id"] for r in co) == list(range(1, 13))


def test_search_details_has_one_all_null_member(spark):
    rows = spark.createDataFrame([(None, None, None, None), ("a", None, "b", None), ("a", None, "b", None)],
                                 "search_type string, gender string, age_range string, legislation string")
    d = D.dim_search_details(spark, rows).orderBy("id").collect()
    assert len(d) == 2
    assert d[0]["id"] == 1 and all(d[0][c] is None for c in D.DETAIL_COLUMNS)


def test_identical_incidents_stay_separate_fact_rows(spark):
    # Made-up conformed incidents and dimension rows for the test.
    conformed = spark.createDataFrame(
        [("street", 2017, 5, "E01", "F1", "Drugs", 1, None, None, None, None)] * 2,
        "source string, year int, month int, lsoa_code string, force_code string, crime_type string, "
        "outcome_flag int, search_type string, gender string, age_range string, legislation string")
    dims = {
        "dim_date": D.dim_date(spark),
        "dim_geo": spark.createDataFrame([(1, "E01", "F1", "R1")],
                                         "id long, lsoa_code string, force_code string, region_code string"),
        "dim_crime_outcome": D.dim_crime_outcome(spark),
        "dim_search_details": D.dim_search_details(spark, conformed.select(*D.DETAIL_COLUMNS)),
        "dim_yearly_force": spark.createDataFrame([(1, 2017, "F1")], "id long, year int, force_code string"),
        "dim_yearly_region": spark.createDataFrame([(1, 2017, "R1")], "id long, year int, region_code string"),
        "dim_yearly_nation": spark.createDataFrame([(1, 2016)], "id long, year int"),
        "dim_population": spark.createDataFrame([(1, 2016, "E01")], "id long, year int, lsoa_code string"),
    }
    fact = D.resolve_fact_keys(D.number_incidents(conformed), dims).collect()
    assert sorted(r["id"] for r in fact) == [1, 2]
    assert all(r["population_id"] is None and r["yearly_nation_id"] is None for r in fact)
    assert all(r["details_id"] == 1 and r["geo_id"] == 1 and r["yearly_force_id"] == 1 for r in fact)


def test_calendar_as_of_comes_from_the_session(spark):
    from blueline.plans.pipeline import calendar_as_of
    spark.conf.set("spark.blueline.calendarAsOf", "2018-08-01")
    try:
        assert calendar_as_of(spark) == datetime.date(2018, 8, 1)
    finally:
        spark.conf.unset("spark.blueline.calendarAsOf")
    assert calendar_as_of(spark) == datetime.date(2018, 10, 15)


def test_calendar_stops_before_a_month_starting_on_the_as_of_date(spark):
    dates = D.dim_date(spark, datetime.date(2005, 1, 1), datetime.date(2018, 1, 1))
    last = dates.orderBy(F.col("id").desc()).first()
    assert (last["year"], last["month"], last["season"]) == (2017, 12, "Winter")
    assert dates.count() == 13 * 12
