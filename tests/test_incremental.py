"""Month replacement, outcome merges and new archives in stored tables."""

from pyspark.sql import functions as F

from blueline.operators.keys import extend_keys, with_registered_keys
from blueline.plans import jobs
from blueline.plans import star as D
from blueline.plans.cleanse import archive_overlap_dedup
from blueline.plans.incremental import NATURAL_KEYS, merge_outcomes, refresh_star_schema, upsert_fact_month, write_fact
from blueline.plans.pipeline import pipeline_for
from blueline.sources.tableset import TableSet
from tests.conftest import data_dir

COLS = ("source string, year int, month int, lsoa_code string, force_code string, crime_type string, "
        "outcome_flag int, search_type string, gender string, age_range string, legislation string")


def dims(spark, conformed):
    return {
        "dim_date": D.dim_date(spark),
        "dim_geo": spark.createDataFrame([(1, "E01", "F1", "R1")],
                                         "id long, lsoa_code string, force_code string, region_code string"),
        "dim_crime_outcome": D.dim_crime_outcome(spark),
        "dim_search_details": D.dim_search_details(spark, conformed.select(*D.DETAIL_COLUMNS)),
        "dim_yearly_force": spark.createDataFrame([(1, 2017, "F1")], "id long, year int, force_code string"),
        "dim_yearly_region": spark.createDataFrame([(1, 2017, "R1")], "id long, year int, region_code string"),
        "dim_yearly_nation": spark.createDataFrame([(1, 2017)], "id long, year int"),
        "dim_population": spark.createDataFrame([(1, 2016, "E01")], "id long, year int, lsoa_code string"),
    }


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_month_upsert_replaces_only_its_month_and_is_idempotent(spark, tmp_path):
    # Made-up incidents: two identical ones in June, one in May, one search in June.
    rows = [("street", 2017, 6, "E01", "F1", "Drugs", 1, None, None, None, None)] * 2 + [
        ("street", 2017, 5, "E01", "F1", "Weapons", 0, None, None, None, None),
        ("search", 2017, 6, "E01", "F1", None, 0, "Person search", "Male", "18-24", "L")]
    conformed = spark.createDataFrame(rows, COLS)
    d = dims(spark, conformed)
    tables = TableSet(spark, str(tmp_path))
    write_fact(tables, conformed.filter("month != 6"), d)
    may = tables.read("fact").inputFiles()
    first = bag(upsert_fact_month(tables, conformed, d, 2017, 6))
    assert bag(upsert_fact_month(tables, conformed, d, 2017, 6)) == first
    t = TableSet(spark, str(tmp_path)).read("fact")
    assert {(r["month"], r["n"]) for r in t.groupBy("month").agg(F.count("*").alias("n")).collect()} == {(5, 1), (6, 3)}
    assert sorted(r["id"] for r in t.collect()) == [1, 2, 3, 4]
    assert set(may) < set(t.inputFiles())
    empty = upsert_fact_month(tables, conformed.filter("month != 6"), d, 2017, 6)
    assert {r["month"] for r in empty.collect()} == {5}


def test_outcome_merge_rewrites_only_months_with_a_changed_crime(spark, tmp_path):
    # Made-up crimes and updates for the test.
    kind = "crime_id string, last_outcome string, outcome_year int, outcome_month int, year int, month int"
    street = [("a", "open", None, None, 2017, 5), ("a", "open", None, None, 2017, 5), (None, "none", None, None, 2017, 5),
              ("b", "open", None, None, 2017, 6), ("c", None, None, None, 2017, 7)]
    feed = lambda *rows: spark.createDataFrame(rows, "crime_id string, year int, month int, outcome_type string")
    tables = TableSet(spark, str(tmp_path))
    tables.append("street", spark.createDataFrame(street, kind))
    tables.commit()
    files = lambda month: tables.read("street", [(2017, month)]).inputFiles()
    before = {month: files(month) for month in (5, 6, 7)}
    updates = feed(("a", 2017, 8, "fined"), ("a", 2017, 6, "review"), ("x", 2017, 6, "fined"), (None, 2017, 6, "fined"))
    merged = bag(merge_outcomes(tables, updates))
    assert merged == sorted([("a", "fined", 2017, 8, 2017, 5)] * 2 + street[2:], key=str)
    assert files(5) != before[5] and files(6) == before[6] and files(7) == before[7]
    assert bag(merge_outcomes(tables, updates)) == merged and tables.version == 2
    assert bag(merge_outcomes(tables, feed(("a", 2017, 7, "late")))) == merged and tables.version == 2


def test_street_merge_is_idempotent(spark):
    src = data_dir("sf0.001")
    first = bag(jobs.street_outcome_merge(spark, src))
    assert bag(jobs.street_outcome_merge(spark, src)) == first
    assert pipeline_for(spark, src).clean_street().count() == len(first)


def test_registered_keys_stay(spark):
    kind = "a string, b int"
    first = extend_keys(None, spark.createDataFrame([("x", 1), (None, 1), ("x", 1)], kind), ["a", "b"])
    assert bag(first) == [(1, None, 1), (2, "x", 1)]
    members = spark.createDataFrame([("a", 9, 0), ("x", 1, 7), ("x", None, 8)], "a string, b int, id int")
    second = extend_keys(first, members, ["a", "b"])
    assert bag(second) == [(1, None, 1), (2, "x", 1), (3, "a", 9), (4, "x", None)]
    assert bag(with_registered_keys(members, second, ["a", "b"])) == [(2, "x", 1), (3, "a", 9), (4, "x", None)]


def test_refreshed_star_schema_equals_one_built_in_one_go(spark, tmp_path):
    """Deliver some files, then all: known members keep their ids, and nothing is loaded twice."""
    job = pipeline_for(spark, data_dir("sf0.001"))
    feeds = {name: job.raw(name) for name in ("street_records", "search_records")}
    tables = TableSet(spark, str(tmp_path))
    assert refresh_star_schema(tables, job, {name: rows.where("source_file LIKE '%/2014-%'") for name, rows in feeds.items()})
    before = {name: tables.read(name).select("id", *natural) for name, natural in NATURAL_KEYS.items()}
    assert refresh_star_schema(tables, job)
    again = TableSet(spark, str(tmp_path))
    assert not refresh_star_schema(again, job) and again.version == 2
    for name, natural in NATURAL_KEYS.items():
        registry = again.read(f"keys_{name}").select("id", *natural)
        assert before[name].exceptAll(registry).isEmpty() and again.read(name).select("id", *natural).exceptAll(registry).isEmpty()
    assert again.read("dim_geo").count() > before["dim_geo"].count()  # so earlier incidents had to find their area
    whole = job.variant({name: archive_overlap_dedup(rows) for name, rows in feeds.items()})
    for name, natural in NATURAL_KEYS.items():
        assert bag(again.read(name).drop("id")) == bag(whole.dim(name).drop("id")), name

    def resolved(fact, dim):
        for key, name in whole.FACT_PARENTS.items():
            fact = fact.join(dim(name).select(F.col("id").alias(key), F.struct(*NATURAL_KEYS[name]).alias(name)), key, "left").drop(key)
        return bag(fact.drop("id").select("year", "month", *NATURAL_KEYS))
    assert resolved(again.read("fact"), again.read) == resolved(whole.fact_incidents(), whole.dim)


def test_an_older_update_never_wins(spark):
    from blueline.plans.analytics import merge_latest_outcomes
    # Made-up crimes and updates for the test.
    street = spark.createDataFrame([("a", "open"), ("b", "open"), (None, "none")], "crime_id string, last_outcome string")
    feed = lambda rows: spark.createDataFrame(rows, "crime_id string, year int, month int, outcome_type string")
    june = merge_latest_outcomes(street, feed([("a", 2017, 6, "charged")]))
    late = merge_latest_outcomes(june, feed([("a", 2017, 3, "review"), ("b", 2017, 3, "fined")]))
    assert sorted(map(tuple, late.collect()), key=str) == [
        ("a", "charged", 2017, 6), ("b", "fined", 2017, 3), (None, "none", None, None)]
