"""CSV feed loading: quoting, code page, widths, quarantine and restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from blueline.sources.feeds import OUTCOMES, read_csv_tree, read_unquoted_tree
from blueline.sources.ingest import ingest_feed
from blueline.sources.tables import read_if_present


def q(v):
    return "" if v is None else '"' + v.replace('"', '""') + '"'


def write_feed(root, rel, rows, names, quoted=True, encoding="cp1252"):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    fmt = q if quoted else (lambda v: "" if v is None else v)
    lines = [",".join(names)] + [",".join(fmt(v) for v in r) for r in rows]
    with open(path, "wb") as fh:
        fh.write(("\r\n".join(lines) + "\r\n").encode(encoding))


def outcome_row(crime_id, location="On or near A", outcome="Offender fined"):
    # Made-up outcome update for the test.
    return (crime_id, "2017-03", "Force", "Force", "-1.5", "52.5", location, "E01", "Town 001A", outcome)


def test_quoted_commas_code_page_and_nulls(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [outcome_row("a", 'Shop, "Mall" €'), outcome_row(None), outcome_row("c", outcome="Café – done")]
    write_feed(root, "2018-07/2017-03/2017-03-x-outcomes.csv", rows, OUTCOMES.names)
    write_feed(root, "2018-07/2017-03/2017-03-x-street.csv", rows, OUTCOMES.names)
    df = read_csv_tree(spark, root, root, OUTCOMES).collect()
    assert len(df) == 3
    got = {r["crime_id"]: r for r in df}
    assert got["a"]["location"] == 'Shop, "Mall" €'
    assert got["c"]["outcome_type"] == "Café – done"
    assert None in got and got[None]["location"] == "On or near A"
    assert {r["source_file"] for r in df} == {"2018-07/2017-03/2017-03-x-outcomes.csv"}


def test_width_rules_quarantine_and_truncate(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [outcome_row("a", location="L" * 101), outcome_row("b", outcome="O" * 1001), outcome_row("c")]
    write_feed(root, "a/2017-03-x-outcomes.csv", rows, OUTCOMES.names)
    raw = ingest_feed(spark, root, OUTCOMES, out + "/raw", out + "/quarantine")
    got = {r["crime_id"]: r for r in raw.collect()}
    assert sorted(got) == ["b", "c"]
    assert len(got["b"]["outcome_type"]) == 1000
    assert [r["crime_id"] for r in spark.read.parquet(out + "/quarantine").collect()] == ["a"]


def test_restart_loads_each_file_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i in range(6):
        write_feed(root, f"2015-08/2014-0{i + 1}/f{i}-outcomes.csv",
                   [outcome_row(f"c{i}-{j}") for j in range(i + 1)], OUTCOMES.names)
    raw, quarantine = out + "/raw", out + "/quarantine"
    ingest_feed(spark, root, OUTCOMES, raw, quarantine, batch_files=2,
                stop_after=lambda sf: sf >= "2015-08/2014-04")
    first = spark.read.parquet(raw).select("source_file").distinct().count()
    assert first == 3
    ingest_feed(spark, root, OUTCOMES, raw, quarantine, batch_files=2)
    final = ingest_feed(spark, root, OUTCOMES, raw, quarantine, batch_files=2)
    counts = {r["source_file"]: r["n"] for r in final.groupBy("source_file").agg(F.count("*").alias("n")).collect()}
    assert counts == {f"2015-08/2014-0{i + 1}/f{i}-outcomes.csv": i + 1 for i in range(6)}


def test_unquoted_reading_shifts_fields(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [outcome_row("a", location='"Shop, Mall"'), outcome_row("b")]
    write_feed(root, "x/y-outcomes.csv", rows, OUTCOMES.names, quoted=False)
    got = {r["crime_id"]: r for r in read_unquoted_tree(spark, root, OUTCOMES).collect()}
    assert tuple(got["b"][c] for c in OUTCOMES.names) == outcome_row("b")
    assert got["a"]["location"] == '"Shop' and got["a"]["lsoa_code"] == ' Mall"'
    assert got["a"]["outcome_type"] == "Town 001A,Offender fined"


def test_rejected_files_and_encoded_folders_load_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/in put"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_feed(root, "a b+c/2017-03-x-outcomes.csv", [outcome_row("a", location="L" * 101)], OUTCOMES.names)
    ingest_feed(spark, root, OUTCOMES, out + "/raw", out + "/quarantine")
    write_feed(root, "a b+c/2017-04-x-outcomes.csv", [outcome_row("b")], OUTCOMES.names)
    for _ in range(2):
        raw = ingest_feed(spark, root, OUTCOMES, out + "/raw", out + "/quarantine")
    assert [(r["crime_id"], r["source_file"]) for r in raw.collect()] == [("b", "a b+c/2017-04-x-outcomes.csv")]
    assert spark.read.parquet(out + "/quarantine").count() == 1


def test_an_unfinished_batch_is_repeated_with_its_files(spark):
    root, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    write_feed(root, "x/1-outcomes.csv", [outcome_row("a")], OUTCOMES.names)
    raw = ingest_feed(spark, root, OUTCOMES, out + "/raw", out + "/quarantine")
    record = spark.read.parquet(out + "/raw_files").filter("NOT loaded")
    other = out + "/second"  # as a run leaves it that stops between writing the rows and marking the batch
    record.write.partitionBy("load_batch", "loaded").parquet(other + "_files")
    spark.read.parquet(out + "/raw").write.partitionBy("load_batch").parquet(other)
    write_feed(root, "x/2-outcomes.csv", [outcome_row("b")], OUTCOMES.names)
    raw = ingest_feed(spark, root, OUTCOMES, other, out + "/quarantine")
    assert sorted(r["crime_id"] for r in raw.collect()) == ["a", "b"]


def test_an_unreadable_table_is_not_taken_for_a_new_one(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    assert read_if_present(spark, path) is None
    os.makedirs(path)
    with open(path + "/part-0.parquet", "w") as file:
        file.write("damaged on purpose for the test")
    with pytest.raises(Exception):
        read_if_present(spark, path)


def test_short_unquoted_lines_leave_columns_empty(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_feed(root, "x/y-outcomes.csv", [("only", "2017-03", "Café €")], OUTCOMES.names, quoted=False)
    row = read_unquoted_tree(spark, root, OUTCOMES).first()
    assert (row["crime_id"], row["reported_by"], row["outcome_type"]) == ("only", "Café €", None)


def test_the_first_unquoted_line_is_a_heading_whatever_it_says(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    heading = [name.replace("_", " ").title() for name in OUTCOMES.names]  # as published files write it
    for k in range(3):
        write_feed(root, f"x/{k}-outcomes.csv", [outcome_row(f"{k}{i}") for i in range(2)], heading, quoted=False)
    rows = read_unquoted_tree(spark, root, OUTCOMES).collect()
    assert sorted(r["crime_id"] for r in rows) == ["00", "01", "10", "11", "20", "21"]
