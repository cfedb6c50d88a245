"""Column helpers: cells, labels and period parsing."""

import datetime

from pyspark.sql import functions as F

from blueline.functions.periods import (
    quarter_label_quarter, quarter_label_year, split_year_month, to_minute, year_after_slash,
    year_ending_march, year_last_two_digits)
from blueline.functions.text import canonical_label, measure, measure_int, norm_key
from blueline.plans import vocabulary as V


def col_values(spark, values, expr, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_measure_reads_plain_numbers_only(spark):
    got = col_values(spark, [" 12 ", "3.5", "..", "", None, "1,000", "7.", ".5", "x1", "1.2.3"], measure)
    assert got == [12.0, 3.5, None, None, None, None, 7.0, 0.5, None, None]
    assert col_values(spark, ["12.9"], measure_int) == [12]


def test_fiscal_year_labels(spark):
    assert col_values(spark, ["08/09", "2008/09 1", "2015/16", "2016/17 7", None, "Total"],
                      year_after_slash) == [2009, 2009, 2016, 2017, None, None]
    assert col_values(spark, ["Apr '10 to Mar '113", "Apr '02 to Mar '03", "x"],
                      year_ending_march) == [2011, 2003, None]
    assert col_values(spark, ["Jul13-Dec13", "Jan09 - Jun09 "], year_last_two_digits) == [2013, 2009]


def test_quarter_labels(spark):
    labels = ["Q2 2015", "Total 2015", "Oct-Dec 2015", " Q1 2009"]
    assert col_values(spark, labels, quarter_label_year) == [2015, 2015, 2015, 2009]
    assert col_values(spark, labels, quarter_label_quarter) == [2, 4, 4, 1]


def test_year_month_split(spark):
    df = spark.createDataFrame([("2017-03",), ("bad",), (None,)], "x string")
    y, m = split_year_month(F.col("x"))
    assert [tuple(r) for r in df.select(y, m).collect()] == [(2017, 3), (None, None), (None, None)]


def test_to_minute_rounds_and_ignores_offset(spark):
    got = col_values(spark, ["2017-12-31T23:59:45+01:00", "2017-06-01T10:00:29Z", "garbage", None], to_minute)
    assert got == [datetime.datetime(2018, 1, 1, 0, 0), datetime.datetime(2017, 6, 1, 10, 0), None, None]


def test_canonical_force_labels(spark):
    def canon(c):
        return canonical_label(c, V.FORCE_ALIASES, V.FORCE_CONTAINS_ALIASES)
    got = col_values(spark, ["Avon & Somerset 2", "Dun Varrow ", "Kelport, City of 6", "  Elsmere 3 ",
                             "Metropolitan Aldmoor", "Pelling &Ware"], canon)
    assert got == ["Avon and Somerset", "Dun-Varrow", "City of Kelport", "Elsmere", "Greater Aldmoor",
                   "Pelling and Ware"]


def test_to_minute_impossible_dates_give_null(spark):
    got = col_values(spark, ["2017-02-30T10:00:00Z", "2017-13-01T10:00:00Z", "2016-02-29T23:59:30+00:00"], to_minute)
    assert got == [None, None, datetime.datetime(2016, 3, 1, 0, 0)]


def test_minutes_do_not_depend_on_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        rows = spark.createDataFrame([("2017-03-26T01:30:00+00:00",), ("2017-12-31T23:59:45+01:00",), ("2017-01-01T00:00:75Z",)], "t string")
        got = [r[0] for r in rows.select(to_minute("t").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2017-03-26 01:30:00", "2018-01-01 00:00:00", None]


def test_labels_ignore_all_surrounding_white_space(spark):
    rows = spark.createDataFrame([("\t Elsmere\u00a03 \n",), ("ELSMERE\t",)], "t string")
    assert [r[0] for r in rows.select(norm_key(canonical_label("t"))).collect()] == ["elsmere", "elsmere"]
