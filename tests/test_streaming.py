"""Streaming aggregations equal their batch versions across restarts."""

import tempfile

from pyspark.sql import functions as F

from blueline.plans.cleanse import clean_street, repair_outcomes
from blueline.sources.tables import read_table
from blueline.streaming.feeds import latest_outcomes, street_counts
from tests.conftest import data_dir


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def feed_in_two_parts(spark, table, run):
    src = scratch()
    table.filter(F.col("source_file") < "2015-08/2014").write.mode("append").parquet(src)
    run(src)
    table.filter(F.col("source_file") >= "2015-08/2014").write.mode("append").parquet(src)
    run(src)
    return run(src)


def test_street_counts_equal_batch_counts(spark):
    table = read_table(spark, data_dir("sf0.001"), "street_records")
    ck, target = scratch(), scratch()
    got = feed_in_two_parts(spark, table, lambda s: street_counts(spark, s, table.schema, ck, target))
    batch = (clean_street(table).groupBy("force_label", "year", "month", "crime_type")
             .agg(F.count("*").alias("incidents")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))


def test_latest_outcome_is_order_independent(spark):
    table = read_table(spark, data_dir("sf0.001"), "outcome_records")
    ck, target = scratch(), scratch()
    got = feed_in_two_parts(spark, table, lambda s: latest_outcomes(spark, s, table.schema, ck, target))
    batch = (repair_outcomes(table).groupBy("crime_id")
             .agg(F.max(F.struct("year", "month", "outcome_type")).alias("u"))
             .select("crime_id", "u.*"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))
