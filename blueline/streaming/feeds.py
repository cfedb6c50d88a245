"""Streaming aggregations over feed files as they arrive.

Both jobs keep their running state in a checkpointed state store, so a
restart resumes from the last committed micro-batch without losing or
double-counting rows.  Each micro-batch writes the changed keys into its
own partition of the result table (``batch_id=<n>``) with dynamic partition
overwrite, so replaying a batch after a failure rewrites the same files;
the current value of a key is the one from its highest batch.  No
watermark is set: late rows (re-issued files of earlier months) update
earlier months instead of being dropped, and the state is bounded by the
number of keys, not by the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blueline.plans.cleanse import clean_street, repair_outcomes
from blueline.sources.tables import read_if_present


def _batch_writer(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(target))
    return write


def _run(agg: DataFrame, checkpoint: str, target: str) -> None:
    query = (agg.writeStream.outputMode("update").foreachBatch(_batch_writer(target))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def current_values(spark: SparkSession, target: str, keys: list[str], values: list[str],
                   schema: T.StructType) -> DataFrame:
    """The latest value of every key across the batch partitions."""
    t = read_if_present(spark, target)
    if t is None:
        return spark.createDataFrame([], schema)
    latest = t.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col("v")[c].alias(c) for c in values])


STREET_COUNT_SCHEMA = T.StructType([
    T.StructField("force_label", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()), T.StructField("crime_type", T.StringType()),
    T.StructField("incidents", T.LongType())])


def street_counts(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str, target: str,
                  max_files_per_trigger: int = 1000) -> DataFrame:
    """Process every new street file under ``source``; return the current counts.

    Rows pass the clean-street rules; counts are per force label, month
    and crime type.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source))
    counts = (clean_street(stream).groupBy("force_label", "year", "month", "crime_type")
              .agg(F.count(F.lit(1)).alias("incidents")))
    _run(counts, checkpoint, target)
    return current_values(spark, target, ["force_label", "year", "month", "crime_type"], ["incidents"],
                          STREET_COUNT_SCHEMA)


LATEST_OUTCOME_SCHEMA = T.StructType([
    T.StructField("crime_id", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()), T.StructField("outcome_type", T.StringType())])


def latest_outcomes(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str, target: str,
                    max_files_per_trigger: int = 1000) -> DataFrame:
    """Process every new outcome file; return the latest update per crime.

    Latest is the greatest (year, month, outcome_type), a commutative
    maximum, so arrival order never changes the result.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source))
    latest = (repair_outcomes(stream).groupBy("crime_id")
              .agg(F.max(F.struct("year", "month", "outcome_type")).alias("u"))
              .select("crime_id", "u.year", "u.month", "u.outcome_type"))
    _run(latest, checkpoint, target)
    t = read_if_present(spark, target)
    if t is None:
        return spark.createDataFrame([], LATEST_OUTCOME_SCHEMA)
    best = t.groupBy("crime_id").agg(F.max(F.struct("year", "month", "outcome_type")).alias("u"))
    return best.select("crime_id", "u.year", "u.month", "u.outcome_type")
