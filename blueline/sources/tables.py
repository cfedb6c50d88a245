"""The raw input tables of one data set, stored as one Parquet file or folder each."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "street_records", "outcome_records", "search_records", "force_shapes", "lsoa_shapes",
    "lsoa_lookup", "deprivation_england", "lsoa_population", "sheet_grid",
    "crime_type_map", "outcome_map",
)


def read_table(spark: SparkSession, source_dir: str, name: str, columns=None) -> DataFrame:
    """Scan a stored table, whole or projected (the projection reaches the scan)."""
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def literal_table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A small table of constants; NULL allowed."""
    return spark.createDataFrame(rows, schema)


def read_if_present(spark: SparkSession, path: str, **options: str) -> DataFrame | None:
    """A stored Parquet table, or None where nothing has been written yet.

    Only a missing or empty folder counts as no table; any other failure to
    read raises, so that nobody mistakes an unreadable table for a new one.
    """
    try:
        return spark.read.options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
