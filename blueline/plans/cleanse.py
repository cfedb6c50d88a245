"""Cleansing of the three incident feeds.

Some feed lines were split on an unquoted comma inside ``location``: the
fields after it sit one place to the right, ``lsoa_code`` ends with a double
quote and the last field holds two values.  The repair is a single
projection that moves every later column back, so it costs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blueline.functions.geometry import with_point
from blueline.functions.periods import split_year_month, to_minute
from blueline.functions.text import nullif_empty, recode
from blueline.operators.relational import exclude_categories, repair_shifted
from blueline.plans import vocabulary as V


def _shifted(lsoa_code: Column) -> Column:
    return F.coalesce(F.trim(lsoa_code).endswith('"'), F.lit(False))


def clean_street(raw: DataFrame, excluded_types=V.STREET_EXCLUDED_TYPES) -> DataFrame:
    """Repair shifted rows, split the month, keep in-scope located crimes, add a point."""
    repaired = repair_shifted(
        raw, _shifted(F.col("lsoa_code")),
        ["lsoa_code", "lsoa_name", "crime_type", "last_outcome_category"],
        last=nullif_empty(F.substring_index(F.col("context"), ",", 1)))
    located = repaired.filter(F.col("longitude").isNotNull())
    in_scope = exclude_categories(located, "crime_type", excluded_types)
    year, month = split_year_month(F.col("month"))
    lon = F.col("longitude").try_cast("double")
    lat = F.col("latitude").try_cast("double")
    return in_scope.select(
        F.col("crime_id"), year.alias("year"), month.alias("month"),
        F.col("falls_within").alias("force_label"), lon.alias("longitude"), lat.alias("latitude"),
        "lsoa_code", "lsoa_name", "crime_type", F.col("last_outcome_category").alias("last_outcome"),
        with_point(lon, lat).alias("point"), F.col("source_file"))


def clean_stop_search(raw: DataFrame) -> DataFrame:
    """Type the search rows, round times to the minute, recode, drop ethnicity."""
    lon = F.col("longitude").try_cast("double")
    lat = F.col("latitude").try_cast("double")
    op = F.col("part_of_a_policing_operation")
    return raw.select(
        lon.alias("longitude"), lat.alias("latitude"), with_point(lon, lat).alias("point"),
        F.col("search_type"), to_minute(F.col("search_date")).alias("searched_at"),
        F.when(op == "True", True).when(op == "False", False).alias("police_operation"),
        F.col("gender"), recode("age_range", V.AGE_RANGE_RECODE).alias("age_range"),
        F.col("legislation"),
        recode("object_of_search", V.SEARCH_OBJECT_GROUPS).alias("object_of_search"),
        F.col("outcome"), F.col("source_file"))


def repair_outcomes(raw: DataFrame) -> DataFrame:
    """Repair shifted outcome rows and split the month (no street filter)."""
    shifted = _shifted(F.col("lsoa_code"))
    ot = F.col("outcome_type")
    has_comma = F.instr(ot, ",") > 0
    before = F.when(has_comma, F.substring_index(ot, ",", 1)).otherwise(ot)
    after = F.when(has_comma, F.expr("substr(outcome_type, instr(outcome_type, ',') + 1)"))
    year, month = split_year_month(F.col("month"))
    return raw.select(
        F.col("crime_id"), year.alias("year"), month.alias("month"),
        F.col("falls_within").alias("force_label"),
        F.col("longitude").try_cast("double").alias("longitude"),
        F.col("latitude").try_cast("double").alias("latitude"),
        F.when(shifted, F.col("lsoa_name")).otherwise(F.col("lsoa_code")).alias("lsoa_code"),
        F.when(shifted, before).otherwise(F.col("lsoa_name")).alias("lsoa_name"),
        F.when(shifted, after).otherwise(ot).alias("outcome_type"))


def clean_outcomes(raw: DataFrame, street: DataFrame) -> DataFrame:
    """Repaired outcome updates whose crime appears among clean street rows.

    A semi-join: each update is kept once however many street rows share
    its crime ID, and no street column is carried.
    """
    ids = street.select("crime_id").filter(F.col("crime_id").isNotNull())
    return repair_outcomes(raw).join(ids, "crime_id", "left_semi")


def relative_file(source_file: str = "source_file") -> Column:
    """A feed file's path within its archive: what follows the first ``/``."""
    return F.expr(f"substr({source_file}, length(substring_index({source_file}, '/', 1)) + 2)")


def archive_overlap_dedup(raw: DataFrame) -> DataFrame:
    """Keep one archive's copy of every file delivered in several archives.

    Only the per-file table (one row per file and archive) is aggregated;
    incident rows are filtered by a join against it, so repeated incidents
    of a kept file all stay.
    """
    archive = F.substring_index(F.col("source_file"), "/", 1)
    tagged = raw.withColumn("__archive", archive).withColumn("__rel", relative_file())
    keep = (tagged.groupBy("__rel").agg(F.min("__archive").alias("__archive")))
    return tagged.join(keep, ["__rel", "__archive"], "left_semi").select(*raw.columns)
