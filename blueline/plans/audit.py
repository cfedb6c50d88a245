"""What a build should hold, counted apart from it: incidents per step and members per dimension."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blueline.functions.periods import split_year_month, to_minute
from blueline.plans import vocabulary as V
from blueline.plans.star import DETAIL_COLUMNS

#: Fact keys whose absence hides an incident from the analyses by time, area and population.
_TRACED_KEYS = {"with_date": "date_id", "with_area": "geo_id", "with_population": "population_id"}
FUNNEL_STEPS = ("raw_rows", "clean_rows", "located_rows", "conformed_rows", *_TRACED_KEYS)


def incident_funnel(steps: dict[str, DataFrame], fact: DataFrame) -> DataFrame:
    """How many incidents of each feed and month every step from raw rows to fact keys keeps.

    ``steps`` holds the tables of both feeds as ``street_raw``, ``search_clean``
    and so on.  Every step is counted on its own table, so a row that one step
    drops stays in the counts before it.
    """
    def months(feed: str, step: str) -> DataFrame:
        table = steps[f"{feed}_{step}"]
        if feed == "street":
            year, month = split_year_month(F.col("month")) if step == "raw" else (F.col("year"), F.col("month"))
        else:
            time = to_minute(F.col("search_date")) if step == "raw" else F.col("searched_at")
            year, month = F.year(time), F.month(time)
        counted = table.select(F.lit(feed).alias("source"), year.alias("year"), month.alias("month")).groupBy("source", "year", "month")
        return counted.agg(F.count(F.lit(1)).alias(f"{step}_rows"))

    by_fact = fact.groupBy("source", "year", "month").agg(
        F.count(F.lit(1)).alias("conformed_rows"), *(F.count(key).alias(name) for name, key in _TRACED_KEYS.items()))
    counts = [months(feed, step) for feed in ("street", "search") for step in ("raw", "clean", "located")] + [by_fact]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
    return (every.groupBy("source", "year", "month")
            .agg(*(F.coalesce(F.sum(step), F.lit(0)).alias(step) for step in FUNNEL_STEPS)))


def expected_members(hierarchy: DataFrame, boundaries: dict[str, DataFrame], deprivation: DataFrame, population: DataFrame,
                     searches: DataFrame, as_of: date) -> DataFrame:
    """``dimension`` and ``expected``: how many members the inputs call for, without a look at the stored dimensions.

    ``boundaries`` holds the areas with a polygon by their key,
    ``lsoa_code`` and ``force_code``; ``deprivation`` has ``lsoa_code``.
    """
    areas = hierarchy.join(deprivation, "lsoa_code", "left_semi")
    for key, table in boundaries.items():
        areas = areas.join(table, key, "left_semi")
    count = areas.agg(*(F.count_distinct(f"{level}_code").alias(level) for level in ("lsoa", "force", "region")))
    months = (as_of.year - V.CALENDAR_START.year) * 12 + as_of.month - V.CALENDAR_START.month + (as_of.day > 1)
    last = V.CALENDAR_START.year + (months - 1) // 12
    years = lambda first, end: F.lit(max(0, end - first + 1)).cast("long")
    listed = [("dim_geo", F.col("lsoa")), ("dim_date", F.lit(months).cast("long")),
              ("dim_crime_outcome", F.lit(len(V.TARGET_CRIME_TYPES) * len(V.OUTCOME_FLAGS)).cast("long")),
              ("dim_yearly_force", F.col("force") * years(2009, last)),
              ("dim_yearly_region", F.col("region") * years(V.CALENDAR_START.year, last)),
              ("dim_yearly_nation", years(V.CALENDAR_START.year, min(last, 2017)))]
    fixed = count.select(F.inline(F.array(*(F.struct(F.lit(name).alias("dimension"), n.alias("expected")) for name, n in listed))))
    details = searches.select(*DETAIL_COLUMNS).distinct()
    unknown = F.max(F.forall(F.array(*DETAIL_COLUMNS), lambda value: value.isNull()).cast("int"))
    members = details.agg((F.count(F.lit(1)) + 1 - F.coalesce(unknown, F.lit(0))).alias("expected"))
    return (fixed.union(population.agg(F.lit("dim_population"), F.count(F.lit(1))))
            .union(members.select(F.lit("dim_search_details"), "expected")))
