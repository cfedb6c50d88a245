"""What past incidents say about the next ones: repeats close by, and a forecast for each area."""

from __future__ import annotations

from collections import Counter
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blueline.operators.spatial import near_places
from blueline.plans.star import target_crime_types
from blueline.session import stored, stored_result

#: The longest gap between two crimes, in months, that is reported.
LONGEST_GAP = 12
#: Years of incidents that a forecast looks back on.
YEARS_BACK = 3


def _pairs_by_gap(months: DataFrame) -> DataFrame:
    """Pairs of incidents per crime type and months between them; ``months`` holds ``n`` incidents per type and month."""
    later = (months.withColumn("months_apart", F.explode(F.sequence(F.lit(0), F.lit(LONGEST_GAP))))
             .withColumn("month_no", F.col("month_no") + F.col("months_apart")))
    both = F.sum(F.col("n") * F.col("m"))
    once = F.when(F.col("months_apart") == 0, F.shiftright(both - F.sum("n"), 1)).otherwise(both)
    return (later.join(months.withColumnRenamed("n", "m"), ["crime_type", "month_no"])
            .groupBy("crime_type", "months_apart").agg(once.alias("pairs")))


def _count_by_gap(rows: dict[str, np.ndarray], first: np.ndarray, second: np.ndarray) -> dict[str, np.ndarray]:
    """Pairs of incidents by the months from the first to the second; all others come one after ``LONGEST_GAP``."""
    later = rows["month_no"][second] - rows["month_no"][first]
    gap = np.where((later >= 0) & (later <= LONGEST_GAP), later, LONGEST_GAP + 1).astype(np.int64)
    pairs = rows["n"][first] * (rows["n"][second] - (first == second))
    return {"months_apart": np.arange(LONGEST_GAP + 2, dtype=np.int32),
            "both": np.bincount(gap, pairs, LONGEST_GAP + 2).astype(np.int64)}


@stored_result
def near_repeat_crimes(street: DataFrame, crime_map: DataFrame, metres: float = 500.0) -> DataFrame:
    """Pairs of crimes of one type close to each other, by the months between them, beside what chance gives.

    Published points are shared by many crimes, so crimes are first counted
    per point and month.  Pairs of such counts are added up where they are
    found and never stored, since their number grows with the density of
    crimes.  The expected number spreads a type's near pairs over the gaps as
    all its pairs are spread, so a ratio above 1 at short gaps means that
    crimes draw further ones.  Crimes without a month count in a type's totals
    only.
    """
    place = ["longitude", "latitude"]
    crimes = (target_crime_types(street.where("point IS NOT NULL"), crime_map)
              .select("crime_id", "crime_type", "year", "month", *place).distinct())
    counts = stored(crimes.groupBy("crime_type", *place, (F.col("year") * 12 + F.col("month")).alias("month_no"))
                    .agg(F.count(F.lit(1)).alias("n")))
    near = stored(near_places(counts, metres, ["crime_type"], _count_by_gap, "months_apart int, both long")
                  .groupBy("crime_type", "months_apart").agg(F.sum("both").alias("both")))

    months = stored(counts.groupBy("crime_type", "month_no").agg(F.sum("n").alias("n")))
    totals = (months.groupBy("crime_type").agg(F.sum("n").alias("crimes")).where("crimes >= 2")
              .join(near.groupBy("crime_type").agg(F.sum("both").alias("both")), "crime_type")
              .select("crime_type", F.shiftright("both", 1).alias("near_total"),
                      F.shiftright(F.col("crimes") * (F.col("crimes") - 1), 1).alias("total"),
                      F.explode(F.sequence(F.lit(0), F.lit(LONGEST_GAP))).alias("months_apart")))
    found = near.select("crime_type", "months_apart",
                        F.when(F.col("months_apart") == 0, F.shiftright("both", 1)).otherwise(F.col("both")).alias("near_pairs"))
    key = ["crime_type", "months_apart"]
    expected = F.col("near_total").cast("double") * F.coalesce("pairs", F.lit(0)) / F.col("total")
    return (totals.join(found, key, "left").join(_pairs_by_gap(months), key, "left")
            .select(*key, F.coalesce("near_pairs", F.lit(0)).alias("near_pairs"), expected.alias("expected_pairs"))
            .withColumn("ratio", F.when(F.col("expected_pairs") > 0, F.col("near_pairs") / F.col("expected_pairs"))))


def lsoa_crime_forecast(cells: DataFrame, geo: DataFrame, start: date = date(2017, 8, 1)) -> DataFrame:
    """Expected incidents of each LSOA in the twelve months from ``start``, beside those that came.

    Only incidents of the three years before ``start`` are used.  An LSOA's
    share of them is drawn towards the average LSOA, the more so the less the
    LSOAs differ beyond chance (a gamma-Poisson model); the last year gives
    the level and all three the season.  Without earlier incidents the
    forecast is 0.
    """
    first = start.year * 12 + start.month - 1  # months since year 0
    monthly = (cells.groupBy("lsoa_code", (F.col("year") * 12 + F.col("month") - 1).alias("month_no"))
               .agg(F.sum("n").alias("incidents")))
    past = monthly.where(F.col("month_no").between(first - 12 * YEARS_BACK, first - 1))
    areas = (geo.select("lsoa_code").join(past.groupBy("lsoa_code").agg(F.sum("incidents").alias("past")), "lsoa_code", "left")
             .fillna(0, ["past"]))

    # One row, and one per month of the three years, reach the driver.
    mean, variance = areas.agg(F.avg("past"), F.var_pop("past")).first()
    by_month = dict(past.groupBy("month_no").agg(F.sum("incidents")).collect())
    season = Counter()
    for month, incidents in by_month.items():
        season[month % 12] += incidents
    total, last_year = sum(by_month.values()), sum(n for month, n in by_month.items() if month >= first - 12)
    if not total:
        expected = F.lit(0.0)
    elif variance > mean:
        prior = mean * mean / (variance - mean)
        expected = (F.col("past") + prior) * (mean / (mean + prior))
    else:
        expected = F.lit(mean)
    months = F.array(*(F.struct(F.lit(month).alias("month_no"), F.lit(last_year * season[month % 12] / max(total, 1) ** 2).alias("part"))
                       for month in range(first, first + 12)))
    rows = areas.select("lsoa_code", expected.alias("expected"), F.explode(months).alias("m")).select("lsoa_code", "expected", "m.*")
    return rows.join(monthly, ["lsoa_code", "month_no"], "left").select(
        "lsoa_code", F.floor(F.col("month_no") / 12).cast("int").alias("year"), (F.col("month_no") % 12 + 1).cast("int").alias("month"),
        F.coalesce("incidents", F.lit(0)).alias("incidents"), (F.col("expected") * F.col("part")).alias("forecast"))
