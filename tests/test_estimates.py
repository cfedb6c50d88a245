"""Approximate and fitted queries checked against exact computations."""

import numpy as np
from pyspark.sql import functions as F

from blueline.plans import jobs
from blueline.plans.star import RANK_COLUMNS
from tests.conftest import data_dir


def test_distinct_crime_estimates_within_five_percent(spark):
    src = data_dir("sf0.01")
    est = {(r["force_label"], r["year"]): r["distinct_crimes"] for r in jobs.approx_distinct_crimes(spark, src).collect()}
    raw = jobs._p(spark, src).raw("street_records").filter(F.col("crime_id").isNotNull())
    exact = (raw.groupBy(F.col("falls_within").alias("f"), F.substring("month", 1, 4).cast("int").alias("y"))
             .agg(F.countDistinct("crime_id").alias("n")).collect())
    assert len(exact) == len(est)
    for r in exact:
        assert abs(est[(r["f"], r["y"])] - r["n"]) <= 0.05 * r["n"]


def test_quantiles_have_bounded_rank_error(spark):
    src = data_dir("sf0.01")
    rates = jobs.crime_rate_per_thousand(spark, src).filter("year = 2016 AND rate IS NOT NULL").collect()
    by_domain = {}
    for r in rates:
        by_domain.setdefault(r["domain"], []).append(r["rate"])
    for r in jobs.approx_lsoa_crime_quantiles(spark, src).collect():
        values = sorted(by_domain[r["domain"]])
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert ranks, "value must be one of the rates"
        assert min(abs(k - r["quantile"] * n) for k in ranks) <= 0.01 * n + 1


def test_regression_matches_least_squares(spark):
    src = data_dir("sf0.01")
    geo = jobs.dim_geo(spark, src)
    rows = (jobs.crime_rate_per_thousand(spark, src).filter("year = 2016 AND rate IS NOT NULL")
            .join(geo.select("lsoa_code", *RANK_COLUMNS), "lsoa_code").dropna(subset=list(RANK_COLUMNS)).collect())
    got = {(r["domain"], r["term"]): r["coefficient"] for r in jobs.crime_deprivation_regression(spark, src).collect()}
    for domain in {r["domain"] for r in rows}:
        sub = [r for r in rows if r["domain"] == domain]
        x = np.array([[1.0] + [float(r[c]) for c in RANK_COLUMNS] for r in sub])
        y = np.array([r["rate"] for r in sub])
        coef = np.linalg.lstsq(x, y, rcond=None)[0]
        fitted = x @ np.array([got[(domain, t)] for t in ["intercept", *RANK_COLUMNS]])
        # Compare fitted values: coefficients of collinear ranks are not unique.
        assert np.allclose(fitted, x @ coef, rtol=1e-6, atol=1e-6)
