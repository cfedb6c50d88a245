"""Area-level questions answered on the star schema.

Every query first aggregates the fact to the grain it needs (partial,
map-side aggregation), then joins the small dimensions, so the join and
any window run on aggregated rows, not on incidents.  Measures held in
dimensions are aggregated at their own grain before meeting fact counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blueline.plans import vocabulary as V
from blueline.operators.components import connected_components
from blueline.operators.relational import dense_grid
from blueline.operators.spatial import touching_areas
from blueline.plans.star import DETAIL_COLUMNS, RANK_COLUMNS
from blueline.session import stored

LEVELS = ("lsoa", "force", "region")


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b.isNotNull() & (b != 0), a.cast("double") / b)


def _pearson(x: Column, y: Column, n: Column) -> Column:
    """Pearson correlation, NULL with fewer than two points or zero variance."""
    return F.when((n >= 2) & (F.var_pop(x) > 0) & (F.var_pop(y) > 0), F.corr(x, y))


def fact_cells(fact: DataFrame, geo: DataFrame, dates: DataFrame, crime: DataFrame) -> DataFrame:
    """Fact counts per (geo, date, crime outcome) joined to their dimension attributes.

    Rows with NULL geo_id or date_id are left out.
    """
    counts = (fact.filter(F.col("geo_id").isNotNull() & F.col("date_id").isNotNull())
              .groupBy("geo_id", "date_id", "crime_outcome_id").agg(F.count(F.lit(1)).alias("n")))
    g = geo.select(F.col("id").alias("geo_id"), "lsoa_code", "lsoa_name", "force_code", "force_name",
                   "region_code", "region_name", "domain")
    d = dates.select(F.col("id").alias("date_id"), "year", "month", "season")
    c = crime.select(F.col("id").alias("crime_outcome_id"), "crime_type", "outcome_flag")
    return counts.join(g, "geo_id").join(d, "date_id").join(c, "crime_outcome_id", "left")


def _levels(df: DataFrame) -> DataFrame:
    """One copy of each row per area level, with that level's code and name."""
    lv = F.array(*[F.struct(F.lit(level).alias("level"), F.col(f"{level}_code").alias("area_code"),
                            F.col(f"{level}_name").alias("area_name")) for level in LEVELS])
    return df.withColumn("__lv", F.explode(lv)).select("*", "__lv.*").drop("__lv")


def crime_by_area(cells: DataFrame) -> DataFrame:
    """Incidents per level, area, year and target crime type (NULL its own group)."""
    return (_levels(cells).groupBy("level", "area_code", "year", "crime_type")
            .agg(F.min("area_name").alias("area_name"), F.sum("n").alias("incidents"))
            .select("level", "area_code", "area_name", "year", "crime_type", "incidents"))


def area_population(geo: DataFrame, population: DataFrame) -> DataFrame:
    """Residents per level, area and year from the LSOA population dimension."""
    p = population.select("year", "lsoa_code", "population").join(
        geo.select("lsoa_code", "lsoa_name", "force_code", "force_name", "region_code", "region_name"),
        "lsoa_code")
    return (_levels(p).groupBy("level", "area_code", "year")
            .agg(F.sum("population").alias("residents")))


def crime_hotspots(by_area: DataFrame, geo: DataFrame, population: DataFrame,
                   min_rate: float = 50.0) -> DataFrame:
    """Areas whose incidents per 1,000 residents exceed ``min_rate``, per level and year."""
    inc = (by_area.groupBy("level", "area_code", "year")
           .agg(F.min("area_name").alias("area_name"), F.sum("incidents").alias("incidents")))
    j = inc.join(area_population(geo, population), ["level", "area_code", "year"], "left")
    rate = _safe_div(F.col("incidents") * 1000, F.col("residents"))
    return (j.withColumn("incidents_per_1000", rate)
            .filter(F.col("incidents_per_1000") > F.lit(min_rate))
            .select("level", "area_code", "area_name", "year", "incidents", "residents",
                    "incidents_per_1000"))


def crime_rate_per_thousand(cells: DataFrame, geo: DataFrame, population: DataFrame) -> DataFrame:
    """Incidents per 1,000 residents for each LSOA and population year."""
    inc = cells.groupBy("lsoa_code", "year").agg(F.sum("n").alias("incidents"))
    rows = population.join(geo.select("lsoa_code", "domain"), "lsoa_code")
    j = rows.join(inc, ["lsoa_code", "year"], "left")
    incidents = F.coalesce(F.col("incidents"), F.lit(0)).cast("long")
    return j.select("lsoa_code", "year", "domain", incidents.alias("incidents"),
                    F.col("population").cast("double").alias("population"),
                    _safe_div(incidents * 1000, F.col("population")).alias("rate"))


def deprivation_vs_crime(fact: DataFrame, geo: DataFrame) -> DataFrame:
    """Correlation of each deprivation rank with incidents across LSOAs, per domain.

    Incidents are all fact rows of the LSOA's geography key, whatever their date.
    """
    inc = (fact.filter(F.col("geo_id").isNotNull()).groupBy("geo_id")
           .agg(F.count(F.lit(1)).alias("incidents")).withColumnRenamed("geo_id", "id"))
    rows = geo.join(inc, "id", "left").withColumn(
        "incidents", F.coalesce(F.col("incidents"), F.lit(0)))
    long = rows.select("domain", "incidents", F.inline(F.array(*[
        F.struct(F.lit(r).alias("rank_name"), F.col(r).cast("double").alias("rank")) for r in RANK_COLUMNS])))
    long = long.filter(F.col("rank").isNotNull())
    n = F.count(F.lit(1))
    return (long.groupBy("domain", "rank_name")
            .agg(n.alias("lsoas"), _pearson(F.col("rank"), F.col("incidents").cast("double"), n)
                 .alias("correlation")))


def taser_vs_weapon_crime(fact: DataFrame, crime: DataFrame, yearly_force: DataFrame) -> DataFrame:
    """Per force, yearly taser uses against weapon and violent incidents."""
    wanted = crime.filter(F.col("crime_type").isin("Weapons", "Violence & sexual crime")).select(
        F.col("id").alias("crime_outcome_id"))
    inc = (fact.join(wanted, "crime_outcome_id", "left_semi")
           .groupBy("yearly_force_id").agg(F.count(F.lit(1)).alias("incidents")))
    rows = (yearly_force.filter(F.col("taser_uses").isNotNull())
            .select(F.col("id").alias("yearly_force_id"), "force_code", "taser_uses")
            .join(inc, "yearly_force_id", "left")
            .withColumn("incidents", F.coalesce(F.col("incidents"), F.lit(0))))
    n = F.count(F.lit(1))
    return rows.groupBy("force_code").agg(
        n.alias("years"), F.sum("taser_uses").cast("long").alias("total_taser_uses"),
        F.sum("incidents").cast("long").alias("total_incidents"),
        _pearson(F.col("taser_uses").cast("double"), F.col("incidents").cast("double"), n).alias("correlation"))


def seizures_vs_drug_harm(geo: DataFrame, population: DataFrame, yearly_force: DataFrame,
                          yearly_region: DataFrame) -> DataFrame:
    """Per region and year: seizures, estimated drug users, deaths and admissions per user."""
    per = geo.groupBy("force_code", "region_code").agg(F.count(F.lit(1)).alias("n"))
    home = (per.groupBy("force_code").agg(F.min(F.struct((-F.col("n")).alias("neg"), "region_code")).alias("b"))
            .select("force_code", F.col("b.region_code").alias("region_code")))
    seiz = (yearly_force.join(home, "force_code").groupBy("region_code", "year")
            .agg(F.sum("drug_seizures").cast("long").alias("seizures")))
    res = (population.join(geo.select("lsoa_code", "region_code"), "lsoa_code")
           .groupBy("region_code", "year").agg(F.sum("population").alias("residents")))
    rows = yearly_region.filter(~F.coalesce(F.col("region_name").isin(*V.HARM_EXCLUDED_REGIONS), F.lit(False)))
    j = rows.join(seiz, ["region_code", "year"], "left").join(res, ["region_code", "year"], "left")
    users = F.col("residents") * F.col("avg_any_drug") / 100.0
    adm = F.col("male_mental") + F.col("female_mental") + F.col("male_poisoning") + F.col("female_poisoning")
    return (j.withColumn("drug_users", users)
            .select("region_code", "year", "seizures", "drug_users",
                    _safe_div(F.col("misuse_deaths"), F.col("drug_users")).alias("misuse_deaths_per_user"),
                    _safe_div(adm, F.col("drug_users")).alias("admissions_per_user")))


def legal_vs_illegal_firearms(yearly_force: DataFrame) -> DataFrame:
    """Per year: correlation and least-squares slope of firearm offences on licensed firearms."""
    ok = F.col("licensed_firearms").isNotNull() & F.col("firearm_offences").isNotNull()
    x = F.when(ok, F.col("licensed_firearms").cast("double"))
    y = F.when(ok, F.col("firearm_offences").cast("double"))
    n = F.count(x)
    varx = F.var_pop(x)
    return yearly_force.groupBy("year").agg(
        n.alias("forces"),
        F.when((n >= 2) & (varx > 0) & (F.var_pop(y) > 0), F.corr(x, y)).alias("correlation"),
        F.when((n >= 2) & (varx > 0), F.covar_pop(x, y) / varx).alias("slope"))


def monthly_crime_series(cells: DataFrame, dates: DataFrame, forces: DataFrame, crime: DataFrame) -> DataFrame:
    """Dense monthly counts per force and target crime type, zeros where nothing happened."""
    (y0, m0), (y1, m1) = V.INCIDENT_FIRST_MONTH, V.INCIDENT_LAST_MONTH
    ym = F.col("year") * 12 + F.col("month")
    months = dates.filter(ym.between(y0 * 12 + m0, y1 * 12 + m1)).select("year", "month")
    grid = dense_grid([forces.select(F.col("area_code").alias("force_code")),
                       crime.select("crime_type"), months])
    counts = cells.groupBy("year", "month", "force_code", "crime_type").agg(F.sum("n").alias("incidents"))
    j = grid.join(counts, [grid["year"] == counts["year"], grid["month"] == counts["month"],
                           grid["force_code"] == counts["force_code"],
                           grid["crime_type"].eqNullSafe(counts["crime_type"])], "left")
    return j.select(grid["year"], grid["month"], grid["force_code"], grid["crime_type"],
                    F.coalesce(counts["incidents"], F.lit(0)).cast("long").alias("incidents"))


def outcome_rate_by_force(cells: DataFrame) -> DataFrame:
    return (cells.groupBy("force_code", "year", "crime_type").agg(
        F.sum("n").alias("incidents"),
        F.sum(F.when(F.col("outcome_flag") == 1, F.col("n")).otherwise(0)).alias("resolved"))
        .withColumn("resolved_share", F.col("resolved") / F.col("incidents")))


def top_lsoas_by_force(cells: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` LSOAs with most incidents per force and year (ties by code)."""
    counts = cells.groupBy("force_code", "year", "lsoa_code").agg(F.sum("n").alias("incidents"))
    w = Window.partitionBy("force_code", "year").orderBy(F.col("incidents").desc(), F.col("lsoa_code"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("force_code", "year", "rank", "lsoa_code", "incidents"))


def seasonal_crime_profile(cells: DataFrame) -> DataFrame:
    g = cells.groupBy("region_code", "season", "crime_type").agg(F.sum("n").alias("incidents"))
    total = F.sum("incidents").over(Window.partitionBy("region_code"))
    return g.withColumn("share", F.col("incidents") / total)


def crime_trend_change(cells: DataFrame, fact: DataFrame, dates: DataFrame, geo: DataFrame,
                       crime: DataFrame) -> DataFrame:
    """Year-on-year change per force and crime type over a dense year grid."""
    span = (fact.select("date_id").join(dates.select(F.col("id").alias("date_id"), "year"), "date_id")
            .agg(F.min("year").alias("y0"), F.max("year").alias("y1")))
    years = span.select(F.explode(F.sequence("y0", "y1")).alias("year"))
    grid = dense_grid([geo.select("force_code"), crime.select("crime_type"), years])
    counts = cells.groupBy("force_code", "year", "crime_type").agg(F.sum("n").alias("incidents"))
    j = grid.join(counts, [grid["force_code"] == counts["force_code"], grid["year"] == counts["year"],
                           grid["crime_type"].eqNullSafe(counts["crime_type"])], "left")
    rows = j.select(grid["force_code"], grid["crime_type"], grid["year"],
                    F.coalesce(counts["incidents"], F.lit(0)).cast("long").alias("incidents"))
    w = Window.partitionBy("force_code", "crime_type").orderBy("year")
    prev = F.lag("incidents").over(w)
    return (rows.withColumn("previous", prev)
            .withColumn("change_pct", _safe_div((F.col("incidents") - F.col("previous")) * 100, F.col("previous"))))


def searches_vs_street_crime(located_street: DataFrame, located_search: DataFrame) -> DataFrame:
    s = located_street.groupBy("force_code", "year", "month").agg(F.count(F.lit(1)).alias("street_incidents"))
    q = (located_search.select("force_code", F.year("searched_at").alias("year"),
                               F.month("searched_at").alias("month"))
         .groupBy("force_code", "year", "month").agg(F.count(F.lit(1)).alias("searches")))
    j = s.join(q, ["force_code", "year", "month"], "full")
    si = F.coalesce(F.col("street_incidents"), F.lit(0))
    sq = F.coalesce(F.col("searches"), F.lit(0))
    return j.select("force_code", "year", "month", si.alias("street_incidents"), sq.alias("searches"),
                    _safe_div(sq * 100, si).alias("searches_per_100"))


def search_demographics(located_search: DataFrame) -> DataFrame:
    g = (located_search.withColumn("year", F.year("searched_at"))
         .groupBy("force_code", "year", "gender", "age_range").agg(F.count(F.lit(1)).alias("searches")))
    total = F.sum("searches").over(Window.partitionBy("force_code", "year"))
    return g.withColumn("share", F.col("searches") / total)


def search_outcome_rates(located_search: DataFrame, outcome_map: DataFrame) -> DataFrame:
    """Positive-outcome share per force, year, search object, age range and gender."""
    om = (outcome_map.select(F.lower(F.rtrim(F.when(F.col("og_outcome") != "NULL", F.col("og_outcome")))).alias("__ok"),
                             F.col("outcome_flag").cast("int").alias("flag"))
          .groupBy("__ok").agg(F.max("flag").alias("flag")))
    r = located_search.withColumn("__ok", F.lower(F.rtrim(F.col("outcome"))))
    j = r.join(om, r["__ok"].eqNullSafe(om["__ok"]), "left")
    return (j.withColumn("year", F.year("searched_at"))
            .groupBy("force_code", "year", "object_of_search", "age_range", "gender")
            .agg(F.count(F.lit(1)).alias("searches"),
                 F.count(F.when(F.col("flag") == 1, 1)).alias("positive"))
            .withColumn("positive_share", F.col("positive") / F.col("searches")))


def approx_distinct_crimes(street_raw: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct crime IDs per force label and year, from HLL sketches.

    DataSketches HLL keeps small groups exact (list mode) and has a
    relative standard error of about 1.04 / sqrt(2^k) beyond that, 0.4% at
    ``k=16``, far inside a 5% bound.  Sketches (at most 64 KiB per group)
    are built map-side and merged, so no crime ID is shuffled.
    """
    year = F.regexp_extract(F.col("month"), r"^\s*([0-9]{4})", 1)
    return (street_raw.filter(F.col("crime_id").isNotNull())
            .withColumn("year", F.when(F.length(year) > 0, year.cast("int")))
            .groupBy(F.col("falls_within").alias("force_label"), "year")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("crime_id", lg_config_k))
                 .cast("double").alias("distinct_crimes")))


def approx_lsoa_crime_quantiles(rates: DataFrame, year: int = 2016, accuracy: int = 10000) -> DataFrame:
    """Deciles of LSOA crime rates per domain; rank error at most n / ``accuracy``."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    g = (rates.filter((F.col("year") == year) & F.col("rate").isNotNull())
         .groupBy("domain").agg(F.percentile_approx("rate", qs, accuracy).alias("v")))
    return g.select("domain", F.posexplode("v").alias("i", "value")).select(
        "domain", ((F.col("i") + 1) / 10.0).alias("quantile"), "value")


def crime_deprivation_regression(rates: DataFrame, geo: DataFrame, year: int = 2016) -> DataFrame:
    """Least-squares fit of crime rate on an intercept and the eight ranks, per domain.

    Two distributed aggregates per domain: the means, then the cross-product
    sums of mean-centred values (X'X and X'y without the intercept column),
    which keeps the normal equations well-conditioned for ranks in the tens
    of thousands.  Only that 8x8 system per domain is solved, in a grouped
    pandas step, so LSOA rows never gather in one place.  The intercept is
    the mean rate minus the slopes times the mean ranks.
    """
    r = (rates.filter((F.col("year") == year) & F.col("rate").isNotNull())
         .join(geo.select("lsoa_code", *RANK_COLUMNS), "lsoa_code"))
    for c in RANK_COLUMNS:
        r = r.filter(F.col(c).isNotNull())
    names = list(RANK_COLUMNS) + ["rate"]
    r = r.select("domain", *[F.col(c).cast("double").alias(c) for c in names])
    means = r.groupBy("domain").agg(*[F.avg(c).alias("m_" + c) for c in names])
    c = r.join(means, "domain").select("domain", *[(F.col(n) - F.col("m_" + n)).alias(n) for n in names])
    k = len(RANK_COLUMNS)
    sums = []
    for i in range(k):
        for j in range(i, k):
            sums.append(F.sum(F.col(RANK_COLUMNS[i]) * F.col(RANK_COLUMNS[j])).alias(f"xx_{i}_{j}"))
        sums.append(F.sum(F.col(RANK_COLUMNS[i]) * F.col("rate")).alias(f"xy_{i}"))
    agg = c.groupBy("domain").agg(*sums).join(means, "domain")
    terms = ["intercept"] + list(RANK_COLUMNS)

    def solve(pdf):
        import numpy as np
        import pandas as pd
        out = []
        for _, row in pdf.iterrows():
            a = np.zeros((k, k))
            b = np.zeros(k)
            for i in range(k):
                b[i] = row[f"xy_{i}"]
                for j in range(i, k):
                    a[i, j] = a[j, i] = row[f"xx_{i}_{j}"]
            slopes = np.linalg.lstsq(a, b, rcond=None)[0]
            mx = np.array([row["m_" + n] for n in RANK_COLUMNS])
            intercept = row["m_rate"] - float(slopes @ mx)
            out += [(row["domain"], t, float(v)) for t, v in zip(terms, [intercept, *slopes])]
        return pd.DataFrame(out, columns=["domain", "term", "coefficient"])

    schema = T.StructType([T.StructField("domain", T.StringType()), T.StructField("term", T.StringType()),
                           T.StructField("coefficient", T.DoubleType())])
    return agg.groupBy("domain").applyInPandas(solve, schema)


def outcome_lag(street: DataFrame, outcomes: DataFrame, outcome_map: DataFrame) -> DataFrame:
    """Crimes, crimes reaching a positive outcome and mean months to the first one."""
    crimes = (street.filter(F.col("crime_id").isNotNull())
              .select("crime_id", "force_label", "crime_type", "year", "month").distinct())
    om = (outcome_map.select(F.lower(F.rtrim(F.when(F.col("og_outcome") != "NULL", F.col("og_outcome")))).alias("__ok"),
                             F.col("outcome_flag").cast("int").alias("flag"))
          .filter(F.col("flag") == 1).select("__ok").distinct())
    up = outcomes.withColumn("__ok", F.lower(F.rtrim(F.col("outcome_type"))))
    pos = (up.join(om, up["__ok"].eqNullSafe(om["__ok"]), "left_semi")
           .groupBy("crime_id").agg(F.min(F.col("year") * 12 + F.col("month")).alias("__first")))
    j = crimes.join(pos, "crime_id", "left")
    lag = F.col("__first") - (F.col("year") * 12 + F.col("month"))
    return (j.groupBy("force_label", "crime_type", "year").agg(
        F.count(F.lit(1)).alias("crimes"), F.count("__first").alias("resolved"),
        F.avg(lag).alias("mean_lag_months")))


def merge_latest_outcomes(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each street row's last outcome replaced by its crime's latest update.

    Latest is by (year, month), then the greatest outcome text; a max over
    one struct, so applying the same updates twice gives the same table.
    ``street`` may itself be a merged table: an update older than the one
    it records in ``outcome_year`` and ``outcome_month`` never wins.  All
    street columns are kept, plus those two.
    """
    applied = ("outcome_year", "outcome_month")
    if "outcome_year" not in street.columns:
        street = street.withColumns({c: F.lit(None).cast("int") for c in applied})
    latest = (outcomes.filter(F.col("crime_id").isNotNull()).groupBy("crime_id")
              .agg(F.max(F.struct("year", "month", "outcome_type")).alias("u")))
    cols = [c for c in street.columns if c not in ("last_outcome", *applied)]
    # Rows without a crime ID cannot match; they bypass the join instead of
    # meeting in the single shuffle partition that NULL keys hash to.
    keyed = street.filter(F.col("crime_id").isNotNull()).join(latest, "crime_id", "left")
    older = F.struct("u.year", "u.month", "u.outcome_type") < F.struct(*applied, "last_outcome")
    has = F.col("u").isNotNull() & (F.col("outcome_year").isNull() | ~older)
    new = lambda name, old: F.when(has, F.col(f"u.{name}")).otherwise(F.col(old)).alias(old)
    merged = keyed.select(*cols, new("outcome_type", "last_outcome"), new("year", "outcome_year"), new("month", "outcome_month"))
    return merged.unionByName(street.filter(F.col("crime_id").isNull())).select(*street.columns)


def dashboard_map(cells: DataFrame, level: str = "lsoa", year: int = 2017, regions: Sequence[str] | None = ("Capital",),
                  crime_type: str | None = None, more_than: int = 1) -> DataFrame:
    """Areas of a level with more than ``more_than`` incidents for one choice of the dashboard's filters.

    ``regions`` and ``crime_type`` match whatever their case; None takes all,
    incidents without a type included.  A force that crosses a region's border
    counts only its incidents inside the chosen regions.
    """
    if level not in LEVELS:
        raise ValueError(f"level must be one of {', '.join(LEVELS)}")
    chosen = cells.where(F.col("year") == year)
    if regions is not None:
        chosen = chosen.where(F.lower("region_name").isin([name.lower() for name in regions]))
    if crime_type is not None:
        chosen = chosen.where(F.lower("crime_type") == crime_type.lower())
    return (chosen.groupBy(F.col(f"{level}_code").alias("area_code"))
            .agg(F.min(f"{level}_name").alias("area_name"), F.sum("n").alias("incidents"))
            .where(F.col("incidents") > more_than))


def dashboard_extract(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One flat row per month, LSOA, crime type, outcome and search details, with its number of incidents.

    Incidents are counted by their keys before the dimensions are joined.  A
    missing key leaves its columns NULL, and no incident is dropped.
    """
    keys = {"date_id": ("dim_date", ["year", "month"]), "geo_id": ("dim_geo", ["lsoa_code"]),
            "crime_outcome_id": ("dim_crime_outcome", ["crime_type", "outcome_flag"]),
            "details_id": ("dim_search_details", list(DETAIL_COLUMNS))}
    area = ["lsoa_name", "force_name", "region_name", "domain"]
    rows = fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    for key, (name, columns) in keys.items():
        rows = rows.join(dims[name].select(F.col("id").alias(key), *columns, *(area if name == "dim_geo" else [])), key, "left")
    by = [column for _, columns in keys.values() for column in columns]
    counted = rows.groupBy(*by, *area).agg(F.sum("n").alias("incidents"))
    return counted.select("year", "month", "lsoa_code", *area, "crime_type", "outcome_flag", *DETAIL_COLUMNS, "incidents")


def hotspot_clusters(rates: DataFrame, boundaries: DataFrame, cell_size: float, times: float = 2.0) -> DataFrame:
    """Adjoining LSOAs whose crime rate exceeds ``times`` the year's average, joined into areas.

    ``rates`` are those of :func:`crime_rate_per_thousand`.  A cluster is
    named after its smallest LSOA code; a hot LSOA without hot neighbours is
    one of its own.  Only the borders of hot LSOAs are compared.
    """
    rates = rates.where("rate IS NOT NULL")
    average = rates.groupBy("year").agg((F.sum("incidents") * 1000 / F.sum("population")).alias("average"))
    hot = stored(rates.join(average, "year").where(F.col("rate") > F.col("average") * times)
                 .select("year", "lsoa_code", "incidents", "rate", F.concat_ws(" ", "year", "lsoa_code").alias("node")))
    pairs = touching_areas(boundaries.join(hot, "lsoa_code", "left_semi"), "lsoa_code", cell_size)
    at = lambda end: hot.select("year", F.col("lsoa_code").alias(end), F.col("node").alias(f"{end}_node"))
    links = pairs.join(at("a"), "a").join(at("b"), ["year", "b"]).select(F.col("a_node").alias("a"), F.col("b_node").alias("b"))
    placed = hot.join(connected_components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    clusters = placed.groupBy("root").agg(F.count(F.lit(1)).alias("cluster_lsoas"), F.sum("incidents").alias("cluster_incidents"))
    code = F.substring_index("root", " ", -1).alias("cluster_code")
    return placed.join(clusters, "root").select("year", "lsoa_code", "incidents", "rate", code, "cluster_lsoas", "cluster_incidents")


def incidents_by_force(fact: DataFrame, dates: DataFrame, geo: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Fact rows per month, force, crime type and outcome, as their dimension rows name them; a missing key gives NULL."""
    key = lambda dim, name, *columns: dim.select(F.col("id").alias(name), *columns)
    return (fact.groupBy("date_id", "geo_id", "crime_outcome_id").agg(F.count(F.lit(1)).alias("n"))
            .join(key(dates, "date_id", "year", "month"), "date_id", "left")
            .join(key(geo, "geo_id", "force_code"), "geo_id", "left")
            .join(key(outcomes, "crime_outcome_id", "crime_type", "outcome_flag"), "crime_outcome_id", "left")
            .groupBy("year", "month", "force_code", "crime_type", "outcome_flag").agg(F.sum("n").alias("incidents")))


def crime_by_deprivation_decile(cells: DataFrame, geo: DataFrame, population: DataFrame) -> DataFrame:
    """Incidents and incidents per 1,000 residents by IMD decile, domain, year and crime type.

    The decile splits each domain's IMD rank range into tenths (1 = most
    deprived tenth), using the largest rank of the domain's LSOAs, so
    England and Wales are ranked separately and no window gathers a domain
    into one task.  Residents are the population of the decile's LSOAs in
    that year (NULL when none has a figure).
    """
    top = geo.filter(F.col("imd_rank").isNotNull()).groupBy("domain").agg(F.max("imd_rank").alias("__top"))
    dec = (geo.filter(F.col("imd_rank").isNotNull()).join(top, "domain")
           .select("lsoa_code", "domain",
                   F.ceil(F.col("imd_rank") * 10.0 / F.col("__top")).cast("int").alias("imd_decile")))
    inc = (cells.groupBy("lsoa_code", "year", "crime_type").agg(F.sum("n").alias("n"))
           .join(dec, "lsoa_code")
           .groupBy("domain", "imd_decile", "year", "crime_type").agg(F.sum("n").alias("incidents")))
    res = (population.join(dec, "lsoa_code").groupBy("domain", "imd_decile", "year")
           .agg(F.sum("population").alias("residents")))
    j = inc.join(res, ["domain", "imd_decile", "year"], "left")
    return j.select("domain", "imd_decile", "year", "crime_type", "incidents", "residents",
                    _safe_div(F.col("incidents") * 1000, F.col("residents")).alias("incidents_per_1000"))


def force_month_profile(cells: DataFrame, yearly_force: DataFrame) -> DataFrame:
    """Monthly incidents per force beside that force-year's enforcement and licensing measures.

    Incidents are aggregated to force and month first, then the yearly
    force row is attached by (force, year), so yearly measures are never
    multiplied by incident counts.  Months of force-years without a yearly
    row keep NULL measures.
    """
    monthly = cells.groupBy("force_code", "year", "month").agg(
        F.sum("n").alias("incidents"),
        F.sum(F.when(F.col("crime_type") == "Drugs", F.col("n")).otherwise(0)).alias("drug_incidents"),
        F.sum(F.when(F.col("crime_type").isin("Weapons", "Violence & sexual crime"), F.col("n"))
              .otherwise(0)).alias("weapon_violence_incidents"))
    yf = yearly_force.select("force_code", "year", "drug_seizures", "taser_uses", "firearm_offences",
                             "licensed_firearms")
    return monthly.join(yf, ["force_code", "year"], "left").select(
        "force_code", "year", "month", "incidents", "drug_incidents", "weapon_violence_incidents",
        "drug_seizures", "taser_uses", "firearm_offences", "licensed_firearms")
