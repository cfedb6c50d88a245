"""Job entry points: each takes a session and a folder of raw tables.

These are the functions a scheduler or notebook calls.  Each builds what it
needs through the shared :class:`~blueline.plans.pipeline.Pipeline` of the
session and folder, so stages already stored in this process are reused.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blueline.operators.checks import check_unique, profile_columns, union_all
from blueline.plans import analytics as A
from blueline.plans import audit
from blueline.plans import cleanse as C
from blueline.plans import locate as L
from blueline.plans import sheets as S
from blueline.plans import star as D
from blueline.plans import incremental as I
from blueline.plans import outlook as O
from blueline.plans.pipeline import pipeline_for
from blueline.sources.feeds import OUTCOMES, SEARCH, STREET, width_violations
from blueline.sources.tableset import TableSet


def _p(spark, source_dir):
    return pipeline_for(spark, source_dir)


# --- feeds ----------------------------------------------------------------

def clean_street(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repaired, in-scope, located-ready street incidents (stored)."""
    return _p(spark, source_dir).clean_street()


def clean_stop_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed stop-and-search rows without ethnicity (stored)."""
    return _p(spark, source_dir).clean_stop_search()


def clean_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repaired outcome updates of crimes among the clean street rows."""
    return _p(spark, source_dir).clean_outcomes()


def archive_overlap_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Street rows with files delivered in several archives kept from one archive only."""
    return C.archive_overlap_dedup(_p(spark, source_dir).raw("street_records"))


def enforce_feed_widths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every over-long value in the three raw feeds, with the action the load takes."""
    p = _p(spark, source_dir)
    return union_all([width_violations(p.raw("street_records"), STREET),
                      width_violations(p.raw("search_records"), SEARCH),
                      width_violations(p.raw("outcome_records"), OUTCOMES)])


# --- boundaries and locating -------------------------------------------------

def force_boundaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Force boundaries: cleaned, oriented polygons with key, box and area in km² (stored)."""
    return _p(spark, source_dir).force_boundaries()


def lsoa_boundaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """LSOA boundaries, one row per code, cleaned and oriented, with key, box and area (stored)."""
    return _p(spark, source_dir).lsoa_boundaries()


def locate_street(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean street incidents with the force whose boundary contains the point (stored)."""
    return _p(spark, source_dir).locate_street()


def locate_stop_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop and searches with the force and the LSOA whose boundaries contain the point (stored)."""
    return _p(spark, source_dir).locate_stop_search()


def point_lsoa_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per force, located street rows inside, outside or without the polygon of their own LSOA."""
    p = _p(spark, source_dir)
    return L.point_lsoa_agreement(p.locate_street(), p.lsoa_boundaries())


# --- sheets -------------------------------------------------------------------

def _sheet_job(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return _p(spark, source_dir).sheet(name)
    job.__name__ = name
    job.__doc__ = f"The reshaped ``{name}`` table (stored)."
    return job


firearm_certificates = _sheet_job("firearm_certificates")
shotgun_certificates = _sheet_job("shotgun_certificates")
firearm_dealers = _sheet_job("firearm_dealers")
certificates_by_gender = _sheet_job("certificates_by_gender")
certificates_by_age = _sheet_job("certificates_by_age")
firearm_offences_by_injury = _sheet_job("firearm_offences_by_injury")
firearm_offences_by_location = _sheet_job("firearm_offences_by_location")
firearm_offences_by_type = _sheet_job("firearm_offences_by_type")
firearm_offences_by_area = _sheet_job("firearm_offences_by_area")
knife_offences_by_age = _sheet_job("knife_offences_by_age")
knife_offences_by_outcome = _sheet_job("knife_offences_by_outcome")
knife_offences_by_type = _sheet_job("knife_offences_by_type")
knife_offences_by_area = _sheet_job("knife_offences_by_area")
taser_use = _sheet_job("taser_use")
drug_deaths = _sheet_job("drug_deaths")
drug_seizures = _sheet_job("drug_seizures")
drug_seizure_snapshot = _sheet_job("drug_seizure_snapshot")
drug_admissions = _sheet_job("drug_admissions")
drug_admissions_wide = _sheet_job("drug_admissions_wide")
drug_survey = _sheet_job("drug_survey")
drug_survey_wide = _sheet_job("drug_survey_wide")
deprivation_england = _sheet_job("deprivation_england")
deprivation_wales = _sheet_job("deprivation_wales")
lsoa_population = _sheet_job("lsoa_population")
canonical_force_names = _sheet_job("canonical_force_names")


# --- model --------------------------------------------------------------------

def area_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """LSOA to force to region, from the lookup, located crimes, dealers and seizures (stored)."""
    return _p(spark, source_dir).area_hierarchy()


def _dim_job(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return _p(spark, source_dir).dim(name)
    job.__name__ = name
    job.__doc__ = f"The ``{name}`` dimension (stored)."
    return job


dim_geo = _dim_job("dim_geo")
dim_population = _dim_job("dim_population")
dim_search_details = _dim_job("dim_search_details")
dim_yearly_force = _dim_job("dim_yearly_force")
dim_yearly_region = _dim_job("dim_yearly_region")
dim_yearly_nation = _dim_job("dim_yearly_nation")


def conform_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Located street and search incidents with one shared crime type and outcome flag (stored)."""
    return _p(spark, source_dir).conform_incidents()


def fact_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact (stored by year and month), with the output columns of the fact."""
    return _p(spark, source_dir).fact_incidents().drop("source", "month")


def unmapped_categories_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crime types, search objects and outcomes the maps do not cover, with the rows each drops."""
    p = _p(spark, source_dir)
    return D.unmapped_categories(p.locate_street(), p.locate_stop_search(), p.raw("crime_type_map"),
                                 p.raw("outcome_map"))


def supplementary_force_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attach the yearly force key to the three supplementary tables and report the keys.

    Returns per table: rows, rows with a key, rows without one, and keys
    that point to no yearly force row (always 0 for a left join on the
    dimension itself).
    """
    p = _p(spark, source_dir)
    yf = p.dim("dim_yearly_force").select("id")
    parts = []
    for name in ("seizure_snapshot", "certificates_by_age", "certificates_by_gender"):
        t = p.supplementary(name)
        orphans = t.filter(F.col("yearly_force_id").isNotNull()).join(
            yf.withColumnRenamed("id", "yearly_force_id"), "yearly_force_id", "left_anti")
        counts = t.agg(F.count(F.lit(1)).alias("rows"),
                       F.count("yearly_force_id").alias("with_key"))
        parts.append(counts.crossJoin(orphans.agg(F.count(F.lit(1)).alias("orphan_keys")))
                     .select(F.lit(name).alias("table"), "rows", "with_key",
                             (F.col("rows") - F.col("with_key")).alias("without_key"), "orphan_keys"))
    return union_all(parts)


# --- checks ------------------------------------------------------------------

def check_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL or repeated primary keys in the eight dimensions (empty when correct)."""
    p = _p(spark, source_dir)
    return union_all([check_unique(df, "id", name) for name, df in p.dims().items()])


def check_fact_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact key values with no row in their dimension (NULL keys allowed)."""
    p = _p(spark, source_dir)
    return p.fact_orphans(p.fact_incidents())


def check_force_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """(year, month, force) for months with located incidents in which a force has none."""
    p = _p(spark, source_dir)
    located = p.locate_street()
    months = located.select("year", "month").distinct()
    forces = p.force_boundaries().select(F.col("area_code").alias("force_code"))
    grid = D.expand_grid(months, forces, "force_code")
    seen = located.select("year", "month", "force_code").distinct()
    return grid.join(seen, ["year", "month", "force_code"], "left_anti")


def hierarchy_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """LSOAs of the lookup or the boundaries missing from the geography dimension."""
    p = _p(spark, source_dir)
    lookup = (p.raw("lsoa_lookup").filter(F.col("RGN11NM") != "Scotland")
              .select(F.col("LSOA11CD").alias("lsoa_code")).distinct())
    bounds = p.lsoa_boundaries().select("lsoa_code").distinct()
    hier = p.area_hierarchy().select("lsoa_code").distinct()
    dep = (p.sheet("deprivation_england").select("lsoa_code")
           .unionByName(p.sheet("deprivation_wales").select("lsoa_code")).distinct())
    codes = lookup.unionByName(bounds).distinct().join(
        p.dim("dim_geo").select("lsoa_code"), "lsoa_code", "left_anti")

    def flag(df, name):
        return df.withColumn(name, F.lit(True))
    out = (codes.join(flag(lookup, "in_lookup"), "lsoa_code", "left")
           .join(flag(bounds, "in_boundaries"), "lsoa_code", "left")
           .join(flag(hier, "in_hierarchy"), "lsoa_code", "left")
           .join(flag(dep, "has_deprivation"), "lsoa_code", "left"))
    return out.select("lsoa_code", *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in
                                     ("in_lookup", "in_boundaries", "in_hierarchy", "has_deprivation")])


def check_dimension_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members of each dimension that its inputs call for, beside the rows that are stored."""
    return _p(spark, source_dir).dimension_rows()


def incident_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed and month, how many incidents each step from raw rows to fact keys keeps."""
    p = _p(spark, source_dir)
    fact = p.fact_incidents()
    return audit.incident_funnel({
        "street_raw": p.raw("street_records"), "street_clean": p.clean_street(), "street_located": p.locate_street(),
        "search_raw": p.raw("search_records"), "search_clean": p.clean_stop_search(),
        "search_located": p.locate_stop_search()}, fact)


def taser_label_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area labels of the yearly taser sheet that official force names cover, and the taser uses under each."""
    p = _p(spark, source_dir)
    return S.taser_label_coverage(p.grid(), p.forces_raw())


# --- analysis ----------------------------------------------------------------

def crime_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents per LSOA, force and region, year and target crime type."""
    return _p(spark, source_dir).crime_by_area()


def crime_hotspots(spark: SparkSession, source_dir: str, min_rate: float = 50.0) -> DataFrame:
    """Areas whose incidents per 1,000 residents exceed ``min_rate``, per level and year."""
    p = _p(spark, source_dir)
    return A.crime_hotspots(p.crime_by_area(), p.dim("dim_geo"), p.dim("dim_population"), min_rate)


def hotspot_clusters(spark: SparkSession, source_dir: str, times: float = 2.0) -> DataFrame:
    """Adjoining LSOAs with more than ``times`` the average crime rate, joined into hotspot areas, per year."""
    p = _p(spark, source_dir)
    _, cell = p.lsoa_index()
    return A.hotspot_clusters(p.crime_rate_per_thousand(), p.lsoa_boundaries(), cell, times)


def dashboard_map(spark: SparkSession, source_dir: str, **filters) -> DataFrame:
    """Incidents per area for one choice of the dashboard's filters, see :func:`analytics.dashboard_map`."""
    return A.dashboard_map(_p(spark, source_dir).cells(), **filters)


def crime_rate_per_thousand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents per 1,000 residents for each LSOA and population year."""
    return _p(spark, source_dir).crime_rate_per_thousand()


def deprivation_vs_crime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of each deprivation rank with LSOA incident counts, per domain."""
    p = _p(spark, source_dir)
    return A.deprivation_vs_crime(p.fact_incidents(), p.dim("dim_geo"))


def taser_vs_weapon_crime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per force, correlation of yearly taser uses with weapon and violent incidents."""
    p = _p(spark, source_dir)
    return A.taser_vs_weapon_crime(p.fact_incidents(), p.dim("dim_crime_outcome"), p.dim("dim_yearly_force"))


def seizures_vs_drug_harm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region and year, seizures against drug deaths and admissions per estimated drug user."""
    p = _p(spark, source_dir)
    return A.seizures_vs_drug_harm(p.dim("dim_geo"), p.dim("dim_population"), p.dim("dim_yearly_force"),
                                   p.dim("dim_yearly_region"))


def legal_vs_illegal_firearms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year, correlation and slope of firearm offences on licensed firearms across forces."""
    return A.legal_vs_illegal_firearms(_p(spark, source_dir).dim("dim_yearly_force"))


def monthly_crime_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense monthly incident counts per force and target crime type, zeros included."""
    p = _p(spark, source_dir)
    return A.monthly_crime_series(p.cells(), p.dim("dim_date"), p.force_boundaries(), p.dim("dim_crime_outcome"))


def outcome_rate_by_force(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of incidents with a positive outcome per force, year and crime type."""
    return A.outcome_rate_by_force(_p(spark, source_dir).cells())


def search_outcome_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positive-outcome share of located searches per force, year, object, age range and gender."""
    p = _p(spark, source_dir)
    return A.search_outcome_rates(p.locate_stop_search(), p.raw("outcome_map"))


def top_lsoas_by_force(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten LSOAs with most incidents in each force and year."""
    return A.top_lsoas_by_force(_p(spark, source_dir).cells())


def seasonal_crime_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents per region, season and crime type with the share of the region."""
    return A.seasonal_crime_profile(_p(spark, source_dir).cells())


def searches_vs_street_crime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop and searches against located street incidents per force and month."""
    p = _p(spark, source_dir)
    return A.searches_vs_street_crime(p.locate_street(), p.locate_stop_search())


def crime_trend_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-on-year change of incidents per force and crime type."""
    p = _p(spark, source_dir)
    return A.crime_trend_change(p.cells(), p.fact_incidents(), p.dim("dim_date"), p.dim("dim_geo"),
                                p.dim("dim_crime_outcome"))


def search_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Located searches per force, year, gender and age range with the force-year share."""
    return A.search_demographics(_p(spark, source_dir).locate_stop_search())


def approx_distinct_crimes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct crime IDs per force label and year (sketch based)."""
    return A.approx_distinct_crimes(_p(spark, source_dir).raw("street_records"))


def approx_lsoa_crime_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate deciles of 2016 LSOA crime rates per domain."""
    return A.approx_lsoa_crime_quantiles(_p(spark, source_dir).crime_rate_per_thousand())


def crime_deprivation_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares fit of 2016 crime rates on the eight deprivation ranks, per domain."""
    p = _p(spark, source_dir)
    return A.crime_deprivation_regression(p.crime_rate_per_thousand(), p.dim("dim_geo"))


def outcome_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crimes, crimes reaching a positive outcome and mean months to it, per force label, type and year."""
    p = _p(spark, source_dir)
    return A.outcome_lag(p.clean_street(), p.clean_outcomes(), p.raw("outcome_map"))


def street_outcome_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the latest outcome updates into the stored street table.

    Every column of the stored rows is kept; ``last_outcome`` takes the
    latest update and ``outcome_year``/``outcome_month`` record it.  Updates
    of earlier feeds stay, only months with a changed crime are written
    again, and running the merge again changes nothing.
    """
    p = _p(spark, source_dir)
    tables = TableSet(spark, p.warehouse.path("clean", "street_outcomes"))
    if "street" not in tables:
        none = F.lit(None).cast("int")
        tables.append("street", p.clean_street().withColumns({"outcome_year": none, "outcome_month": none}))
        tables.commit()
    return I.merge_outcomes(tables, p.clean_outcomes()).select(
        "crime_id", "year", "month", "force_label", "lsoa_code", "crime_type", "last_outcome",
        "outcome_year", "outcome_month")


def refresh_star_schema(spark: SparkSession, source_dir: str, star_dir: str) -> DataFrame:
    """Add the incident files that are new in ``source_dir`` to the star schema kept in ``star_dir``; returns its fact.

    The first call creates the star schema.  Its tables can be read with
    :class:`~blueline.sources.tableset.TableSet`.
    """
    tables = TableSet(spark, star_dir)
    I.refresh_star_schema(tables, _p(spark, source_dir))
    return tables.read("fact")


def build_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole job, check it, and return one row per stored table with its row count.

    Fails when a dimension has lost members, or the fact has orphan keys or
    has lost conformed incidents.
    """
    p = _p(spark, source_dir)
    p.warm_model()
    p.verify_dimensions()
    p.fact_incidents()
    p.warm([(lambda n=n: p.supplementary(n))
            for n in ("seizure_snapshot", "certificates_by_age", "certificates_by_gender")])
    tables = {"clean_street": p.clean_street(), "clean_stop_search": p.clean_stop_search(),
              "clean_outcomes": p.clean_outcomes(), "force_boundaries": p.force_boundaries(),
              "lsoa_boundaries": p.lsoa_boundaries(), "located_street": p.locate_street(),
              "located_stop_search": p.locate_stop_search(), "area_hierarchy": p.area_hierarchy()}
    tables.update(p.dims())
    for name in ("seizure_snapshot", "certificates_by_age", "certificates_by_gender"):
        tables["supp_" + name] = p.supplementary(name)
    tables["conformed_incidents"] = p.conform_incidents()
    tables["fact_incidents"] = p.fact_incidents()  # checked for orphans and row count when built
    counts = [t.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table"), "rows")
              for n, t in tables.items()]
    return union_all(counts)


def crime_by_deprivation_decile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents per IMD decile within England and within Wales, per year and crime type."""
    p = _p(spark, source_dir)
    return A.crime_by_deprivation_decile(p.cells(), p.dim("dim_geo"), p.dim("dim_population"))


def force_month_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly incidents per force with the force-year's seizure, taser, firearm and licensing figures."""
    p = _p(spark, source_dir)
    return A.force_month_profile(p.cells(), p.dim("dim_yearly_force"))


def profile_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column of the three incident feeds as delivered: NULLs, different values, lengths, most frequent value."""
    p = _p(spark, source_dir)
    feeds = {"street": "street_records", "search": "search_records", "outcomes": "outcome_records"}
    return union_all([profile_columns(p.raw(table)).select(F.lit(feed).alias("feed"), "*") for feed, table in feeds.items()])


def dashboard_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flat table behind the dashboard: all incidents with area, month, crime and search details, counted (stored)."""
    return _p(spark, source_dir).dashboard_extract()


def near_repeat_crimes(spark: SparkSession, source_dir: str, metres: float = 500.0) -> DataFrame:
    """Whether crimes are followed by more of their type close by in the next months, beyond chance."""
    p = _p(spark, source_dir)
    return O.near_repeat_crimes(p.clean_street(), p.raw("crime_type_map"), metres)


def lsoa_crime_forecast(spark: SparkSession, source_dir: str, start: date = date(2017, 8, 1)) -> DataFrame:
    """Expected incidents per LSOA for a year from ``start``, from the years before, beside those that came."""
    p = _p(spark, source_dir)
    return O.lsoa_crime_forecast(p.cells(), p.dim("dim_geo"), start)
