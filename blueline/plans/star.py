"""The star schema: geography hierarchy, dimensions, conformed incidents and the fact.

Dimensions are small and bounded by the geography, the calendar or the
category lists; the fact grows with the incidents.  Fact keys are resolved
with left joins against dimension projections, which the optimizer
broadcasts after checking their size, so the fact is never shuffled for
them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blueline.functions.measures import combine_measures
from blueline.functions.periods import calendar_parts
from blueline.functions.text import norm_key
from blueline.operators.keys import add_row_ids, add_surrogate_key
from blueline.operators.relational import distinct_rows, keep_known_keys, left_enrich, min_by_group
from blueline.plans import vocabulary as V
from blueline.sources.tables import literal_table
from blueline.plans.sheets import resolve_force


def expand_grid(df: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Pair every row of ``df`` with every distinct value of ``values[column]``.

    ``values`` must be a small lookup list (calendar years, category
    names): it is folded into one array in a one-row table, so the pairing
    is a broadcast of one row followed by an explode, never a join of two
    large inputs.
    """
    # Values are wrapped in structs so that a NULL value stays a member of the grid.
    arr = values.select(column).distinct().agg(F.collect_list(F.struct(column)).alias("__vals"))
    return (df.join(F.broadcast(arr), how="inner")
            .select(*df.columns, F.explode(F.col("__vals")).alias("__v"))
            .select(*df.columns, F.col("__v")[column].alias(column)))


# --- geography ------------------------------------------------------------

def street_places(located_street: DataFrame) -> DataFrame:
    """How many located street incidents each LSOA name has in each force."""
    return (located_street.filter(F.col("lsoa_name").isNotNull())
            .groupBy("lsoa_name", "force_code").agg(F.count(F.lit(1)).alias("n")))


def area_hierarchy(lookup: DataFrame, places: DataFrame, dealers: DataFrame, seizures: DataFrame) -> DataFrame:
    """LSOA -> force -> region.

    Candidate LSOAs come from the lookup, in regions named by the dealers
    sheet (Scotland excluded).  The force of an LSOA name is the force with
    most located street incidents there, as :func:`street_places` counts
    them (ties to the lowest code); it must occur among the seizure forces,
    which give its name.
    """
    regions = dealers.select(norm_key("region").alias("__rk")).filter(F.col("__rk").isNotNull()).distinct()
    cand = (lookup.filter(F.col("RGN11NM") != V.EXCLUDED_REGION)
            .select("LSOA11CD", "LSOA11NM", "RGN11CD", "RGN11NM").distinct()
            .withColumn("__rk", norm_key("RGN11NM")))
    cand = keep_known_keys(cand, regions, ["__rk"])
    best = (places.groupBy("lsoa_name")
            .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("force_code"))).alias("b"))
            .select("lsoa_name", F.col("b.force_code").alias("force_code")))
    named = seizures.groupBy("force_code").agg(F.min("force_name").alias("force_name"))
    best = best.join(named, "force_code")
    joined = cand.join(best, cand["LSOA11NM"] == best["lsoa_name"])
    one = (joined.groupBy("lsoa_name").agg(F.min(F.struct(
        F.col("LSOA11CD").alias("lsoa_code"), "force_name", "force_code",
        F.col("RGN11NM").alias("region_name"), F.col("RGN11CD").alias("region_code"))).alias("s")))
    return one.select("lsoa_name", "s.lsoa_code", "s.force_name", "s.force_code",
                      "s.region_name", "s.region_code")


RANK_COLUMNS = ("imd_rank", "income_rank", "employment_rank", "education_rank", "health_rank",
                "crime_rank", "housing_rank", "living_environment_rank")


def dim_geo(hierarchy: DataFrame, lsoas: DataFrame, forces: DataFrame, england: DataFrame,
            wales: DataFrame) -> DataFrame:
    """One row per LSOA with hierarchy, areas, domain and eight shared ranks.

    Welsh ranks are aligned to the English names: imd from WIMD, living
    environment from physical environment; access to services is dropped.
    Ranks compare only within a domain.
    """
    eng = england.select("lsoa_code", F.lit("England").alias("domain"), *RANK_COLUMNS)
    wal = wales.select("lsoa_code", F.lit("Wales").alias("domain"),
                       F.col("wimd_rank").alias("imd_rank"), "income_rank", "employment_rank",
                       "education_rank", "health_rank", "crime_rank", "housing_rank",
                       F.col("physical_environment_rank").alias("living_environment_rank"))
    ranks = (eng.unionByName(wal).groupBy("lsoa_code")
             .agg(F.min(F.struct("domain", *RANK_COLUMNS)).alias("r"))
             .select("lsoa_code", "r.*"))
    lk = lsoas.select("lsoa_code", F.col("area_km2").alias("lsoa_km2"))
    fk = forces.select(F.col("area_code").alias("force_code"), F.col("area_km2").alias("force_km2"))
    rows = hierarchy.join(lk, "lsoa_code").join(fk, "force_code").join(ranks, "lsoa_code")
    keyed = add_surrogate_key(rows, ["lsoa_code"])
    return keyed.select("id", "lsoa_code", "lsoa_name", "force_code", "force_name", "region_code",
                        "region_name", "lsoa_km2", "force_km2", "domain", *RANK_COLUMNS)


def dim_population(population: DataFrame) -> DataFrame:
    rows = population.select("year", "lsoa_code", "population")
    return add_surrogate_key(rows, ["year", "lsoa_code"])


def dim_date(spark: SparkSession, start: date = V.CALENDAR_START, as_of: date = V.DEFAULT_AS_OF) -> DataFrame:
    """One row per month from ``start`` while the month start is before ``as_of``."""
    last = date(as_of.year, as_of.month, 1)
    if last >= as_of:
        last = date(as_of.year - (as_of.month == 1), (as_of.month - 2) % 12 + 1, 1)
    months = spark.range(1).select(F.explode(F.sequence(
        F.lit(start), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("d"))
    parts = calendar_parts("d")
    rows = months.select(*[parts[k].alias(k) for k in ("year", "quarter", "season", "month")])
    return add_surrogate_key(rows, ["year", "month"]).select("id", "year", "quarter", "season", "month")


def dim_crime_outcome(spark: SparkSession) -> DataFrame:
    """Every target crime type (NULL included) times outcome flag 0 and 1."""
    rows = [(i * len(V.OUTCOME_FLAGS) + j + 1, t, flag)
            for i, t in enumerate(V.TARGET_CRIME_TYPES) for j, flag in enumerate(V.OUTCOME_FLAGS)]
    return literal_table(spark, rows, "id long, crime_type string, outcome_flag int")


DETAIL_COLUMNS = ("search_type", "gender", "age_range", "legislation")


def dim_search_details(spark: SparkSession, searches: DataFrame) -> DataFrame:
    """Distinct search details plus exactly one all-NULL member; NULLs sort first."""
    none = spark.createDataFrame([(None, None, None, None)],
                                 ", ".join(f"{c} string" for c in DETAIL_COLUMNS))
    rows = distinct_rows(searches.select(*DETAIL_COLUMNS).unionByName(none))
    return add_surrogate_key(rows, [F.col(c).asc_nulls_first() for c in DETAIL_COLUMNS])


def _min_per(df: DataFrame, keys, cols) -> DataFrame:
    """One row per key: the minimum of each column (sources may repeat a key)."""
    return min_by_group(df, keys, cols)


def _sum_all(*terms: Column) -> Column:
    """Row-wise sum widened to bigint; one NULL term makes it NULL."""
    return combine_measures(*[t.cast("long") for t in terms])


def dim_yearly_force(dates: DataFrame, geo: DataFrame, fc: DataFrame, sc: DataFrame,
                     dealers: DataFrame, firearm_area: DataFrame, knife_area: DataFrame,
                     taser: DataFrame, seizures: DataFrame, forces_raw: DataFrame) -> DataFrame:
    """Years after 2008 times forces, with nine measures from seven sources."""
    forces = geo.groupBy("force_code").agg(F.min("force_name").alias("force_name"))
    grid = expand_grid(forces, dates.filter(F.col("year") > 2008), "year")
    k = ["year", "force_code"]

    def by_force(df, label):
        return resolve_force(df, F.col(label), forces_raw)

    fcm = _min_per(by_force(fc, "force_area"), k, ["new_granted", "renewal_granted", "new_refused",
                                                    "renewal_refused", "revocations", "certificates", "firearms"])
    fcm = fcm.select(*k, *[F.col(c).alias("fc_" + c) for c in fcm.columns if c not in k])
    scm = _min_per(by_force(sc, "force_area"), k, ["new_granted", "renewal_granted", "new_refused",
                                                    "renewal_refused", "revocations", "certificates", "shotguns"])
    scm = scm.select(*k, *[F.col(c).alias("sc_" + c) for c in scm.columns if c not in k])
    dm = _min_per(by_force(dealers, "force_area"), k, ["dealers_registered"])
    fo = _min_per(firearm_area, k, ["offences"]).withColumnRenamed("offences", "firearm_offences")
    ko = _min_per(by_force(knife_area, "area"), k, ["offences"]).withColumnRenamed("offences", "knife_offences")
    tu = _min_per(taser, k, ["taser_uses"])
    ds = _min_per(seizures, k, ["seizures"]).withColumnRenamed("seizures", "drug_seizures")
    j = left_enrich(grid, [(src, k) for src in (fcm, scm, dm, fo, ko, tu, ds)])
    out = j.select(
        "year", "force_code", "force_name",
        F.col("drug_seizures").cast("int").alias("drug_seizures"),
        F.col("taser_uses").cast("long").alias("taser_uses"),
        F.col("knife_offences").cast("int").alias("knife_offences"),
        F.col("firearm_offences").cast("int").alias("firearm_offences"),
        _sum_all(F.col("fc_new_granted"), F.col("fc_renewal_granted"), F.col("sc_new_granted"),
                 F.col("sc_renewal_granted")).alias("licences_granted"),
        _sum_all(F.col("fc_new_refused"), F.col("fc_renewal_refused"), F.col("sc_new_refused"),
                 F.col("sc_renewal_refused"), F.col("fc_revocations"), F.col("sc_revocations")
                 ).alias("licences_refused"),
        _sum_all(F.col("fc_certificates"), F.col("sc_certificates")).alias("certificates_on_issue"),
        _sum_all(F.col("fc_firearms"), F.col("sc_shotguns")).alias("licensed_firearms"),
        F.col("dealers_registered").cast("int").alias("dealers"))
    return add_surrogate_key(out, ["year", "force_name"])


def dim_yearly_region(dates: DataFrame, geo: DataFrame, survey_wide: DataFrame, deaths: DataFrame,
                      admissions_wide: DataFrame) -> DataFrame:
    """Every calendar year times every region, with survey, death and admission measures."""
    regions = geo.groupBy("region_code").agg(F.min("region_name").alias("region_name"))
    grid = expand_grid(regions, dates, "year")
    k = ["year", "region_code"]
    survey_cols = list(V.SURVEY_DRUGS.values())
    sv = _min_per(survey_wide, k, survey_cols)
    dd = _min_per(deaths.withColumnRenamed("area_code", "region_code"), k, ["poison_deaths", "misuse_deaths"])
    adm_cols = ["male_mental", "female_mental", "male_poisoning", "female_poisoning"]
    ad = _min_per(admissions_wide, k, adm_cols)
    j = left_enrich(grid, [(sv, k), (dd, k), (ad, k)])
    out = j.select("year", "region_code", "region_name", *survey_cols,
                   F.col("poison_deaths").cast("int"), F.col("misuse_deaths").cast("int"),
                   *[F.col(c).cast("long").alias(c) for c in adm_cols])
    return add_surrogate_key(out, ["year", "region_code"])


NATION_COLUMNS = (
    "fatal_injuries", "serious_injuries", "lesser_injuries", "no_injuries", "loc_shop", "loc_garage",
    "loc_post_office", "loc_bank", "loc_residential", "loc_road", "loc_other", "type_homicide",
    "type_attempted_murder", "type_other_violence", "type_robbery", "type_burglary",
    "type_criminal_damage", "type_public_fear", "type_possession", "type_other", "knife_minors",
    "knife_adults", "knife_custody", "knife_suspended", "knife_community", "knife_caution",
    "knife_fine", "knife_discharge", "knife_otherwise", "knife_murder", "knife_attempted_murder",
    "knife_threats", "knife_assault", "knife_robbery", "knife_rape", "knife_sexual_assault")


def dim_yearly_nation(dates: DataFrame, injury: DataFrame, location: DataFrame, offence_type: DataFrame,
                      knife_type: DataFrame, knife_age: DataFrame, knife_outcome: DataFrame) -> DataFrame:
    """Years before 2018 with 36 national firearm and knife measures."""
    years = dates.filter(F.col("year") < 2018).select("year").distinct()

    def renamed(df, pairs):
        return _min_per(df, ["year"], [s for s, _ in pairs]).select(
            "year", *[F.col(s).alias(d) for s, d in pairs])

    inj = renamed(injury, [("fatal", "fatal_injuries"), ("serious", "serious_injuries"),
                           ("lesser", "lesser_injuries"), ("no_injury", "no_injuries")])
    loc = renamed(location, [(c, "loc_" + c) for c in
                             ("shop", "garage", "post_office", "bank", "residential", "road", "other")])
    typ = renamed(offence_type, [(c, "type_" + c) for c in
                                 ("homicide", "attempted_murder", "other_violence", "robbery", "burglary",
                                  "criminal_damage", "public_fear", "possession", "other")])
    kt = renamed(knife_type, [("murder", "knife_murder"), ("attempted_murder", "knife_attempted_murder"),
                              ("threats_to_kill", "knife_threats"), ("assault_with_injury", "knife_assault"),
                              ("robbery", "knife_robbery"), ("rape", "knife_rape"),
                              ("sexual_assault", "knife_sexual_assault")])
    in_range = F.col("year").between(2008, 2016)
    ka = (knife_age.filter(in_range).groupBy("year")
          .agg(F.sum("minors").alias("knife_minors"), F.sum("adults").alias("knife_adults")))
    ko = knife_outcome.filter(in_range).groupBy("year").agg(*[
        F.sum(s).alias(d) for s, d in (
            ("immediate_custody", "knife_custody"), ("suspended_sentence", "knife_suspended"),
            ("community_sentence", "knife_community"), ("caution", "knife_caution"),
            ("fine", "knife_fine"), ("discharge", "knife_discharge"),
            ("otherwise_dealt_with", "knife_otherwise"))])
    j = left_enrich(years, [(src, ["year"]) for src in (inj, loc, typ, ka, ko, kt)])
    out = j.select("year", *[F.col(c).cast("long").alias(c) for c in NATION_COLUMNS])
    return add_surrogate_key(out, ["year"])


# --- incidents ------------------------------------------------------------

def _map_key(c: Column) -> Column:
    """Mapping key: case and trailing spaces ignored; NULL stays NULL."""
    return F.lower(F.rtrim(c))


def _mapping_tables(crime_map: DataFrame, outcome_map: DataFrame):
    """The two category maps, de-duplicated, with the text 'NULL' read as NULL."""
    def nul(c):
        return F.when(F.col(c) != "NULL", F.col(c))
    cm = crime_map.select(_map_key(nul("og")).alias("__ck"),
                          nul("crime_type").alias("crime_type")).distinct()
    om = outcome_map.select(_map_key(nul("og_outcome")).alias("__ok"),
                            F.col("outcome_flag").cast("int").alias("outcome_flag")).distinct()
    return cm, om


def target_crime_types(incidents: DataFrame, crime_map: DataFrame) -> DataFrame:
    """Incidents with ``crime_type`` replaced by its target type; those that have none are left out."""
    key, target = F.when(F.col("og") != "NULL", F.col("og")), F.col("crime_type")
    targets = (crime_map.where(target != "NULL").select(_map_key(key).alias("__key"), target.alias("__target")).distinct())
    return (incidents.join(targets, _map_key(incidents["crime_type"]).eqNullSafe(targets["__key"]))
            .withColumn("crime_type", F.col("__target")).drop("__key", "__target"))


def _incident_rows(located_street: DataFrame, located_search: DataFrame) -> DataFrame:
    s = located_street.select(
        F.lit("street").alias("source"), "year", "month", "lsoa_code", "force_code",
        F.col("crime_type").alias("__crime"), F.col("last_outcome").alias("__outcome"),
        *[F.lit(None).cast("string").alias(c) for c in DETAIL_COLUMNS])
    q = located_search.select(
        F.lit("search").alias("source"), F.year("searched_at").alias("year"),
        F.month("searched_at").alias("month"), "lsoa_code", "force_code",
        F.col("object_of_search").alias("__crime"), F.col("outcome").alias("__outcome"),
        *DETAIL_COLUMNS)
    return s.unionByName(q)


def conform_incidents(located_street: DataFrame, located_search: DataFrame,
                      crime_map: DataFrame, outcome_map: DataFrame) -> DataFrame:
    """Both feeds with one shared target crime type and outcome flag.

    Rows without a match in either map are dropped; repeats are kept.  The
    maps are small category lists, joined null-safely (NULL matches the
    'NULL' entry).
    """
    cm, om = _mapping_tables(crime_map, outcome_map)
    rows = _incident_rows(located_street, located_search)
    rows = rows.withColumn("__ck", _map_key(F.col("__crime"))).withColumn("__ok", _map_key(F.col("__outcome")))
    j = (rows.join(cm, rows["__ck"].eqNullSafe(cm["__ck"]), "inner").drop(cm["__ck"])
         .join(om, rows["__ok"].eqNullSafe(om["__ok"]), "inner").drop(om["__ok"]))
    return j.select("source", "year", "month", "lsoa_code", "force_code", "crime_type",
                    "outcome_flag", *DETAIL_COLUMNS)


def unmapped_categories(located_street: DataFrame, located_search: DataFrame,
                        crime_map: DataFrame, outcome_map: DataFrame) -> DataFrame:
    """Raw crime types, search objects and outcomes without a mapping, with row counts."""
    cm, om = _mapping_tables(crime_map, outcome_map)
    cks = cm.select(F.col("__ck").alias("__k")).distinct().withColumn("__hit", F.lit(True))
    oks = om.select(F.col("__ok").alias("__k")).distinct().withColumn("__hit", F.lit(True))
    rows = _incident_rows(located_street, located_search).select("source", "__crime", "__outcome")
    parts = []
    for value, keys, name in (("__crime", cks, "crime"), ("__outcome", oks, "outcome")):
        r = rows.select("source", F.col(value).alias("raw_value")).withColumn("__k", _map_key(F.col("raw_value")))
        miss = (r.join(keys, r["__k"].eqNullSafe(keys["__k"]), "left")
                .filter(F.col("__hit").isNull())
                .select("source", F.lit(name).alias("map"), "raw_value"))
        parts.append(miss)
    return (parts[0].unionByName(parts[1]).groupBy("source", "map", "raw_value")
            .agg(F.count(F.lit(1)).alias("rows")))


FACT_KEYS = ("date_id", "geo_id", "crime_outcome_id", "details_id", "yearly_force_id",
             "yearly_region_id", "yearly_nation_id", "population_id")


def resolve_fact_keys(incidents: DataFrame, dims: dict) -> DataFrame:
    """Replace natural keys with the eight dimension keys; a miss gives NULL.

    The yearly force and region keys use the force and region that the
    geography dimension gives the LSOA, not the incident's own force.
    """
    d = dims
    date = d["dim_date"].select(F.col("id").alias("date_id"), F.col("year").alias("__y"),
                                F.col("month").alias("__m"))
    geo = d["dim_geo"].select(F.col("id").alias("geo_id"), F.col("lsoa_code").alias("__lsoa"),
                              F.col("force_code").alias("__gforce"), F.col("region_code").alias("__gregion"))
    co = d["dim_crime_outcome"].select(F.col("id").alias("crime_outcome_id"),
                                       F.col("crime_type").alias("__ct"), F.col("outcome_flag").alias("__of"))
    det = d["dim_search_details"].select(F.col("id").alias("details_id"),
                                         *[F.col(c).alias("__d_" + c) for c in DETAIL_COLUMNS])
    yf = d["dim_yearly_force"].select(F.col("id").alias("yearly_force_id"), F.col("year").alias("__yfy"),
                                      F.col("force_code").alias("__yff"))
    yr = d["dim_yearly_region"].select(F.col("id").alias("yearly_region_id"), F.col("year").alias("__yry"),
                                       F.col("region_code").alias("__yrr"))
    yn = d["dim_yearly_nation"].select(F.col("id").alias("yearly_nation_id"), F.col("year").alias("__yny"))
    pop = d["dim_population"].select(F.col("id").alias("population_id"), F.col("year").alias("__py"),
                                     F.col("lsoa_code").alias("__pl"))
    f = incidents
    f = f.join(date, (f["year"] == date["__y"]) & (f["month"] == date["__m"]), "left")
    f = f.join(geo, f["lsoa_code"] == geo["__lsoa"], "left")
    f = f.join(co, f["crime_type"].eqNullSafe(co["__ct"]) & (f["outcome_flag"] == co["__of"]), "left")
    cond = None
    for c in DETAIL_COLUMNS:
        x = f[c].eqNullSafe(det["__d_" + c])
        cond = x if cond is None else cond & x
    f = f.join(det, cond, "left")
    f = f.join(yf, (f["year"] == yf["__yfy"]) & (f["__gforce"] == yf["__yff"]), "left")
    f = f.join(yr, (f["year"] == yr["__yry"]) & (f["__gregion"] == yr["__yrr"]), "left")
    f = f.join(yn, f["year"] == yn["__yny"], "left")
    f = f.join(pop, (f["year"] == pop["__py"]) & (f["lsoa_code"] == pop["__pl"]), "left")
    return f.select("id", *FACT_KEYS, "source", "year", "month")


def number_incidents(conformed: DataFrame) -> DataFrame:
    """Distinct consecutive ids 1..N for stored conformed incidents (no sort, no shuffle)."""
    return add_row_ids(conformed, "id")
