"""Statistical sheets reshaped into tidy tables.

A sheet arrives as untyped cells: ``sheet_id``, ``row_no`` (order matters)
and ``f1`` .. ``f26`` by column position, row 1 being the header.  Where a
column's meaning comes from its header text (a year, a drug, an age band),
the header row is unpivoted once and joined to the cells by column
position, so the plan never needs the header on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blueline.functions.periods import (
    half_year_to_year, quarter_label_quarter, quarter_label_year, year_after_slash, year_ending_march)
from blueline.functions.text import (
    canonical_label, clean_text, measure, measure_int, measure_long, norm_key, slice_text, strip_footnote)
from blueline.operators.ordered import carry_section_header, fill_down
from blueline.functions.measures import coalesce_series, combine_measures
from blueline.operators.relational import (
    count_containing, delete_where, drop_total_rows, head_rows, inner_join, keep_known_keys, min_by_group, partition_min,
    with_constants)
from blueline.operators.reshape import pivot_by_labels, unpivot_cells
from blueline.plans import vocabulary as V


def f(i: int) -> Column:
    return F.col(f"f{i}")


def data_rows(grid: DataFrame, sheet_id: str, first_row: int = 2) -> DataFrame:
    return grid.filter((F.col("sheet_id") == sheet_id) & (F.col("row_no") >= first_row))


def cells(rows: DataFrame, keep: Sequence[str | Column], columns: Sequence[int]) -> DataFrame:
    """Long form of the listed columns: ``keep`` + (col_idx, text), NULL cells kept."""
    return unpivot_cells(rows, keep, [({"col_idx": i}, f(i)) for i in columns], value_name="text")


def headers(grid: DataFrame, sheet_id: str, columns: Sequence[int], header_row: int = 1) -> DataFrame:
    """The header row of a sheet as (col_idx, header)."""
    row = grid.filter((F.col("sheet_id") == sheet_id) & (F.col("row_no") == header_row))
    return unpivot_cells(row, [], [({"col_idx": i}, f(i)) for i in columns], value_name="header")


def official_forces(forces: DataFrame) -> DataFrame:
    """Official force names keyed for case-insensitive matching."""
    return (forces.select(norm_key("pfa16nm").alias("__fkey"),
                          F.col("pfa16nm").alias("force_name"), F.col("pfa16cd").alias("force_code"))
            .dropDuplicates(["__fkey"]))


def force_key(label: Column) -> Column:
    return F.lower(canonical_label(label, V.FORCE_ALIASES, V.FORCE_CONTAINS_ALIASES))


def resolve_force(df: DataFrame, label: Column, forces: DataFrame, how: str = "inner") -> DataFrame:
    """Add force_name and force_code of the official force the label names.

    ``how='inner'`` drops labels that match no force (regions, totals,
    notes); ``'left'`` keeps them with NULLs.
    """
    return (df.withColumn("__fkey", force_key(label))
            .join(official_forces(forces), "__fkey", how).drop("__fkey"))


# --- licensing sheets -----------------------------------------------------

def _licensing(grid: DataFrame, sheet_id: str, measures: Sequence[tuple[str, str]]) -> DataFrame:
    f3 = F.trim(f(3))
    rows = data_rows(grid, sheet_id).filter(f3.isNotNull() & ~f3.startswith("*"))
    out = [year_after_slash(f(1)).alias("year"), F.trim(f(2)).alias("region"), f3.alias("force_area")]
    for i, (name, kind) in enumerate(measures, start=4):
        out.append((measure(f(i)) if kind == "double" else measure_int(f(i))).alias(name))
    return rows.select(*out)


def firearm_certificates(grid: DataFrame) -> DataFrame:
    return _licensing(grid, "firearm_certificates", [
        ("new_granted", "int"), ("new_refused", "int"), ("renewal_granted", "int"),
        ("renewal_refused", "int"), ("variation_granted", "int"), ("variation_refused", "int"),
        ("revocations", "int"), ("certificates", "int"), ("firearms", "int"),
        ("firearms_per_100k", "double")])


def shotgun_certificates(grid: DataFrame) -> DataFrame:
    return _licensing(grid, "shotgun_certificates", [
        ("new_granted", "int"), ("new_refused", "int"), ("renewal_granted", "int"),
        ("renewal_refused", "int"), ("revocations", "int"), ("certificates", "int"),
        ("shotguns", "int"), ("shotguns_per_100k", "double")])


def firearm_dealers(grid: DataFrame) -> DataFrame:
    return _licensing(grid, "firearm_dealers", [
        ("new_granted", "int"), ("new_refused", "int"), ("renewal_granted", "int"),
        ("renewal_refused", "int"), ("dealers_removed", "int"), ("dealers_registered", "int")])


def _holder_rows(grid: DataFrame, forces: DataFrame) -> DataFrame:
    f3 = F.trim(f(3))
    rows = (data_rows(grid, "certificate_holders")
            .filter(f3.isNotNull() & ~f3.startswith("*"))
            .withColumn("year", year_after_slash(f(1))))
    return resolve_force(rows, f(3), forces)


def certificates_by_gender(grid: DataFrame, forces: DataFrame) -> DataFrame:
    """Six holder columns become (weapon type, gender, certificates) rows."""
    spec = [("Firearm", "Male", 4), ("Firearm", "Female", 5), ("Firearm", "Unknown", 6),
            ("Shotgun", "Male", 7), ("Shotgun", "Female", 8), ("Shotgun", "Unknown", 9)]
    rows = _holder_rows(grid, forces)
    long = unpivot_cells(rows, ["year", "force_code", "force_name"],
                         [({"weapon_type": w, "gender": g}, measure_int(f(i))) for w, g, i in spec],
                         value_name="certificates")
    return long.select("year", "force_code", "force_name", "weapon_type", "gender", "certificates")


def certificates_by_age(grid: DataFrame, forces: DataFrame) -> DataFrame:
    """Eleven age-band columns become (weapon type, age range, certificates) rows.

    The band is the header text after ``certs``.
    """
    cols = list(range(10, 21))
    rows = _holder_rows(grid, forces)
    long = cells(rows, ["year", "force_code", "force_name"], cols)
    hdr = headers(grid, "certificate_holders", cols)
    j = long.join(F.broadcast(hdr), "col_idx")
    return j.select(
        "year", "force_code", "force_name",
        F.when(F.col("col_idx") <= 14, "Firearm").otherwise("Shotgun").alias("weapon_type"),
        F.regexp_extract(F.col("header"), r"certs (.*)$", 1).alias("age_range"),
        measure_int(F.col("text")).alias("certificates"))


# --- firearm offence sheets -----------------------------------------------

def _year_pivot(grid: DataFrame, sheet_id: str, last_row: int | None, columns: Sequence[int],
                mapping: dict[str, str]) -> DataFrame:
    """Label rows × period columns turned into year rows × label columns (by sum).

    Returns per year: one summed column per mapped label, plus ``__any``
    telling whether any kept cell of that year holds a number.
    """
    rows = data_rows(grid, sheet_id)
    if last_row is not None:
        rows = head_rows(rows, last_row - 1, first_row=2)
    long = cells(rows.withColumn("label", F.trim(f(1))), ["label"], columns)
    hdr = headers(grid, sheet_id, columns).select("col_idx", year_ending_march(F.col("header")).alias("year"))
    j = long.join(F.broadcast(hdr), "col_idx").withColumn("v", measure_long(F.col("text")))
    exprs = [F.sum(F.when(F.col("label") == F.lit(src), F.col("v"))).alias(dst)
             for src, dst in mapping.items()]
    return (j.filter(F.col("year").isNotNull()).groupBy("year")
            .agg(*exprs, F.max(F.col("v").isNotNull()).alias("__any")))


def firearm_offences_by_injury(grid: DataFrame) -> DataFrame:
    """Fatal, serious, lesser and no-injury firearm offences per year (first ten data rows)."""
    w = _year_pivot(grid, "firearm_injuries", 11, range(2, 17), V.INJURY_LABELS)
    return (w.filter(F.col("__any") & F.col("year").between(2003, 2017))
            .select("year", "fatal", "serious", "lesser", "no_injury"))


def firearm_offences_by_location(grid: DataFrame) -> DataFrame:
    """Firearm robberies per year by location; bank = Bank + Building society."""
    mapping = dict(V.LOCATION_LABELS)
    mapping.update({V.BANK_LABELS[0]: "__bank1", V.BANK_LABELS[1]: "__bank2"})
    w = _year_pivot(grid, "firearm_locations", None, range(2, 17), mapping)
    return (w.filter(F.col("__any"))
            .select("year", "shop", "garage", "post_office",
                    combine_measures("__bank1", "__bank2").alias("bank"),
                    "residential", "road", "other"))


def firearm_offences_by_type(grid: DataFrame) -> DataFrame:
    """Firearm offences per year by type (first seventeen data rows)."""
    mapping = dict(V.OFFENCE_TYPE_LABELS)
    am = {lab: f"__am{i}" for i, lab in enumerate(V.ATTEMPTED_MURDER_LABELS)}
    mapping.update(am)
    w = _year_pivot(grid, "firearm_offence_types", 18, range(2, 16), mapping)
    return (w.filter(F.col("__any"))
            .select("year", "homicide", coalesce_series(*am.values()).alias("attempted_murder"),
                    "other_violence", "robbery", "burglary", "criminal_damage", "public_fear",
                    "possession", "other"))


def firearm_offences_by_area(grid: DataFrame, forces: DataFrame) -> DataFrame:
    """Firearm offences per force and year ending March 2008..2017 (minimum per key)."""
    rows = resolve_force(data_rows(grid, "firearm_offences_by_area"), f(1), forces)
    long = unpivot_cells(rows, ["force_code", "force_name"],
                         [({"year": 2006 + i}, measure_int(f(i))) for i in range(2, 12)],
                         value_name="offences", keep_nulls=False)
    return min_by_group(long, ["year", "force_code", "force_name"], ["offences"])


# --- knife sheets ---------------------------------------------------------

def _knife_quarter_rows(grid: DataFrame) -> DataFrame:
    rows = data_rows(grid, "knife_quarters").filter(f(1).isNotNull())
    return rows.withColumn("year", quarter_label_year(f(1))).withColumn("quarter", quarter_label_quarter(f(1)))


def knife_offences_by_age(grid: DataFrame) -> DataFrame:
    return _knife_quarter_rows(grid).select(
        "year", "quarter", measure_int(f(2)).alias("minors"), measure_int(f(3)).alias("adults"))


def knife_offences_by_outcome(grid: DataFrame) -> DataFrame:
    names = ["immediate_custody", "suspended_sentence", "community_sentence", "caution", "fine",
             "discharge", "otherwise_dealt_with"]
    return _knife_quarter_rows(grid).select(
        "year", "quarter", *[measure_int(f(4 + i)).alias(n) for i, n in enumerate(names)])


def knife_offences_by_type(grid: DataFrame) -> DataFrame:
    names = ["murder", "attempted_murder", "threats_to_kill", "assault_with_injury", "robbery",
             "rape", "sexual_assault"]
    rows = delete_where(data_rows(grid, "knife_offence_types"), F.trim(f(1)).startswith("Year ending"))
    return rows.select(
        year_after_slash(f(1)).alias("year"), *[measure_int(f(2 + i)).alias(n) for i, n in enumerate(names)])


def knife_offences_by_area(grid: DataFrame) -> DataFrame:
    """Knife offences per area and year 2009..2017, each value its area-year minimum."""
    rows = drop_total_rows(data_rows(grid, "knife_offences_by_area", 3).withColumn("area", F.trim(f(1))),
                           "area", exact=V.KNIFE_AREA_DROPPED)
    long = unpivot_cells(rows, ["area"],
                         [({"year": 2007 + i}, measure_int(f(i))) for i in range(2, 11)],
                         value_name="offences", keep_nulls=False)
    return partition_min(long.select("year", "area", "offences"), ["year", "area"], "offences")


# --- taser sheets ---------------------------------------------------------

def taser_use(grid: DataFrame, forces: DataFrame) -> DataFrame:
    """Taser uses per force and year from half-year (2009-2013) and annual sheets."""
    cols = list(range(2, 12))
    label = clean_text(f(1))
    half_rows = data_rows(grid, "taser_half_years").filter(label.isNotNull() & (label != "Total"))
    half = cells(half_rows.withColumn("label", label), ["label"], cols)
    hdr = headers(grid, "taser_half_years", cols).select(
        "col_idx", half_year_to_year(F.col("header")).alias("year"))
    half = (half.join(F.broadcast(hdr), "col_idx")
            .withColumn("v", measure_long(F.col("text"))).filter(F.col("v").isNotNull())
            .groupBy("label", "year").agg(F.sum("v").alias("v")))
    dropped = [x.lower() for x in V.TASER_ANNUAL_DROPPED]
    annual = (data_rows(grid, "taser_annual")
              .filter(~F.coalesce(F.lower(F.trim(f(2))).isin(dropped), F.lit(False)))
              .select(F.trim(f(2)).alias("label"), measure_int(f(1)).alias("year"),
                      measure_long(f(8)).alias("v"))
              .filter(F.col("v").isNotNull() & F.col("year").isNotNull()))
    both = resolve_force(half.unionByName(annual), F.col("label"), forces)
    return (both.groupBy("year", "force_code", "force_name")
            .agg(F.min("v").alias("taser_uses"))
            .select("year", "force_code", "force_name", "taser_uses"))


def taser_label_coverage(grid: DataFrame, forces: DataFrame, exceptions: Sequence[str] = V.TASER_LABEL_EXCEPTIONS) -> DataFrame:
    """Area labels of the yearly taser sheet, whether official force names cover them, and the taser uses at stake."""
    label, uses = F.lower(strip_footnote(f(2))), F.trim(f(8))
    rows = data_rows(grid, "taser_annual").select(label.alias("label"), F.when(uses.rlike("^[0-9]+$"), uses).cast("long").alias("uses"))
    labels = (rows.where("label <> ''").groupBy("label")
              .agg(F.count(F.lit(1)).alias("sheet_rows"), F.sum("uses").alias("taser_uses")))
    counted = count_containing(labels, "label", forces, "pfa16nm", "forces")
    listed = F.col("label").isin([name.lower() for name in exceptions])
    areas = F.col("label").isin([name.lower() for name in V.TASER_ANNUAL_DROPPED])
    return counted.select("label", "forces", (((F.col("forces") > 0) | listed) & ~areas).alias("kept"), "sheet_rows", "taser_uses")


# --- drug sheets ----------------------------------------------------------

def drug_deaths(grid: DataFrame) -> DataFrame:
    """Deaths per area and registration year; the sparse year is filled down first."""
    rows = data_rows(grid, "drug_deaths")
    marker = F.when(f(1).isNotNull(), F.struct(measure_int(f(1)).alias("y")))
    filled = fill_down(rows, marker, "__yr")
    code, name = F.trim(f(2)), F.trim(f(3))
    kept = filled.filter(name.isNotNull() & ~F.coalesce(code == V.NATIONAL_AREA_CODE, F.lit(False)))
    kept = kept.withColumn("year", F.col("__yr")["y"]).filter(F.col("year") > 1999)
    misuse = measure_int(f(5))
    return kept.select("year", code.alias("area_code"), name.alias("area_name"),
                       combine_measures(measure_int(f(4)), misuse, sign=[1, -1]).alias("poison_deaths"),
                       misuse.alias("misuse_deaths"))


def drug_seizures(grid: DataFrame, forces: DataFrame) -> DataFrame:
    """Seizures per force and fiscal year; regions, totals and notes resolve to no force."""
    cols = list(range(2, 13))
    rows = resolve_force(data_rows(grid, "drug_seizures"), f(1), forces)
    long = cells(rows, ["force_code", "force_name"], cols)
    hdr = headers(grid, "drug_seizures", cols).select("col_idx", year_after_slash(F.col("header")).alias("year"))
    return (long.join(F.broadcast(hdr), "col_idx")
            .select("year", "force_code", "force_name", measure_int(F.col("text")).alias("seizures")))


def drug_seizure_snapshot(grid: DataFrame, forces: DataFrame) -> DataFrame:
    """2017 seizures per force and drug, without class totals and non-force rows."""
    rows = drop_total_rows(data_rows(grid, "seizure_snapshot"), "f1", contains=V.SNAPSHOT_EXCLUDED_WORDS,
                           max_len=V.SNAPSHOT_MAX_LABEL, drop_null=False)
    rows = resolve_force(rows, f(1), forces)
    cols = list(range(3, 22)) + [25]
    long = cells(rows, ["force_code", "force_name"], cols)
    hdr = headers(grid, "seizure_snapshot", cols).select(
        "col_idx", F.when(F.col("col_idx") == 25, F.lit("Unknown")).otherwise(F.col("header")).alias("drug"))
    tagged = with_constants(long.join(F.broadcast(hdr), "col_idx"), {"year": 2017})
    return tagged.select("year", "force_code", "force_name", "drug", measure_int(F.col("text")).alias("seizures"))


def _regions(lookup: DataFrame) -> DataFrame:
    return lookup.select(F.col("RGN11CD").alias("region_code"),
                         F.col("RGN11NM").alias("region_name")).distinct()


def _admissions_sheet(grid: DataFrame, sheet_id: str, regions: DataFrame, value: str) -> DataFrame:
    cols = list(range(2, 27))
    rows = data_rows(grid, sheet_id).withColumn("region_code", F.trim(f(1)))
    rows = keep_known_keys(rows, regions, ["region_code"])
    long = cells(rows, ["region_code"], cols)
    hdr = (headers(grid, sheet_id, cols)
           .withColumn("m", F.regexp_extract(F.trim(F.col("header")), r"^([0-9]{4}) (Male|Female)$", 0))
           .filter(F.col("m") != "")
           .select("col_idx", F.regexp_extract(F.col("m"), r"^([0-9]{4})", 1).cast("int").alias("year"),
                   F.regexp_extract(F.col("m"), r"(Male|Female)$", 1).alias("gender")))
    return (long.join(F.broadcast(hdr), "col_idx")
            .select("year", "region_code", "gender", measure_int(F.col("text")).alias(value)))


def drug_admissions(grid: DataFrame, lookup: DataFrame) -> DataFrame:
    """Mental-disorder and poisoning admissions per year, region and gender."""
    regions = _regions(lookup)
    mental = _admissions_sheet(grid, "admissions_mental", regions, "mental_admissions")
    poison = _admissions_sheet(grid, "admissions_poisoning", regions, "poisoning_admissions")
    names = regions.groupBy("region_code").agg(F.min("region_name").alias("region_name"))
    return (inner_join(inner_join(mental, poison, ["year", "region_code", "gender"]), names, ["region_code"])
            .select("year", "region_code", "region_name", "gender", "mental_admissions",
                    "poisoning_admissions"))


def drug_admissions_wide(admissions: DataFrame) -> DataFrame:
    """Gender pivoted into four measures per year and region, in one aggregate."""
    g = F.col("gender")
    return admissions.groupBy("year", "region_code").agg(
        F.sum(F.when(g == "Male", F.col("mental_admissions"))).cast("long").alias("male_mental"),
        F.sum(F.when(g == "Female", F.col("mental_admissions"))).cast("long").alias("female_mental"),
        F.sum(F.when(g == "Male", F.col("poisoning_admissions"))).cast("long").alias("male_poisoning"),
        F.sum(F.when(g == "Female", F.col("poisoning_admissions"))).cast("long").alias("female_poisoning"))


def drug_survey(grid: DataFrame, lookup: DataFrame) -> DataFrame:
    """Survey percentages per region, year and drug heading carried down."""
    label = F.trim(f(1))
    heading = None
    for name in V.SURVEY_DRUGS:
        heading = (F.when(F.lower(label) == name.lower(), F.lit(name)) if heading is None
                   else heading.when(F.lower(label) == name.lower(), F.lit(name)))
    rows = data_rows(grid, "drug_survey").withColumn("__heading", heading)
    rows = carry_section_header(rows, F.col("__heading"), F.col("__heading").isNotNull(), "drug")
    region = label
    for variant, official in V.SURVEY_REGION_ALIASES:
        region = F.when(F.lower(region) == variant.lower(), F.lit(official)).otherwise(region)
    regions = _regions(lookup).withColumn("__rkey", F.lower(F.col("region_name")))
    rows = (rows.filter(F.col("__heading").isNull())
            .withColumn("__rkey", F.lower(region))
            .join(regions, "__rkey"))
    cols = list(range(2, 27))
    long = cells(rows, ["region_code", "region_name", "drug"], cols)
    hdr = (headers(grid, "drug_survey", cols)
           .filter(F.trim(F.col("header")).rlike(r"^[0-9]{4}/[0-9]{2}$"))
           .select("col_idx", (F.right(F.trim(F.col("header")), F.lit(2)).try_cast("int") + 2000).alias("year")))
    return (long.join(F.broadcast(hdr), "col_idx")
            .select("year", "region_code", "region_name", "drug",
                    measure(F.col("text")).alias("percent_users")))


def drug_survey_wide(survey: DataFrame) -> DataFrame:
    """Mean percentage of users for the seven drug groups per year and region."""
    return pivot_by_labels(survey, ["year", "region_code"], F.col("drug"), F.col("percent_users"),
                           V.SURVEY_DRUGS, agg="avg")


# --- deprivation and population -------------------------------------------

ENGLAND_RANKS = (("imd_rank", "imd_rank"), ("income_rank", "income_rank"),
                 ("employment_rank", "employment_rank"), ("education_rank", "education_rank"),
                 ("health_rank", "health_rank"), ("crime_rank", "crime_rank"),
                 ("barriers_rank", "housing_rank"), ("living_environment_rank", "living_environment_rank"))

WALES_RANKS = ("wimd_rank", "income_rank", "employment_rank", "health_rank", "education_rank",
               "access_rank", "crime_rank", "physical_environment_rank", "housing_rank")


def deprivation_england(dep: DataFrame) -> DataFrame:
    """LSOA code, name and the eight English ranks (1 = most deprived)."""
    return dep.select(F.col("lsoa_code_2011").alias("lsoa_code"), F.col("lsoa_name_2011").alias("lsoa_name"),
                      *[F.col(src).cast("int").alias(dst) for src, dst in ENGLAND_RANKS])


def deprivation_wales(grid: DataFrame) -> DataFrame:
    """Welsh ranks: code cut from the label column, nine ranks (Community Safety is crime)."""
    rows = data_rows(grid, "deprivation_wales").filter(f(1).isNotNull())
    code = slice_text(F.trim(f(1)), 1, 9)
    return (rows.withColumn("lsoa_code", code).filter(F.col("lsoa_code").startswith("W01"))
            .select("lsoa_code", *[measure_int(f(2 + i)).alias(n) for i, n in enumerate(WALES_RANKS)]))


def lsoa_population(pop: DataFrame) -> DataFrame:
    """Population per LSOA and mid-year; 2011 is density times area."""
    year = F.regexp_extract(F.col("sheet"), r"Mid-([0-9]{4})", 1).try_cast("int")
    return pop.select(
        year.alias("year"), F.col("code").alias("lsoa_code"), F.trim(F.col("name")).alias("lsoa_name"),
        F.col("area_sq_km").alias("area_km2"), F.col("people_per_sq_km").alias("density"),
        F.when(year == 2011, F.col("people_per_sq_km") * F.col("area_sq_km"))
        .otherwise(F.col("mid_year_population").cast("double")).alias("population"))


# --- label reconciliation -------------------------------------------------

def canonical_force_names(grid: DataFrame, forces: DataFrame) -> DataFrame:
    """Every force label of the sheets with the official force it names (or NULLs)."""
    parts = []
    for sheet_id, col, first in V.FORCE_LABEL_COLUMNS:
        parts.append(data_rows(grid, sheet_id, first)
                     .select(F.col("sheet_id"), F.col(col).alias("raw_label")))
    labels = parts[0]
    for p in parts[1:]:
        labels = labels.unionByName(p)
    labels = labels.filter(F.col("raw_label").isNotNull()).distinct()
    return (resolve_force(labels, F.col("raw_label"), forces, how="left")
            .select("sheet_id", "raw_label", "force_name", "force_code"))

