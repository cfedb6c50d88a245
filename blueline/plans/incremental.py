"""Incremental maintenance of stored tables: months of the fact, outcome merges, new archives.

The tables live in a :class:`~blueline.sources.tableset.TableSet`, so every
change is committed as a whole and months that it does not concern keep their
files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blueline.operators.checks import check_foreign_keys
from blueline.operators.keys import add_surrogate_key, extend_keys, with_registered_keys
from blueline.plans import cleanse as C
from blueline.plans import star as D
from blueline.plans.analytics import merge_latest_outcomes
from blueline.plans.pipeline import Pipeline
from blueline.session import stored
from blueline.sources.tableset import Month, TableSet

CONFORMED_COLUMNS = ("source", "year", "month", "lsoa_code", "force_code", "crime_type", "outcome_flag",
                     *D.DETAIL_COLUMNS)


def _months(rows: DataFrame) -> set[Month]:
    return {tuple(row) for row in rows.select("year", "month").distinct().collect()}


# --- one month of the fact ------------------------------------------------------

def write_fact(tables: TableSet, conformed: DataFrame, dims: dict) -> None:
    """Create the table ``fact`` for stored conformed incidents; change it only by :func:`upsert_fact_month`."""
    if "fact" in tables:
        raise ValueError("The fact exists already")
    tables.append("fact", D.resolve_fact_keys(D.number_incidents(conformed), dims))
    tables.commit()


def upsert_fact_month(tables: TableSet, incidents: DataFrame, dims: dict, year: int, month: int) -> DataFrame:
    """Add or replace one month of incidents in a stored fact; without incidents the month becomes empty.

    New ids continue after the largest id outside the month and follow a
    full sort of the month's rows, so a rerun with the same input writes
    the same rows: nothing is duplicated or lost.
    """
    rows = incidents.filter((F.col("year") == year) & (F.col("month") == month)).select(*CONFORMED_COLUMNS)
    others = tables.read("fact", tables.months("fact") - {(year, month)})
    top = others.agg(F.max("id")).first()[0] or 0
    numbered = add_surrogate_key(rows, [F.col(c).asc_nulls_first() for c in CONFORMED_COLUMNS])
    fact = D.resolve_fact_keys(numbered.withColumn("id", F.col("id") + F.lit(top)), dims)
    tables.write_months("fact", fact, [(year, month)])
    tables.commit()
    return tables.read("fact")


# --- outcome updates ------------------------------------------------------------

_APPLIED = ["last_outcome", "outcome_year", "outcome_month"]


def merge_outcomes(tables: TableSet, outcomes: DataFrame) -> DataFrame:
    """Give the crimes of the stored table ``street`` their latest outcomes.

    Only months with a crime whose outcome changes are written again.  A feed
    that has been merged before changes nothing, and older updates never win.
    """
    outcomes = stored(outcomes.groupBy("crime_id").agg(F.max(F.struct("year", "month", "outcome_type")).alias("u"))
                      .select("crime_id", "u.*"))
    now = F.struct(*_APPLIED)
    slim = tables.read("street").where("crime_id IS NOT NULL").select("crime_id", "year", "month", *_APPLIED, now.alias("before"))
    months = _months(merge_latest_outcomes(slim, outcomes).where(~now.eqNullSafe(F.col("before"))))
    if months:
        tables.write_months("street", merge_latest_outcomes(tables.read("street", months), outcomes), months)
        tables.commit()
    return tables.read("street")


# --- new archives ---------------------------------------------------------------

#: What makes a member of each dimension the same one in every delivery.
NATURAL_KEYS = {
    "dim_date": ("year", "month"), "dim_geo": ("lsoa_code",), "dim_population": ("year", "lsoa_code"),
    "dim_crime_outcome": ("crime_type", "outcome_flag"), "dim_search_details": D.DETAIL_COLUMNS,
    "dim_yearly_force": ("year", "force_code"), "dim_yearly_region": ("year", "region_code"),
    "dim_yearly_nation": ("year",)}
_FEEDS = ("street_records", "search_records")


def _new_rows(tables: TableSet, feeds: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows of files that no earlier delivery held, each file from the archive that sorts first."""
    rows = {feed: C.archive_overlap_dedup(feeds[feed]) for feed in _FEEDS}
    if "files" not in tables:
        return rows
    loaded = tables.read("files")
    return {feed: new.join(loaded.where(F.col("feed") == feed).select(F.col("file").alias("__file")),
                           C.relative_file() == F.col("__file"), "left_anti") for feed, new in rows.items()}


def _changed(before: DataFrame, after: DataFrame) -> DataFrame:
    return before.subtract(after).union(after.subtract(before))


def _months_to_resolve(incidents: DataFrame, before: dict[str, DataFrame], after: dict[str, DataFrame]) -> set[Month]:
    """Months with incidents whose keys a change of the dimensions may change."""
    area, year = ["lsoa_code", "force_code", "region_code"], lambda name: list(NATURAL_KEYS[name])
    areas = _changed(before["dim_geo"].select(area), after["dim_geo"].select(area)).select("lsoa_code").distinct()
    years = reduce(DataFrame.union, (_changed(before[name].select(year(name)), after[name].select(year(name))).select("year")
                                     for name in ("dim_date", "dim_population", "dim_yearly_nation"))).distinct()
    incidents = incidents.select("lsoa_code", "year", "month")
    return _months(incidents.join(areas, "lsoa_code", "left_semi")) | _months(incidents.join(years, "year", "left_semi"))


def refresh_star_schema(tables: TableSet, job: Pipeline, feeds: dict[str, DataFrame] | None = None) -> bool:
    """Bring a stored star schema up to date with newly delivered incident files; say whether anything changed.

    ``feeds`` holds the delivered rows of ``street_records`` and
    ``search_records``, by default those of ``job``, whose other tables are
    used as they are now.  Files loaded before are skipped, whatever archive
    brings them again, so a delivery can be repeated after a failure.

    Dimension members keep their ids for good; new members get the next ones,
    and attributes are updated.  Delivered incidents are added to their months.
    Earlier months are resolved again only if they have incidents whose area
    or year changed, for instance an LSOA that now belongs to another force.
    All tables change in one commit, after the fact has been checked; after an
    error, go on with a new :class:`TableSet`.
    """
    new = _new_rows(tables, feeds or {feed: job.raw(feed) for feed in _FEEDS})
    files = stored(reduce(DataFrame.union, (rows.select(F.lit(feed).alias("feed"), C.relative_file().alias("file")).distinct()
                                            for feed, rows in new.items())))
    if "fact" in tables and files.isEmpty():
        return False
    delivery = job.variant(new)
    conformed, exists = delivery.conform_incidents(), "fact" in tables

    def with_earlier(name: str, rows: DataFrame) -> DataFrame:
        return tables.read(name).select(rows.columns).union(rows) if exists else rows

    places = stored(with_earlier("places", D.street_places(delivery.locate_street()))
                    .groupBy("lsoa_name", "force_code").agg(F.sum("n").alias("n")))
    details = with_earlier("dim_search_details", delivery.clean_stop_search().select(*D.DETAIL_COLUMNS))
    hierarchy = D.area_hierarchy(job.raw("lsoa_lookup"), places, job.sheet("firearm_dealers"), job.sheet("drug_seizures"))
    model = job.variant(stages={"area_hierarchy": stored(hierarchy), "stop_search": details})
    before, dims = {name: tables.read(name) for name in NATURAL_KEYS if exists}, {}

    def keep_keys(name: str, natural: tuple[str, ...]) -> None:
        known = tables.read(f"keys_{name}") if exists else None
        registry = tables.write(f"keys_{name}", extend_keys(known, model.dim(name), natural))
        dims[name] = tables.write(name, with_registered_keys(model.dim(name), registry, natural))

    model.warm([(lambda item=item: keep_keys(*item)) for item in NATURAL_KEYS.items()])
    again = _months_to_resolve(tables.read("incidents"), before, dims) if exists else set()

    last = (tables.read("incidents").agg(F.max("id")).first()[0] or 0) if exists else 0
    numbered = stored(D.number_incidents(conformed).withColumn("id", F.col("id") + F.lit(last)))
    incidents = tables.append("incidents", numbered)
    if again:
        tables.write_months("fact", D.resolve_fact_keys(tables.read("incidents", again), dims), again)
        done = job.spark.createDataFrame(list(again), "y int, m int")
        numbered = numbered.join(F.broadcast(done), F.col("year").eqNullSafe(F.col("y")) & F.col("month").eqNullSafe(F.col("m")), "left_anti")
    fact = tables.append("fact", D.resolve_fact_keys(numbered, dims))
    orphans = check_foreign_keys(fact, {key: dims[name] for key, name in Pipeline.FACT_PARENTS.items()})
    if fact.count() != incidents.count() or not orphans.isEmpty():
        raise ValueError("The refreshed fact has orphan keys or differs from the incidents in number")

    tables.write("places", places)
    tables.write("files", with_earlier("files", files))
    tables.commit()
    return True
