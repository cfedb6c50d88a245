"""The whole job from raw tables to the written star schema, in dependency order.

A :class:`Pipeline` binds a session, a source folder of raw tables and a
warehouse.  Each stage is built once per pipeline, written where the job
keeps it, and read back, so every later stage starts from stored Parquet
(short lineage, no recomputation after a lost executor) and several
queries in one process share the stored tables.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blueline.operators.checks import check_foreign_keys, union_all
from blueline.operators.spatial import build_cell_index, choose_cell_size
from blueline.plans import analytics as A
from blueline.plans import boundaries as B
from blueline.plans import cleanse as C
from blueline.plans import locate as L
from blueline.plans import sheets as S
from blueline.plans import star as D
from blueline.plans import vocabulary as V
from blueline.plans.audit import expected_members
from blueline.session import Warehouse
from blueline.sources.tables import read_table


class Pipeline:
    """Stages of the star-schema build over one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                 as_of: date = V.DEFAULT_AS_OF):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.warehouse = warehouse or Warehouse(spark)
        self.as_of = as_of
        self._tables: dict[str, DataFrame] = {}
        self._done: dict[str, DataFrame] = {}
        self._scalars: dict[str, float] = {}
        self._lock = threading.Lock()
        self._stage_locks: dict[str, threading.Lock] = {}
        self._fact_checked = False

    # -- plumbing ----------------------------------------------------------

    def raw(self, name: str) -> DataFrame:
        return self._tables[name] if name in self._tables else read_table(self.spark, self.source_dir, name)

    #: Stages that boundaries and sheets decide, whatever the incidents.
    REFERENCE_STAGES = ("force_boundaries", "lsoa_boundaries", "force_cells", "lsoa_cells")

    def variant(self, tables: dict[str, DataFrame] | None = None, stages: dict[str, DataFrame] | None = None) -> Pipeline:
        """The same job with other raw tables of incidents or with given stages; boundary and sheet stages are shared."""
        self.warm([self.force_index, self.lsoa_index] + [(lambda n=n: self.sheet(n)) for n in self.SHEETS])
        other = Pipeline(self.spark, self.source_dir, as_of=self.as_of)
        shared = (*self.REFERENCE_STAGES, *self.SHEETS)
        other._done = {name: self._done[name] for name in shared} | (stages or {})
        other._scalars, other._tables = dict(self._scalars), tables or {}
        return other

    def _key_lock(self, name: str) -> threading.Lock:
        with self._lock:
            return self._stage_locks.setdefault(name, threading.Lock())

    def _stage(self, name: str, build, layer: str = "clean", partition_by=None) -> DataFrame:
        """Build, store and read back a stage once; concurrent callers wait for it."""
        with self._key_lock(name):
            if name not in self._done:
                self._done[name] = self.warehouse.write(build(), layer, name, partition_by)
            return self._done[name]

    def warm(self, thunks, workers: int = 8) -> None:
        """Build independent stages concurrently.

        Each thunk builds one stage and, through the stage memo, whatever it
        depends on; a stage already being built by another thread is waited
        for, not rebuilt.  Spark runs the resulting jobs side by side, which
        keeps executors busy while small stages commit.
        """
        with ThreadPoolExecutor(max_workers=workers) as pool:
            for f in [pool.submit(t) for t in thunks]:
                f.result()

    # -- feeds ---------------------------------------------------------------

    def clean_street(self) -> DataFrame:
        return self._stage("street", lambda: C.clean_street(self.raw("street_records")))

    def clean_stop_search(self) -> DataFrame:
        return self._stage("stop_search", lambda: C.clean_stop_search(self.raw("search_records")))

    def clean_outcomes(self) -> DataFrame:
        return self._stage("outcomes", lambda: C.clean_outcomes(self.raw("outcome_records"), self.clean_street()))

    # -- boundaries and locating ------------------------------------------

    def force_boundaries(self) -> DataFrame:
        return self._stage("force_boundaries", lambda: B.force_boundaries(self.raw("force_shapes")), "geo")

    def lsoa_boundaries(self) -> DataFrame:
        return self._stage("lsoa_boundaries", lambda: B.lsoa_boundaries(self.raw("lsoa_shapes")), "geo")

    def _cell(self, name: str, boundaries: DataFrame) -> float:
        with self._key_lock("cell:" + name):
            if name not in self._scalars:
                self._scalars[name] = choose_cell_size(boundaries)
            return self._scalars[name]

    def force_index(self) -> tuple[DataFrame, float]:
        fb = self.force_boundaries().select(F.col("area_code").alias("force_code"),
                                            F.col("area_name").alias("force_name"), "polygons", "bbox")
        cell = self._cell("force", fb)
        idx = self._stage("force_cells", lambda: build_cell_index(fb, ["force_code", "force_name"], cell), "geo")
        return idx, cell

    def lsoa_index(self) -> tuple[DataFrame, float]:
        lb = self.lsoa_boundaries().select("lsoa_code", "lsoa_name", "polygons", "bbox")
        cell = self._cell("lsoa", lb)
        idx = self._stage("lsoa_cells", lambda: build_cell_index(lb, ["lsoa_code", "lsoa_name"], cell), "geo")
        return idx, cell

    def locate_street(self) -> DataFrame:
        def build():
            idx, cell = self.force_index()
            return L.locate_street(self.clean_street(), idx, cell)
        return self._stage("located_street", build)

    def locate_stop_search(self) -> DataFrame:
        def build():
            self.warm([self.force_index, self.lsoa_index, self.clean_stop_search])
            fi, fc = self.force_index()
            li, lc = self.lsoa_index()
            return L.locate_stop_search(self.clean_stop_search(), fi, fc, li, lc)
        return self._stage("located_stop_search", build)

    # -- sheets --------------------------------------------------------------

    def grid(self) -> DataFrame:
        return self.raw("sheet_grid")

    def forces_raw(self) -> DataFrame:
        return self.raw("force_shapes").select("pfa16cd", "pfa16nm")

    def sheet(self, name: str) -> DataFrame:
        """A reshaped statistical table by name, built and stored once."""
        g = self.grid
        fr = self.forces_raw
        builders = {
            "firearm_certificates": lambda: S.firearm_certificates(g()),
            "shotgun_certificates": lambda: S.shotgun_certificates(g()),
            "firearm_dealers": lambda: S.firearm_dealers(g()),
            "certificates_by_gender": lambda: S.certificates_by_gender(g(), fr()),
            "certificates_by_age": lambda: S.certificates_by_age(g(), fr()),
            "firearm_offences_by_injury": lambda: S.firearm_offences_by_injury(g()),
            "firearm_offences_by_location": lambda: S.firearm_offences_by_location(g()),
            "firearm_offences_by_type": lambda: S.firearm_offences_by_type(g()),
            "firearm_offences_by_area": lambda: S.firearm_offences_by_area(g(), fr()),
            "knife_offences_by_age": lambda: S.knife_offences_by_age(g()),
            "knife_offences_by_outcome": lambda: S.knife_offences_by_outcome(g()),
            "knife_offences_by_type": lambda: S.knife_offences_by_type(g()),
            "knife_offences_by_area": lambda: S.knife_offences_by_area(g()),
            "taser_use": lambda: S.taser_use(g(), fr()),
            "drug_deaths": lambda: S.drug_deaths(g()),
            "drug_seizures": lambda: S.drug_seizures(g(), fr()),
            "drug_seizure_snapshot": lambda: S.drug_seizure_snapshot(g(), fr()),
            "drug_admissions": lambda: S.drug_admissions(g(), self.raw("lsoa_lookup")),
            "drug_admissions_wide": lambda: S.drug_admissions_wide(self.sheet("drug_admissions")),
            "drug_survey": lambda: S.drug_survey(g(), self.raw("lsoa_lookup")),
            "drug_survey_wide": lambda: S.drug_survey_wide(self.sheet("drug_survey")),
            "deprivation_england": lambda: S.deprivation_england(self.raw("deprivation_england")),
            "deprivation_wales": lambda: S.deprivation_wales(g()),
            "lsoa_population": lambda: S.lsoa_population(self.raw("lsoa_population")),
            "canonical_force_names": lambda: S.canonical_force_names(g(), fr()),
        }
        return self._stage(name, builders[name], "stats")

    # -- model -----------------------------------------------------------------

    def area_hierarchy(self) -> DataFrame:
        def build():
            self.warm([self.locate_street, lambda: self.sheet("firearm_dealers"),
                       lambda: self.sheet("drug_seizures")])
            return D.area_hierarchy(self.raw("lsoa_lookup"), D.street_places(self.locate_street()),
                                    self.sheet("firearm_dealers"), self.sheet("drug_seizures"))
        return self._stage("area_hierarchy", build, "geo")

    def _dim_inputs(self, name: str) -> list:
        """Stages a dimension reads, so they can be built side by side first."""
        def sh(*names):
            return [(lambda n=n: self.sheet(n)) for n in names]

        def dm(*names):
            return [(lambda n=n: self.dim(n)) for n in names]
        return {
            "dim_geo": [self.area_hierarchy, self.lsoa_boundaries, self.force_boundaries]
            + sh("deprivation_england", "deprivation_wales"),
            "dim_population": sh("lsoa_population"),
            "dim_search_details": [self.clean_stop_search],
            "dim_yearly_force": dm("dim_date", "dim_geo")
            + sh("firearm_certificates", "shotgun_certificates", "firearm_dealers", "firearm_offences_by_area",
                 "knife_offences_by_area", "taser_use", "drug_seizures"),
            "dim_yearly_region": dm("dim_date", "dim_geo")
            + sh("drug_survey_wide", "drug_deaths", "drug_admissions_wide"),
            "dim_yearly_nation": dm("dim_date")
            + sh("firearm_offences_by_injury", "firearm_offences_by_location", "firearm_offences_by_type",
                 "knife_offences_by_type", "knife_offences_by_age", "knife_offences_by_outcome"),
        }.get(name, [])

    def dim(self, name: str) -> DataFrame:
        builders = {
            "dim_geo": lambda: D.dim_geo(self.area_hierarchy(), self.lsoa_boundaries(), self.force_boundaries(),
                                         self.sheet("deprivation_england"), self.sheet("deprivation_wales")),
            "dim_population": lambda: D.dim_population(self.sheet("lsoa_population")),
            "dim_date": lambda: D.dim_date(self.spark, V.CALENDAR_START, self.as_of),
            "dim_crime_outcome": lambda: D.dim_crime_outcome(self.spark),
            "dim_search_details": lambda: D.dim_search_details(self.spark, self.clean_stop_search()),
            "dim_yearly_force": lambda: D.dim_yearly_force(
                self.dim("dim_date"), self.dim("dim_geo"), self.sheet("firearm_certificates"),
                self.sheet("shotgun_certificates"), self.sheet("firearm_dealers"),
                self.sheet("firearm_offences_by_area"), self.sheet("knife_offences_by_area"),
                self.sheet("taser_use"), self.sheet("drug_seizures"), self.forces_raw()),
            "dim_yearly_region": lambda: D.dim_yearly_region(
                self.dim("dim_date"), self.dim("dim_geo"), self.sheet("drug_survey_wide"),
                self.sheet("drug_deaths"), self.sheet("drug_admissions_wide")),
            "dim_yearly_nation": lambda: D.dim_yearly_nation(
                self.dim("dim_date"), self.sheet("firearm_offences_by_injury"),
                self.sheet("firearm_offences_by_location"), self.sheet("firearm_offences_by_type"),
                self.sheet("knife_offences_by_type"), self.sheet("knife_offences_by_age"),
                self.sheet("knife_offences_by_outcome")),
        }
        inputs = self._dim_inputs(name)

        def build():
            if inputs:
                self.warm(inputs)
            return builders[name]()
        return self._stage(name, build, "model")

    DIMENSIONS = ("dim_geo", "dim_population", "dim_date", "dim_yearly_force", "dim_yearly_region",
                  "dim_yearly_nation", "dim_search_details", "dim_crime_outcome")

    def dims(self) -> dict[str, DataFrame]:
        return {n: self.dim(n) for n in self.DIMENSIONS}

    def conform_incidents(self) -> DataFrame:
        def build():
            self.warm([self.locate_street, self.locate_stop_search])
            return D.conform_incidents(self.locate_street(), self.locate_stop_search(),
                                       self.raw("crime_type_map"), self.raw("outcome_map"))
        return self._stage("conformed_incidents", build, "model")

    SHEETS = ("firearm_certificates", "shotgun_certificates", "firearm_dealers", "certificates_by_gender",
              "certificates_by_age", "firearm_offences_by_injury", "firearm_offences_by_location",
              "firearm_offences_by_type", "firearm_offences_by_area", "knife_offences_by_age",
              "knife_offences_by_outcome", "knife_offences_by_type", "knife_offences_by_area", "taser_use",
              "drug_deaths", "drug_seizures", "drug_seizure_snapshot", "drug_admissions_wide",
              "drug_survey_wide", "deprivation_england", "deprivation_wales", "lsoa_population")

    def warm_model(self) -> None:
        """Build every stage the fact needs; each starts as soon as its own inputs are stored."""
        self.warm([self.lsoa_index, self.force_index, self.clean_street, self.clean_stop_search]
                  + [(lambda n=n: self.sheet(n)) for n in self.SHEETS]
                  + [self.locate_street, self.locate_stop_search, self.clean_outcomes, self.area_hierarchy]
                  + [(lambda n=n: self.dim(n)) for n in self.DIMENSIONS] + [self.conform_incidents],
                  workers=16)

    def fact_incidents(self) -> DataFrame:
        """The fact, stored partitioned by year and month (month replaced as a unit).

        After writing, the fact is checked: every non-NULL key must have a
        dimension row and the row count must equal the conformed incidents.
        """
        def build():
            self.warm_model()
            numbered = D.number_incidents(self.conform_incidents())
            return D.resolve_fact_keys(numbered, self.dims())
        with self._key_lock("fact_checked"):
            fact = self._stage("fact_incidents", build, "model", partition_by=["year", "month"])
            if not self._fact_checked:
                self.verify_fact(fact)
                self._fact_checked = True
        return fact

    FACT_PARENTS = {"date_id": "dim_date", "geo_id": "dim_geo", "crime_outcome_id": "dim_crime_outcome",
                    "details_id": "dim_search_details", "yearly_force_id": "dim_yearly_force",
                    "yearly_region_id": "dim_yearly_region", "yearly_nation_id": "dim_yearly_nation",
                    "population_id": "dim_population"}

    def fact_orphans(self, fact: DataFrame) -> DataFrame:
        return check_foreign_keys(fact, {k: self.dim(d) for k, d in self.FACT_PARENTS.items()})

    def verify_fact(self, fact: DataFrame) -> None:
        """Raise when the fact has orphan keys or lost or gained incidents."""
        orphans = self.fact_orphans(fact).count()
        if orphans:
            raise ValueError(f"fact has {orphans} orphan key values")
        if fact.count() != self.conform_incidents().count():
            raise ValueError("fact row count differs from the conformed incidents")

    def dimension_rows(self) -> DataFrame:
        """``dimension``, ``expected`` and ``rows``: the members that the inputs call for and those that are stored."""
        boundaries = {"lsoa_code": self.lsoa_boundaries().select("lsoa_code"),
                      "force_code": self.force_boundaries().select(F.col("area_code").alias("force_code"))}
        deprivation = self.sheet("deprivation_england").select("lsoa_code").union(self.sheet("deprivation_wales").select("lsoa_code"))
        expected = expected_members(self.area_hierarchy(), boundaries, deprivation, self.sheet("lsoa_population"),
                                    self.clean_stop_search(), self.as_of)
        rows = union_all([table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dimension"), "rows")
                          for name, table in self.dims().items()])
        return expected.join(rows, "dimension").select("dimension", "expected", "rows")

    def verify_dimensions(self) -> None:
        """Raise when a dimension has lost or gained members."""
        wrong = self.dimension_rows().where("rows <> expected").collect()
        if wrong:
            raise ValueError("; ".join(f"{name} has {rows} rows, expected {expected}" for name, expected, rows in wrong))

    def supplementary(self, name: str) -> DataFrame:
        """A supplementary force table with the yearly force key attached."""
        src = {"seizure_snapshot": "drug_seizure_snapshot", "certificates_by_age": "certificates_by_age",
               "certificates_by_gender": "certificates_by_gender"}[name]

        def build():
            yf = self.dim("dim_yearly_force").select(F.col("id").alias("yearly_force_id"), "year", "force_code")
            return self.sheet(src).join(yf, ["year", "force_code"], "left")
        return self._stage("supp_" + name, build, "model")

    # -- analysis inputs ----------------------------------------------------

    def cells(self) -> DataFrame:
        """Fact counts per geography, month and crime outcome with their attributes."""
        return self._stage("fact_cells", lambda: A.fact_cells(
            self.fact_incidents(), self.dim("dim_geo"), self.dim("dim_date"),
            self.dim("dim_crime_outcome")), "marts")

    def dashboard_extract(self) -> DataFrame:
        return self._stage("dashboard_extract", lambda: A.dashboard_extract(self.fact_incidents(), self.dims()), "marts")

    def crime_by_area(self) -> DataFrame:
        return self._stage("crime_by_area", lambda: A.crime_by_area(self.cells()), "marts")

    def crime_rate_per_thousand(self) -> DataFrame:
        return self._stage("crime_rate_per_thousand", lambda: A.crime_rate_per_thousand(
            self.cells(), self.dim("dim_geo"), self.dim("dim_population")), "marts")


_PIPELINES: dict[tuple[str, str], Pipeline] = {}
_GUARD = threading.Lock()


def calendar_as_of(spark: SparkSession) -> date:
    """The calendar's "now": ``spark.blueline.calendarAsOf`` (YYYY-MM-DD) or the default."""
    text = spark.conf.get("spark.blueline.calendarAsOf", None)
    return date.fromisoformat(text) if text else V.DEFAULT_AS_OF


def pipeline_for(spark: SparkSession, source_dir: str) -> Pipeline:
    """The pipeline of this session and source folder, created on first use."""
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"))
    with _GUARD:
        if key not in _PIPELINES:
            _PIPELINES[key] = Pipeline(spark, source_dir, as_of=calendar_as_of(spark))
        return _PIPELINES[key]


def new_run(spark: SparkSession, source_dir: str) -> Pipeline:
    """Start a fresh run (new run folder) for a source folder whose tables changed."""
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"))
    with _GUARD:
        _PIPELINES[key] = Pipeline(spark, source_dir, as_of=calendar_as_of(spark))
        return _PIPELINES[key]
