"""Stored tables that change together, month by month.

The rows of every table lie in folders that are never changed once written.
A numbered manifest of one row says which folders make up each table.  A
change writes new folders first and then the next manifest, so readers see all
of it or nothing, a failed change leaves no trace in any table, and months that
a change does not touch keep their files.  A month without folders is empty.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blueline.sources.tables import read_if_present

#: A year and month; None stands for rows without one.
Month = tuple[int | None, int | None]
_MONTH_FOLDER = re.compile(r"/(year=([^/]+)/month=([^/]+))/[^/]+$")
_MANIFEST = "tables array<struct<name:string,schema:string,folders:array<struct<year:int,month:int,folder:string>>>>"


class TableSet:
    """The tables below ``path`` as of one commit, the last one by default.

    ``write``, ``write_months`` and ``append`` prepare the next commit: this
    object reads what it has written, everybody else only after ``commit``.
    The manifest is as long as the number of months, whatever the rows.
    """

    def __init__(self, spark: SparkSession, path: str, version: int | None = None):
        self._spark, self._path = spark, path.rstrip("/")
        manifests = read_if_present(spark, f"{self._path}/manifests")
        if manifests is not None and version is None:
            version = manifests.agg(F.max("version")).first()[0]
        self.version = version or 0
        row = manifests.where(F.col("version") == version).first() if version else None
        if version and row is None:
            raise ValueError(f"No version {version} of the tables in {path}")
        self._tables = {name: (schema, [tuple(folder) for folder in folders]) for name, schema, folders in row.tables} if row else {}

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def months(self, name: str) -> set[Month]:
        """The months of which a table has rows."""
        return {(year, month) for year, month, _ in self._tables[name][1]}

    def read(self, name: str, months: Iterable[Month] | None = None) -> DataFrame:
        """A table, or some months of it, read from only their folders."""
        schema, folders = self._tables[name]
        schema, wanted = StructType.fromJson(json.loads(schema)), None if months is None else set(months)
        paths = [f"{self._path}/data/{folder}" for year, month, folder in folders if wanted is None or (year, month) in wanted]
        if not paths:
            return self._spark.createDataFrame([], schema)
        return self._spark.read.schema(schema).option("basePath", f"{self._path}/data").parquet(*paths).select(schema.names)

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace a whole table that is not kept by month."""
        folder = f"write={uuid.uuid4().hex}"
        rows.write.parquet(f"{self._path}/data/{folder}")
        self._tables[name] = rows.schema.json(), [(None, None, folder)]
        return self.read(name)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Add rows with ``year`` and ``month`` to their months; all else stays."""
        return self._add(name, rows, lambda month: False)

    def write_months(self, name: str, rows: DataFrame, months: Iterable[Month]) -> DataFrame:
        """Let the given months hold just the given rows, which must lie in them; months without rows become empty."""
        months = set(months)
        return self._add(name, rows, months.__contains__)

    def _add(self, name: str, rows: DataFrame, replaced) -> DataFrame:
        write = f"write={uuid.uuid4().hex}"
        path = f"{self._path}/data/{write}"
        rows.hint("rebalance", "year", "month").write.partitionBy("year", "month").parquet(path)
        written = read_if_present(self._spark, path)
        files = written.inputFiles() if written is not None else []
        number = lambda text: int(text) if text.isdigit() else None  # rows without a month have a folder of their own
        added = {(number(found[2]), number(found[3]), f"{write}/{found[1]}") for found in map(_MONTH_FOLDER.search, files)}
        kept = [entry for entry in self._tables.get(name, (None, []))[1] if not replaced(entry[:2])]
        self._tables[name] = rows.schema.json(), kept + sorted(added, key=str)
        return self.read(name)

    def commit(self) -> int:
        """Make all changes visible at once; fails if somebody else has committed since this object read the tables."""
        tables = [(name, schema, folders) for name, (schema, folders) in self._tables.items()]
        row = self._spark.createDataFrame([(tables,)], _MANIFEST).coalesce(1)
        row.write.mode("errorifexists").parquet(f"{self._path}/manifests/version={self.version + 1}")
        self.version += 1
        return self.version
