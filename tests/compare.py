"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

from blueline.sources.tables import RAW_TABLES


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def duckdb_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def same_bag(a_rows, b_rows) -> tuple[bool, str]:
    a = Counter(tuple(_norm(x) for x in r) for r in a_rows)
    b = Counter(tuple(_norm(x) for x in r) for r in b_rows)
    if a == b:
        return True, ""
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, f"spark-only {only_a}\nsql-only {only_b}\nsizes {sum(a.values())} vs {sum(b.values())}"


SPARK_TO_DUCKDB = {"int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE", "string": "VARCHAR",
                   "boolean": "BOOLEAN", "timestamp_ntz": "TIMESTAMP"}


def duckdb_types(source_dir: str, sql: str) -> dict[str, str]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    body = "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))
    return {r[0]: r[1] for r in con.execute(f"DESCRIBE ({body})").fetchall()}


def duckdb_type_name(dt) -> str:
    """The DuckDB spelling of a Spark data type (nested types included)."""
    from pyspark.sql import types as T
    if isinstance(dt, T.ArrayType):
        return duckdb_type_name(dt.elementType) + "[]"
    if isinstance(dt, T.StructType):
        return "STRUCT(" + ", ".join(f"{f.name} {duckdb_type_name(f.dataType)}" for f in dt.fields) + ")"
    return SPARK_TO_DUCKDB.get(dt.simpleString(), dt.simpleString().upper())


def type_mismatches(schema, types: dict[str, str]) -> list[str]:
    out = []
    for f in schema.fields:
        want = duckdb_type_name(f.dataType)
        if types.get(f.name) != want:
            out.append(f"{f.name}: {want} vs {types.get(f.name)}")
    return out
