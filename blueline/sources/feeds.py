"""The three incident feeds: fixed schemas, width rules and CSV readers.

Feed files are comma-separated with a header line, CRLF line ends and code
page 1252.  Every column is a nullable string.  Each column has a maximum
width in characters; an over-long value rejects its row, except in lenient
columns, where it is cut to the width.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blueline.functions.text import nullif_empty


@dataclass(frozen=True)
class Feed:
    name: str          # 'street', 'search' or 'outcomes'
    glob: str          # file-name filter of the feed's CSV files
    columns: tuple     # (column, width, lenient) in file order

    @property
    def names(self) -> list[str]:
        return [c for c, _, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.names])


# Column widths of the feed files; True marks a lenient (truncating) column.
STREET = Feed("street", "*street.csv", (
    ("crime_id", 200, False), ("month", 50, False), ("reported_by", 200, False),
    ("falls_within", 200, False), ("longitude", 50, False), ("latitude", 50, False),
    ("location", 100, False), ("lsoa_code", 50, False), ("lsoa_name", 100, False),
    ("crime_type", 500, False), ("last_outcome_category", 1000, True), ("context", 1000, False),
))
SEARCH = Feed("search", "*search.csv", (
    ("search_type", 100, False), ("search_date", 50, False),
    ("part_of_a_policing_operation", 50, False), ("policing_operation", 50, True),
    ("latitude", 50, False), ("longitude", 50, False), ("gender", 50, False),
    ("age_range", 50, False), ("self_defined_ethnicity", 100, False),
    ("officer_defined_ethnicity", 100, False), ("legislation", 1000, False),
    ("object_of_search", 1000, False), ("outcome", 1000, True),
    ("outcome_linked_to_object_of_search", 1000, True),
    ("removal_of_more_than_just_outer_clothing", 1000, True),
))
OUTCOMES = Feed("outcomes", "*outcomes.csv", (
    ("crime_id", 200, False), ("month", 50, False), ("reported_by", 200, False),
    ("falls_within", 200, False), ("longitude", 50, False), ("latitude", 50, False),
    ("location", 100, False), ("lsoa_code", 50, False), ("lsoa_name", 100, False),
    ("outcome_type", 1000, True),
))
FEEDS = {f.name: f for f in (STREET, SEARCH, OUTCOMES)}


def _cp1252_fix(c: Column) -> Column:
    """Spark's CSV reader has no code page 1252, so files are read as ISO-8859-1
    and the 0x80-0x9F range is mapped to the characters code page 1252 puts there."""
    src, dst = [], []
    for b in range(0x80, 0xA0):
        try:
            ch = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        src.append(chr(b))
        dst.append(ch)
    # Most values are plain ASCII, which is quick to see and needs no mapping.
    return F.when(F.octet_length(c) == F.length(c), c).otherwise(F.translate(c, "".join(src), "".join(dst)))


def relative_path(root: str) -> Column:
    """Path of the scanned file below ``root``."""
    store = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
    below = len(re.sub(store, "", root.rstrip("/"))) + 1
    # Spark gives the path URL-encoded, where a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substring(F.regexp_replace(path, store, ""), below + 1, 1 << 20)


def read_csv_tree(spark: SparkSession, paths: str | Sequence[str], root: str, feed: Feed,
                  recursive: bool = True) -> DataFrame:
    """Read feed CSV files (a folder tree or a list of files) with the fixed schema.

    No schema inference; quotes are honoured (a doubled quote is a quote
    character); empty fields become NULL; ``source_file`` is the file path
    below ``root``.
    """
    reader = (spark.read.schema(feed.schema)
              .option("header", True).option("encoding", "ISO-8859-1")
              .option("quote", '"').option("escape", '"')
              .option("mode", "PERMISSIVE"))
    if recursive and isinstance(paths, str):
        reader = reader.option("recursiveFileLookup", True).option("pathGlobFilter", feed.glob)
    df = reader.csv(paths if isinstance(paths, str) else list(paths))
    return df.select(*[nullif_empty(_cp1252_fix(F.col(c))).alias(c) for c in feed.names],
                     relative_path(root).alias("source_file"))


def width_violations(df: DataFrame, feed: Feed) -> DataFrame:
    """One row per (input row, column) whose value is longer than the column width.

    Columns: feed, source_file, column_name, length, width, action
    ('truncate' for lenient columns, 'reject' otherwise).  Repeated input
    rows give repeated output rows.
    """
    checks = [F.when(F.length(F.col(c)) > w, F.struct(
        F.lit(c).alias("column_name"), F.length(F.col(c)).alias("length"),
        F.lit(w).alias("width"), F.lit("truncate" if lenient else "reject").alias("action")))
        for c, w, lenient in feed.columns]
    hits = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (df.select(F.lit(feed.name).alias("feed"), "source_file", F.explode(hits).alias("v"))
            .select("feed", "source_file", "v.column_name", "v.length", "v.width", "v.action"))


def rejected(feed: Feed) -> Column:
    """True when any strict column of the row is over-long."""
    cond = F.lit(False)
    for c, w, lenient in feed.columns:
        if not lenient:
            cond = cond | F.coalesce(F.length(F.col(c)) > w, F.lit(False))
    return cond


def truncate_lenient(df: DataFrame, feed: Feed) -> DataFrame:
    cols = []
    for c, w, lenient in feed.columns:
        cols.append(F.substring(F.col(c), 1, w).alias(c) if lenient else F.col(c))
    extra = [c for c in df.columns if c not in feed.names]
    return df.select(*cols, *extra)


def split_unquoted(lines: DataFrame, columns: Sequence[str], value: str = "value") -> DataFrame:
    """Split lines on every comma, quotes kept as data.

    The first ``len(columns) - 1`` commas end fields; the last field is the
    rest of the line, commas included.  Empty fields become NULL.  Other
    columns of ``lines`` are kept after the split fields.
    """
    parts = F.split(F.col(value), ",", len(columns))
    fields = [nullif_empty(F.get(parts, F.lit(i))).alias(c) for i, c in enumerate(columns)]
    keep = [c for c in lines.columns if c != value]
    return lines.select(*fields, *keep)


def read_unquoted_tree(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """Read feed files the damaging way: text lines split on every comma.

    Files are in code page 1252.  The first line of each file is its heading,
    whatever it says, and is dropped.  A line with too few commas leaves its
    last columns NULL.  This reproduces the column shift that a reader ignoring
    quotes causes, which the repair steps then undo.
    """
    lines = (spark.read.schema("value string").option("recursiveFileLookup", True).option("pathGlobFilter", feed.glob)
             .option("header", True).option("encoding", "ISO-8859-1").option("quote", "").option("sep", "\u0001")
             .csv(root).select(_cp1252_fix(F.col("value")).alias("value"), relative_path(root).alias("source_file")))
    return split_unquoted(lines, feed.names)
