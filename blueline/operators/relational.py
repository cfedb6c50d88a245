"""Small relational operators the cleansing and modelling jobs are written with.

Each is a thin, named composition of DataFrame calls, so the jobs read as
the steps they perform (select and rename, drop total rows, join to known
keys, keep one row per key, ...) while Catalyst still sees one plan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blueline.functions.text import norm_key


# --- projections, filters and predicates ------------------------------------

def with_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Tag every row with literal values (a year, a domain, a rank source)."""
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


def exclude_categories(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Drop NULLs and the listed categories, comparing without case or surrounding spaces."""
    return df.filter(F.col(col).isNotNull() & ~norm_key(col).isin([v.lower().strip() for v in values]))


def drop_total_rows(df: DataFrame, col: str, exact: Sequence[str] = (), prefixes: Sequence[str] = (),
                    contains: Sequence[str] = (), max_len: int | None = None,
                    drop_null: bool = True) -> DataFrame:
    """Remove subtotal, heading and footnote rows by their label.

    Labels are compared trimmed and without case: exact names, prefixes
    (such as ``*``), contained words, and labels of ``max_len`` or more
    characters.  NULL labels are dropped unless ``drop_null`` is False.
    """
    lab = norm_key(col)
    bad = F.lit(False)
    if exact:
        bad = bad | lab.isin([e.lower().strip() for e in exact])
    for p in prefixes:
        bad = bad | lab.startswith(p.lower())
    for w in contains:
        bad = bad | lab.contains(w.lower())
    if max_len is not None:
        bad = bad | (F.length(F.trim(F.col(col))) >= max_len)
    keep = ~F.coalesce(bad, F.lit(False))
    if drop_null:
        keep = keep & F.col(col).isNotNull()
    return df.filter(keep)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where the predicate is true; rows where it is NULL stay."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def repair_shifted(df: DataFrame, marker: Column, columns: Sequence[str],
                   last: Column | None = None) -> DataFrame:
    """Move columns one place left on rows where ``marker`` is true.

    ``columns`` lists the shifted columns in file order; each takes the
    value of the next one, and the last takes ``last`` (for instance the
    final field cut at its first comma).  One projection, no shuffle.
    """
    repl = {}
    for i, c in enumerate(columns):
        nxt = F.col(columns[i + 1]) if i + 1 < len(columns) else (last if last is not None else F.lit(None))
        repl[c] = F.when(marker, nxt).otherwise(F.col(c))
    return df.withColumns(repl)


# --- joins ---------------------------------------------------------------------

def inner_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Equi-join; unmatched rows on either side are dropped."""
    return left.join(right, list(keys), "inner")


def left_enrich(spine: DataFrame, tables: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """A chain of left equi-joins that keeps every spine row.

    Each table should hold one row per key (reduce it first), so the spine
    is never multiplied.
    """
    out = spine
    for t, keys in tables:
        out = out.join(t, list(keys), "left")
    return out


def dense_grid(axes: Sequence[DataFrame]) -> DataFrame:
    """Every combination of the distinct values of small lookup axes.

    Each later axis is folded into a one-row array and exploded, so no join
    pairs two large inputs.
    """
    out = axes[0].distinct()
    for ax in axes[1:]:
        cols = ax.columns
        arr = ax.distinct().agg(F.collect_list(F.struct(*cols)).alias("__vals"))
        out = (out.join(F.broadcast(arr), how="inner")
               .select(*out.columns, F.explode("__vals").alias("__v"))
               .select(*out.columns, *[F.col("__v")[c].alias(c) for c in cols]))
    return out


def keep_known_keys(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join: rows whose keys occur in the lookup; never multiplies rows."""
    return df.join(lookup.select(*keys), list(keys), "left_semi")


# --- aggregation, windows, sorts and sets ---------------------------------------

def min_by_group(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.min(m).alias(m) for m in measures])


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct projection; NULLs compare equal."""
    return (df.select(*columns) if columns else df).distinct()


def partition_min(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Replace each value with its group minimum, keeping every row.

    The minimum is aggregated per key and joined back, so a hot key is
    combined map-side instead of gathered into one window partition.
    """
    mins = df.groupBy(*keys).agg(F.min(value).alias("__min"))
    return df.join(mins, list(keys), "left").withColumn(value, F.col("__min")).drop("__min").select(*df.columns)


def head_rows(df: DataFrame, n: int, order_col: str = "row_no", first_row: int = 1) -> DataFrame:
    """The first ``n`` rows of a sheet from ``first_row``, by its explicit row number."""
    return df.filter(F.col(order_col).between(first_row, first_row + n - 1))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Positional bag union; identical rows stay separate."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.union(d)
    return out


# --- sources and sinks -------------------------------------------------------------


def count_containing(rows: DataFrame, label: str, texts: DataFrame, text: str, name: str) -> DataFrame:
    """Add as ``name`` how many rows of ``texts`` contain the row's ``label`` anywhere, whatever the case.

    Every text is taken apart into its substrings, so that containment becomes
    an equality join, of any size on either side.  Meant for short texts such
    as names: one of n characters has up to n * (n + 1) / 2 parts.  A missing
    label is contained in nothing.
    """
    whole = F.lower(F.col(text))
    starts = F.sequence(F.lit(1), F.length(whole))
    parts = F.flatten(F.transform(starts, lambda i: F.transform(
        F.sequence(F.lit(1), F.length(whole) - i + 1), lambda n: F.substring(whole, i, n))))
    counts = (texts.where(F.length(text) > 0).select(F.explode(F.array_distinct(parts)).alias("__part"))
              .groupBy("__part").agg(F.count(F.lit(1)).alias("__n")))
    joined = rows.join(counts, F.lower(F.col(label)) == F.col("__part"), "left")
    return joined.select(*rows.columns, F.coalesce("__n", F.lit(0)).cast("long").alias(name))
