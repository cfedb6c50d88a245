"""Text helpers for spreadsheet cells and area labels.

Spreadsheet cells arrive as text with trailing spaces, footnote digits,
``..`` for missing values and other case.  These helpers turn such cells into
typed values and comparable labels while staying JVM-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number cell: digits with at most one decimal point.
_NUMBER = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"


def as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def measure(c) -> Column:
    """A cell read as a double when its trimmed text is a plain number.

    Anything else (``..``, empty, words) gives NULL rather than an error.
    """
    t = F.trim(as_column(c))
    return F.when(t.rlike(_NUMBER), t.cast("double"))


def measure_int(c) -> Column:
    """:func:`measure` truncated to an integer."""
    return measure(c).cast("int")


def measure_long(c) -> Column:
    return measure(c).cast("long")


def strip(c) -> Column:
    """The text without surrounding white space of any kind: tabs, line breaks and no-break spaces too."""
    return F.regexp_replace(as_column(c), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def norm_key(c) -> Column:
    """Comparison key that ignores case and surrounding white space."""
    return F.lower(strip(c))


def nullif_empty(c) -> Column:
    c = as_column(c)
    return F.when(c != F.lit(""), c)


def strip_footnote(c) -> Column:
    """Trim, then drop trailing groups of a space and digits (``Elsmere 3``)."""
    return strip(F.regexp_replace(strip(c), r"([\s\p{Z}]+[0-9]+)+$", ""))


def canonical_label(c, aliases: Sequence[tuple[str, str]] = (),
                    contains_aliases: Sequence[tuple[str, str]] = ()) -> Column:
    """Canonical form of an area label, used to align names between sources.

    Steps: trim and drop footnote digits; ``&`` becomes ``and`` with single
    spaces; ``X, City of`` becomes ``City of X``; then exact aliases
    (``(variant, official)``, case-insensitive) and "contains" aliases
    (any label containing the pattern becomes the official name).
    """
    s = strip_footnote(c)
    s = F.regexp_replace(s, r"\s*&\s*", " and ")
    s = F.regexp_replace(s, r"(?i)^(.*?),\s*city of$", "City of $1")
    for variant, official in aliases:
        s = F.when(F.lower(s) == F.lit(variant.lower()), F.lit(official)).otherwise(s)
    for pattern, official in contains_aliases:
        s = F.when(F.lower(s).contains(pattern.lower()), F.lit(official)).otherwise(s)
    return s


def clean_text(c, digits: bool = False, punctuation: bool = False) -> Column:
    """Trim a string; optionally strip digits and punctuation first.

    Inner spaces are kept and case is unchanged; NULL stays NULL.
    """
    s = as_column(c)
    if digits:
        s = F.regexp_replace(s, r"[0-9]", "")
    if punctuation:
        s = F.regexp_replace(s, r"[\p{Punct}]", "")
    return F.trim(s)


def recode(c, groups: dict[str, Sequence[str]]) -> Column:
    """Map exact values to a label; other values (and NULL) pass through."""
    c = as_column(c)
    out = c
    for label, values in groups.items():
        out = F.when(c.isin(list(values)), F.lit(label)).otherwise(out)
    return out


def slice_text(c, start: int, length: int | None = None) -> Column:
    """``SUBSTRING`` with 1-based start; the rest of the text when ``length`` is None."""
    c = as_column(c)
    return F.substring(c, start, 1 << 30) if length is None else F.substring(c, start, length)
