"""Row-wise arithmetic on measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blueline.functions.text import as_column


def combine_measures(*terms, sign=None, digits: int | None = None) -> Column:
    """Row-wise sum (or signed sum) of terms; one NULL term makes the result NULL."""
    signs = sign or [1] * len(terms)
    out = None
    for t, s in zip(terms, signs):
        t = as_column(t) * s
        out = t if out is None else out + t
    return F.round(out, digits) if digits is not None else out


def coalesce_series(*cols) -> Column:
    """Stitch a series whose label changed: the first non-NULL value."""
    return F.coalesce(*[as_column(c) for c in cols])
