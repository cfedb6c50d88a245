"""Period labels of the feeds and sheets turned into integer years, quarters and months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blueline.functions.text import as_column


def _int_of(extracted: Column) -> Column:
    return F.when(F.length(extracted) > 0, extracted.cast("int"))


def year_after_slash(c) -> Column:
    """``08/09``, ``2015/16`` and ``2016/17 7`` give 2009, 2016 and 2017."""
    return _int_of(F.regexp_extract(as_column(c), r"/([0-9]{2})", 1)) + 2000


def year_ending_march(c) -> Column:
    """``Apr '10 to Mar '113`` gives 2011: the two digits after ``Mar '``."""
    return _int_of(F.regexp_extract(as_column(c), r"Mar '([0-9]{2})", 1)) + 2000


def year_last_two_digits(c) -> Column:
    """``Jul13-Dec13`` gives 2013."""
    return _int_of(F.regexp_extract(F.trim(as_column(c)), r"([0-9]{2})$", 1)) + 2000


def quarter_label_year(c) -> Column:
    """Year of ``Q2 2015`` or ``Total 2015``: the last four characters."""
    return _int_of(F.regexp_extract(F.right(F.trim(as_column(c)), F.lit(4)), r"^([0-9]{4})$", 1))


def quarter_label_quarter(c) -> Column:
    """``Q1``..``Q3`` prefixes give 1..3; anything else is the fourth quarter."""
    t = F.trim(as_column(c))
    return (F.when(t.startswith("Q1"), 1).when(t.startswith("Q2"), 2)
            .when(t.startswith("Q3"), 3).otherwise(4))


def split_year_month(c) -> tuple[Column, Column]:
    """``2017-03`` gives ``(2017, 3)``; malformed text gives NULLs."""
    c = as_column(c)
    year = _int_of(F.regexp_extract(c, r"^\s*([0-9]{4})-", 1))
    month = _int_of(F.regexp_extract(c, r"^\s*[0-9]{4}-([0-9]{1,2})", 1))
    return year, month


def to_minute(c) -> Column:
    """Local timestamp of an ISO text, offset ignored, rounded to the nearest minute.

    The first 19 characters are read; 30 seconds or more round up, so
    ``2017-12-31T23:59:45+01:00`` gives ``2018-01-01 00:00``.  Text that is
    not a valid date and time gives NULL instead of failing the job.
    """
    text = F.substring(as_column(c), 1, 19)
    pattern = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})$"
    part = [F.regexp_extract(text, pattern, i).try_cast("int") for i in range(1, 7)]
    ok = text.rlike(pattern)
    valid = ok & F.try_make_timestamp_ntz(*part).isNotNull()
    minute = F.try_make_timestamp_ntz(*part[:5], F.lit(0))
    return F.when(valid & (part[5] >= 30), minute + F.expr("INTERVAL 1 MINUTE")).when(valid, minute)


def season_of_month(month) -> Column:
    """March to May is Spring, June to August Summer, September to November Autumn."""
    m = as_column(month)
    return (F.when(m.between(3, 5), "Spring").when(m.between(6, 8), "Summer")
            .when(m.between(9, 11), "Autumn").otherwise("Winter"))


def calendar_parts(d) -> dict[str, Column]:
    """Year, quarter, month, next month and season of a date."""
    d = as_column(d)
    return {"year": F.year(d), "quarter": F.quarter(d), "month": F.month(d),
            "next_month": F.month(F.add_months(d, 1)), "season": season_of_month(F.month(d))}


def half_year_to_year(c) -> Column:
    """``Jan09 - Jun09`` and ``Jul13-Dec13`` give 2009 and 2013."""
    return year_last_two_digits(c)
