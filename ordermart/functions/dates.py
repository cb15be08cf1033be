"""Date helpers; all work on zone-free values, so the session time zone never matters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_date(col: Column | str) -> Column:
    """Calendar date of a ``timestamp_ntz`` (drops the time of day)."""
    return _col(col).cast("date")


def month_start(col: Column | str) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(_col(col), "month")


def days_between(end: Column | str, start: Column | str) -> Column:
    """Calendar days from ``start`` to ``end``; NULL if either is NULL."""
    return F.datediff(_col(end), _col(start))


def month_offset(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from the month of ``earlier`` to the month of ``later``."""
    a, b = _col(later), _col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("int")
