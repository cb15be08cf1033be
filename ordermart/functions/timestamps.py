"""Purchase and milestone time texts: which are valid, and parsing them without a time zone.

Accepted texts are ``YYYY-MM-DD``, ``YYYY-MM-DD HH:MM:SS`` and the same with ``T``
instead of the blank, the time forms optionally with a fraction of up to six digits,
naming a real calendar date (year 0001 or later) and a time of day with hours 00-23.
A date alone means midnight. Values become ``timestamp_ntz``, so local times that a
zone would skip stay as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an accepted text; calendar and clock validity are checked by the cast.
TIMESTAMP_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"

#: The zone-free time from which microseconds are counted.
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def micros_between(end: str, start: str) -> Column:
    """Microseconds from one ``timestamp_ntz`` column to another, whatever the session's zone."""
    gap = f"({end} - {start})"
    return F.expr(f"((extract(DAY FROM {gap}) * 24L + extract(HOUR FROM {gap})) * 60 + extract(MINUTE FROM {gap})) * 60000000"
                  f" + CAST(extract(SECOND FROM {gap}) * 1000000 AS BIGINT)")


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_timestamp(col: Column | str) -> Column:
    """The text as ``timestamp_ntz``; NULL when it is NULL or not an accepted text."""
    c = _col(col)
    shaped = c.rlike(TIMESTAMP_TEXT_PATTERN) & (F.substring(c, 1, 4) != F.lit("0000"))
    return F.when(shaped, c.try_cast("timestamp_ntz"))


def is_valid_timestamp_text(col: Column | str) -> Column:
    """True for an accepted text, false for any other non-NULL text, NULL for NULL."""
    c = _col(col)
    return F.when(c.isNotNull(), parse_timestamp(c).isNotNull())


def parse_timestamp_or_fail(col: Column | str, what: str = "order_purchase_timestamp") -> Column:
    """Like ``parse_timestamp`` but raises an error at run time on non-NULL invalid text."""
    c = _col(col)
    parsed = parse_timestamp(c)
    return F.when(c.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"invalid {what} text: "), c)).cast("timestamp_ntz"))
