"""Ids as bytes, for steps that move many of them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The first byte tells whether the others are the digits' value or the text itself.
DIGITS, TEXT = b"\x01", b"\x00"


def packed(col: Column | str) -> Column:
    """A text as bytes: lower-case hexadecimal digits take half their length, other texts one byte more.

    Different texts have different bytes and NULL stays NULL, so joins and groups may use them. They
    don't sort like the texts. ``unpacked`` gives the text back.
    """
    c = F.col(col) if isinstance(col, str) else col
    value = F.unhex(c)
    return F.when(F.lower(F.hex(value)) == c, F.concat(F.lit(DIGITS), value)).otherwise(F.concat(F.lit(TEXT), c.cast("binary")))


def unpacked(col: Column | str) -> Column:
    """The text that ``packed`` turned into bytes."""
    c = F.col(col) if isinstance(col, str) else col
    rest = F.substring(c, 2, 2**31 - 1)
    return F.when(F.substring(c, 1, 1) == F.lit(DIGITS), F.lower(F.hex(rest))).otherwise(rest.cast("string"))
