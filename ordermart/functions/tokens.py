"""Missing-value tokens: whole-cell texts that delivered files use for an empty value."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The usual CSV-reader defaults for a missing cell. A cell is missing only when it
# equals one of these exactly, as a whole, case-sensitive and without blanks.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def is_missing(col: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """True where a string cell is NULL or a whole-cell missing-value token."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.isin(list(tokens))


def null_if_token(col: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """The cell, or NULL where it is a missing-value token."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(list(tokens)), c)


def normalize_nulls(df: DataFrame, tokens: Iterable[str] = MISSING_TOKENS,
                    columns: Iterable[str] | None = None) -> DataFrame:
    """Turn missing-value tokens into NULL in the string columns; nothing else changes.

    Applying it twice gives the same result. Non-string columns are left as they are.
    """
    tokens = list(tokens)
    wanted = set(columns) if columns is not None else None
    exprs = []
    for field in df.schema.fields:
        name = field.name
        if isinstance(field.dataType, T.StringType) and (wanted is None or name in wanted):
            exprs.append(null_if_token(F.col(name), tokens).alias(name))
        else:
            exprs.append(F.col(name))
    return df.select(*exprs)
