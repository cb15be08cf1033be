"""Text keys for place names typed at checkout."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _make_city_key():
    # Built in a closure so the function travels to executors by value and workers do
    # not need this package on their import path.
    def city_key_text(text):
        """One key per place: NFKD form without combining marks, lower case, blanks collapsed."""
        import unicodedata
        if text is None:
            return None
        decomposed = unicodedata.normalize("NFKD", text)
        stripped = "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))
        return " ".join(stripped.lower().split())
    return city_key_text


city_key_text = _make_city_key()


def _make_city_key_udf():
    key = _make_city_key()

    def keys(texts: pd.Series) -> pd.Series:
        return texts.map(key, na_action="ignore")
    return pandas_udf(keys, StringType())


_city_key_udf = _make_city_key_udf()


def city_key(col: Column | str) -> Column:
    """City key of a spelling (Arrow-batched). Spark has no Unicode normalisation built in,
    so callers apply it to distinct spellings after a partial aggregation, not to every row."""
    c = F.col(col) if isinstance(col, str) else col
    return _city_key_udf(c)


def normalize_state(col: Column | str) -> Column:
    """State code with leading and trailing blanks removed, upper-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))
