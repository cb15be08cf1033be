"""What the earlier rows of the same key hold, for keys of any size.

A window over one key's rows runs in a single task, however many rows the key has. Here each key's
time is cut into spans. A window within each span, and another over one summary row for each span,
together give the same result as one window over the whole key, and no task holds more than
one span of a key or its summaries.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_earlier(df: DataFrame, key: str, at: str, span: int, latest: Mapping[str, Column] | None = None,
                 totals: Mapping[str, Column] | None = None) -> DataFrame:
    """``df`` with aggregates over the rows of the same ``key`` whose ``at`` is strictly smaller.

    ``at`` is a long column, and ``span`` the width of the spans in its unit; neither it nor
    ``key`` may be NULL. ``latest`` names the largest value of each of its expressions (NULL
    without any), ``totals`` the sums of its (0 without any).
    """
    latest, totals = dict(latest or {}), dict(totals or {})
    inputs = df.withColumns({"_span": F.floor(F.col(at) / span), **{f"_{name}": value for name, value in {**latest, **totals}.items()}})
    before = Window.partitionBy(key, "_span").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    within = inputs.withColumns({**{f"_{n}": F.max(f"_{n}").over(before) for n in latest},
                                 **{f"_{n}": F.sum(f"_{n}").over(before) for n in totals}})
    spans = inputs.groupBy(key, "_span").agg(*[F.max(f"_{n}").alias(f"_all_{n}") for n in latest],
                                             *[F.sum(f"_{n}").alias(f"_all_{n}") for n in totals])
    earlier = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select(key, "_span", *[F.max(f"_all_{n}").over(earlier).alias(f"_all_{n}") for n in latest],
                           *[F.sum(f"_all_{n}").over(earlier).alias(f"_all_{n}") for n in totals])
    joined = within.join(carried, [key, "_span"])
    return joined.select(*df.columns, *[F.greatest(f"_{n}", f"_all_{n}").alias(n) for n in latest],
                         *[(F.coalesce(f"_{n}", F.lit(0)) + F.coalesce(f"_all_{n}", F.lit(0))).alias(n) for n in totals])
