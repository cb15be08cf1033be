"""Per-group ordered sequences that stay parallel when one group is huge.

A plain ``Window.partitionBy(person)`` puts every order of a person into one task;
one reseller account can hold a tenth of all orders, and adaptive execution does not
split window partitions. ``ordered_sequence`` computes the same row numbers, lags,
running sums and group minimums in two levels:

1. Rows are split into *buckets*: non-NULL columns whose values never decrease along
   the group's order (for example the hour of the purchase time). A window partitioned
   by (group, bucket) computes local results and one summary row per bucket.
2. A window over the summary rows (one per bucket, so bounded by the time span and not
   by the data volume) turns the bucket totals into offsets, which an equi-join on
   (group, bucket) adds back. The join reuses the row side's partitioning, so the large
   side is shuffled once, as in the single-level plan.

The result is exact: bucket order is consistent with row order, so offsets and lags
carried across bucket borders are those of a single ordered pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ids import packed, unpacked

_UNB_P = Window.unboundedPreceding
_UNB_F = Window.unboundedFollowing

NULL_TIME_BUCKET = "1970-01-01 00:00:00"


def time_buckets(ts: str, tiebreak: str) -> list[tuple[str, Column]]:
    """Buckets for the order (``ts`` ascending, NULL last, then ``tiebreak`` ascending).

    Non-NULL times fall into their hour; NULL times go last, split by the first two
    characters of the tie-break text, which preserves the tie-break order.
    """
    t = F.col(ts)
    return [
        ("_b_null", t.isNull()),
        ("_b_hour", F.coalesce(F.date_trunc("hour", t).cast("timestamp_ntz"),
                               F.lit(NULL_TIME_BUCKET).cast("timestamp_ntz"))),
        ("_b_text", F.when(t.isNull(), F.coalesce(F.substring(F.col(tiebreak), 1, 2), F.lit("")))
         .otherwise(F.lit(""))),
    ]


def ordered_sequence(
    df: DataFrame,
    group: str,
    order: Sequence[Column],
    buckets: Sequence[tuple[str, Column]],
    seq: str | None = "seq",
    lags: dict[str, str] | None = None,
    running_sums: dict[str, str] | None = None,
    group_mins: dict[str, str] | None = None,
) -> DataFrame:
    """Add per-group sequence columns to ``df``.

    group: the grouping column; all NULL values form one group.
    order: a total order within a group (sort expressions).
    buckets: (name, non-NULL expression) pairs, non-decreasing along ``order``.
    seq: name of the 1-based row number column (bigint), or None.
    lags: output name -> column; the previous row's value (NULL on the first row).
    running_sums: output name -> column; sum from the first row to this one, NULL as 0.
    group_mins: output name -> column; minimum over the whole group, NULLs ignored.
    """
    lags = dict(lags or {})
    running_sums = dict(running_sums or {})
    group_mins = dict(group_mins or {})
    original = df.columns
    group_type = df.schema[group].dataType
    bucket_names = [name for name, _ in buckets]

    # Non-NULL group columns, so every join below is a plain equi-join on the same
    # columns the windows partition by.
    # The group column itself is rebuilt from them at the end, so the row side and the
    # summary side carry the same columns into the bucket shuffle and share it.
    rows = df.withColumns({
        "_g_null": F.col(group).isNull(),
        "_g_value": F.coalesce(packed(F.col(group).cast("string")), F.lit(b"")),
        **{name: expr for name, expr in buckets},
    }).drop(group)
    keys = ["_g_null", "_g_value", *bucket_names]

    local = Window.partitionBy(*keys).orderBy(*order)
    whole = local.rowsBetween(_UNB_P, _UNB_F)
    upto = local.rowsBetween(_UNB_P, Window.currentRow)

    local_cols: dict[str, Column] = {
        "_l_rn": F.row_number().over(local),
        "_l_cnt": F.count(F.lit(1)).over(whole),
    }
    for out, src in lags.items():
        local_cols[f"_l_lag_{out}"] = F.lag(F.col(src)).over(local)
        local_cols[f"_l_last_{out}"] = F.last(F.col(src)).over(whole)
    for out, src in running_sums.items():
        value = F.coalesce(F.col(src), F.lit(0))
        local_cols[f"_l_sum_{out}"] = F.sum(value).over(upto)
        local_cols[f"_l_tot_{out}"] = F.sum(value).over(whole)
    for out, src in group_mins.items():
        local_cols[f"_l_min_{out}"] = F.min(F.col(src)).over(whole)
    rows = rows.withColumns(local_cols)

    summary_in = ["_l_cnt"] + [f"_l_last_{o}" for o in lags] + [f"_l_tot_{o}" for o in running_sums] \
        + [f"_l_min_{o}" for o in group_mins]
    summary = rows.where(F.col("_l_rn") == 1).select(*keys, *summary_in)
    across = Window.partitionBy("_g_null", "_g_value").orderBy(*bucket_names)
    before = across.rowsBetween(_UNB_P, -1)
    all_buckets = across.rowsBetween(_UNB_P, _UNB_F)
    summary_cols: dict[str, Column] = {
        "_s_off": F.coalesce(F.sum("_l_cnt").over(before), F.lit(0)),
    }
    for out in lags:
        summary_cols[f"_s_prev_{out}"] = F.lag(F.col(f"_l_last_{out}")).over(across)
    for out in running_sums:
        summary_cols[f"_s_sum_{out}"] = F.coalesce(F.sum(f"_l_tot_{out}").over(before), F.lit(0))
    for out in group_mins:
        summary_cols[f"_s_min_{out}"] = F.min(f"_l_min_{out}").over(all_buckets)
    summary = summary.withColumns(summary_cols).select(*keys, *summary_cols.keys())

    joined = rows.join(summary, on=keys, how="inner")
    out_cols: dict[str, Column] = {
        group: F.when(~F.col("_g_null"), unpacked("_g_value")).cast(group_type),
    }
    if seq:
        out_cols[seq] = (F.col("_s_off") + F.col("_l_rn")).cast("long")
    for out in lags:
        out_cols[out] = F.when(F.col("_l_rn") == 1, F.col(f"_s_prev_{out}")).otherwise(F.col(f"_l_lag_{out}"))
    for out in running_sums:
        out_cols[out] = F.col(f"_s_sum_{out}") + F.col(f"_l_sum_{out}")
    for out, _ in group_mins.items():
        out_cols[out] = F.col(f"_s_min_{out}")
    rest = [c for c in original if c != group]
    return joined.select(*rest, *[c.alias(n) for n, c in out_cols.items()]).select(*original, *list(out_cols)[1:])
