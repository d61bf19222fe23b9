"""Previous row and position within a key, without one task per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_key(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str],
                    bucket: Column, prefix: str = "previous_", position: str = "position") -> DataFrame:
    """Add, for every row, the ``values`` of the row before it within the same
    ``key`` (ordered by ``order``) as ``prefix + value``, and its 1-based
    ``position`` within the key.

    ``bucket`` must never decrease along ``order`` (for example the calendar
    day of the ordering timestamp).  A window ``PARTITION BY key`` would sort
    a hot key's rows in one task; here the windows run per (key, bucket), so a
    key's rows spread over many tasks, and each bucket's first row takes its
    predecessor from a per-bucket summary (last row and row count), whose
    window per key has one row per bucket.
    """
    order = list(order)
    df = df.withColumn("_bkt", bucket)
    w = Window.partitionBy(key, "_bkt").orderBy(*order)
    local = df.withColumns({"_rn": F.row_number().over(w),
                            **{f"_lag_{v}": F.lag(v).over(w) for v in values}})
    summary = (df.groupBy(key, "_bkt")
               .agg(F.count(F.lit(1)).alias("_cnt"),
                    F.max_by(F.struct(*values), F.struct(*order)).alias("_last")))
    ws = Window.partitionBy(key).orderBy("_bkt")
    summary = summary.select(
        key, "_bkt",
        F.coalesce(F.sum("_cnt").over(ws.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
        F.lag("_last").over(ws).alias("_prev_last"))
    out = local.join(summary, [key, "_bkt"], "inner")
    first = F.col("_rn") == 1
    return (out.withColumns({
        **{prefix + v: F.when(first, F.col(f"_prev_last.{v}")).otherwise(F.col(f"_lag_{v}"))
           for v in values},
        position: (F.col("_before") + F.col("_rn")).cast("int")})
        .drop("_bkt", "_rn", "_before", "_prev_last", *[f"_lag_{v}" for v in values]))
