"""As-of join: for each left row, the latest right row at or before its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_time: str,
              right_time: str, right_cols: Sequence[str], tie_cols: Sequence[str] = (),
              prefix: str = "") -> DataFrame:
    """Attach to every ``left`` row the ``right_cols`` of the latest ``right``
    row with the same ``by`` keys and ``right_time <= left_time`` (NULL when
    there is none).  Among right rows with equal time the one greatest by
    ``tie_cols`` wins.

    Both sides are unioned and swept once in time order with
    ``last(..., ignorenulls)``: the cost is linear in the rows of a key, where
    a join on the key plus a time filter would pair every left row with every
    earlier right row.  The sweep runs per key and calendar day of the time;
    rows with no right row earlier that day take the last right row of the
    key's earlier days from a per-day summary, so a hot key spreads over
    tasks.  Times must be dates or timestamps.
    """
    by = list(by)
    left_cols = [c for c in left.columns]
    payload = F.struct(*[F.col(c) for c in right_cols])
    left_row = F.struct(*[F.col(c) for c in left_cols])
    null_payload = F.lit(None).cast(right.select(payload.alias("p")).schema["p"].dataType)
    null_left = F.lit(None).cast(left.select(left_row.alias("l")).schema["l"].dataType)
    tie_nulls = [F.lit(None).cast(right.schema[c].dataType).alias(f"_tie{i}")
                 for i, c in enumerate(tie_cols)]
    r = right.select(*by, F.col(right_time).alias("_t"), F.lit(0).alias("_side"),
                     *[F.col(c).alias(f"_tie{i}") for i, c in enumerate(tie_cols)],
                     payload.alias("_p"), null_left.alias("_l"))
    lft = left.select(*by, F.col(left_time).alias("_t"), F.lit(1).alias("_side"),
                      *tie_nulls, null_payload.alias("_p"), left_row.alias("_l"))
    ties = [F.col(f"_tie{i}") for i in range(len(tie_cols))]
    rows = r.unionByName(lft).withColumn("_day", F.to_date("_t"))
    w = (Window.partitionBy(*by, "_day").orderBy("_t", "_side", *ties)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    swept = rows.withColumn("_m", F.last("_p", ignorenulls=True).over(w))
    # the last right row of each (key, day), carried to the key's later days
    day_last = (rows.where(F.col("_side") == 0).groupBy(*by, "_day")
                .agg(F.max_by("_p", F.struct("_t", *ties)).alias("_dl")))
    wd = Window.partitionBy(*by).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    lefts = swept.where(F.col("_side") == 1)
    days = lefts.select(*by, "_day").distinct()
    # a left row's day may hold no right rows: carry the last one from any earlier day
    day_keys = days.join(day_last.select(*by, "_day"), [*by, "_day"], "left_anti") \
        .select(*by, "_day", F.lit(None).cast(day_last.schema["_dl"].dataType).alias("_dl"))
    all_days = day_last.unionByName(day_keys)
    carried = all_days.select(
        *by, "_day", F.last("_dl", ignorenulls=True).over(wd).alias("_c"))
    out = lefts.join(carried, [*by, "_day"], "left")
    m = F.coalesce(F.col("_m"), F.col("_c"))
    return out.select(*[F.col(f"_l.{c}").alias(c) for c in left_cols],
                      *[m.getField(c).alias(prefix + c) for c in right_cols])
