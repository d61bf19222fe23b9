"""Exact medians of large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import materialize

RANGES = 1024
FEW_VALUES = 10_000


def exact_medians(df: DataFrame, keys: Sequence[str], value: str, out: str, few: int = FEW_VALUES) -> DataFrame:
    """``keys, out``: the exact median of ``value`` per group, the mean of the two middle ones when even.

    Sorting a group, or holding its values in a map, would put a large group into one task.
    Here the values are counted in equal ranges, and only the ranges that hold the
    middle are counted again, more finely, until at most ``few`` distinct values are left
    in each.  NULL values don't count; groups with a NULL key are left out.
    """
    keys = list(keys)
    known = df.where(" AND ".join(f"`{c}` IS NOT NULL" for c in [*keys, value])).select(*keys, F.col(value).cast("double").alias("_v"))
    counts = materialize(known.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_n")), "median-values")
    # one row per group: where the middle is searched, and how many values lie below
    middle = materialize(counts.groupBy(*keys).agg(
        F.min("_v").alias("_low"), F.max("_v").alias("_high"), F.count(F.lit(1)).alias("_left"),
        F.sum("_n").alias("_all"), F.lit(0).cast("bigint").alias("_below")), "median-ranges")
    while middle.where(F.col("_left") > few).limit(1).count():
        width = (F.col("_high") - F.col("_low")) / RANGES
        place = F.when(width > 0, F.least(F.floor((F.col("_v") - F.col("_low")) / width), F.lit(RANGES - 1))).otherwise(0)
        inside = counts.join(middle, keys).where("_v BETWEEN _low AND _high")
        ranges = (inside.groupBy(*keys, "_all", "_below", place.alias("_place"))
                  .agg(F.min("_v").alias("_low"), F.max("_v").alias("_high"), F.count(F.lit(1)).alias("_left"), F.sum("_n").alias("_n")))
        before = Window.partitionBy(*keys).orderBy("_place")
        ranges = ranges.withColumn("_upto", F.col("_below") + F.sum("_n").over(before))
        # the two middle values can lie in different ranges; keep from the first to the last
        held = ranges.where("_upto > (_all - 1) div 2 AND _upto - _n <= _all div 2")
        new = materialize(held.groupBy(*keys, "_all").agg(
            F.min("_low").alias("_low"), F.max("_high").alias("_high"), F.sum("_left").alias("_left"),
            F.min(F.col("_upto") - F.col("_n")).alias("_below")), "median-ranges")
        if new.exceptAll(middle.select(new.columns)).isEmpty():
            break  # ranges can't get finer
        middle = new
    upto = F.col("_below") + F.sum("_n").over(Window.partitionBy(*keys).orderBy("_v"))
    return (counts.join(middle, keys).where("_v BETWEEN _low AND _high").withColumn("_upto", upto)
            .where("_upto > (_all - 1) div 2 AND _upto - _n <= _all div 2")
            .groupBy(*keys).agg(F.avg("_v").alias(out)))
