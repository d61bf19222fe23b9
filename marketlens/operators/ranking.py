"""Global ranks without a single-task sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def value_ranks(df: DataFrame, col: str, ascending: bool = True, out: str = "rank",
                buckets: int = BUCKETS) -> DataFrame:
    """``col, out`` for every distinct value of ``col``: 1 + the number of
    rows of ``df`` whose value sorts strictly before it (SQL ``RANK``).

    A ``rank()`` window without ``PARTITION BY`` sorts every row in one task.
    Here rows are first counted per distinct value; the distinct values are
    cut into ``buckets`` equal-width ranges; prefix sums run over the bucket
    totals (``buckets`` rows) and, in parallel, within each bucket.  ``col``
    must be numeric and non-null.
    """
    key = F.col(col).cast("double")
    sign = 1.0 if ascending else -1.0
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n")).withColumn("_k", key * sign)
    # value range as one scalar subquery, evaluated once inside the plan
    span = counts.agg(F.struct(F.min("_k").alias("lo"), F.max("_k").alias("hi"))).scalar()
    lo, hi = span.getField("lo"), span.getField("hi")
    width = F.when(hi > lo, (hi - lo) / F.lit(buckets)).otherwise(F.lit(1.0))
    counts = counts.withColumn(
        "_b", F.least(F.floor((F.col("_k") - lo) / width), F.lit(buckets - 1)))
    totals = counts.groupBy("_b").agg(F.sum("_n").alias("_bn"))
    offsets = totals.select(
        "_b", (F.sum("_bn").over(Window.orderBy("_b")) - F.col("_bn")).alias("_off"))
    within = Window.partitionBy("_b").orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)
    return (counts.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0)))
            .join(offsets, "_b", "inner")
            .select(col, (F.col("_off") + F.col("_before") + 1).cast("bigint").alias(out)))


def rank_by_value(df: DataFrame, col: str, ascending: bool = True, out: str = "rank",
                  buckets: int = BUCKETS) -> DataFrame:
    """``df`` with ``out`` = SQL ``RANK`` of ``col`` over all rows (equal
    values share a rank), computed by :func:`value_ranks` and joined back by
    value."""
    return df.join(value_ranks(df, col, ascending, out, buckets), col, "inner")
