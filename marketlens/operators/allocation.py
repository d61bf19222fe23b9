"""Splitting an amount so that the parts add up to it exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def split_amount(df: DataFrame, key: str, amount: str, weight: str, tie: str, out: str, scale: int = 2) -> DataFrame:
    """Split the ``amount`` of each ``key`` over its rows in proportion to ``weight``, as ``out``.

    By largest remainder: each share is rounded down to ``scale`` decimals, and the units left
    over go, one each, to the rows that lost most, ties to the smallest ``tie``.
    Where the weights of a key sum to 0, its rows get equal shares.  All rows of a key must have
    the same ``amount``; a NULL counts as 0.  Exact for decimals of up to 18 digits.
    """
    rows = Window.partitionBy(key)
    unit = F.lit(10 ** scale)

    def units(column: str):
        return F.coalesce(F.col(column) * unit, F.lit(0)).cast("decimal(19,0)")

    total = F.sum("_weight").over(rows)
    df = (df.withColumn("_weight", units(weight))
          .withColumns({"_total": total, "_rows": F.count(F.lit(1)).over(rows)})
          .withColumn("_share", F.when(F.col("_total") == 0, F.lit(1)).otherwise(F.col("_weight")).cast("decimal(19,0)"))
          .withColumn("_whole", F.when(F.col("_total") == 0, F.col("_rows")).otherwise(F.col("_total")).cast("decimal(19,0)"))
          .withColumn("_part", (units(amount) * F.col("_share")).cast("decimal(38,0)"))
          .withColumn("_cut", F.pmod("_part", "_whole"))
          .withColumn("_units", F.expr("(_part - _cut) div _whole").cast("decimal(19,0)")))
    left = units(amount) - F.sum("_units").over(rows)
    turn = F.row_number().over(rows.orderBy(F.col("_cut").desc(), tie))
    share = F.col("_units") + F.when(turn <= left, 1).otherwise(0)
    return (df.withColumn(out, (share / unit).cast(f"decimal(22,{scale})"))
            .drop("_weight", "_total", "_rows", "_share", "_whole", "_part", "_cut", "_units"))
