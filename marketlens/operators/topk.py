"""Top-n rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str | None = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order`` (a total order breaks ties).

    ``row_number() <= n`` is planned with a ``WindowGroupLimit`` below the
    shuffle, so each task keeps at most ``n`` rows per group before the exchange
    and a hot group never moves more than ``n`` rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    if rank_col:
        return ranked.withColumnRenamed("_rn", rank_col)
    return ranked.drop("_rn")
