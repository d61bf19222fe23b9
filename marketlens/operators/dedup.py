"""Removing repeated rows.

Repeated rows in the extracts are exact copies under a known key, so keeping
any copy is correct; ``dropDuplicates`` on the key plans a partial aggregate
before the shuffle (map-side combine) and a final one after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_on(df: DataFrame, keys: Sequence[str], cluster_by: str | None = None) -> DataFrame:
    """One row per distinct ``keys``.

    With ``cluster_by`` (a leading key column) the rows are hash-partitioned by
    that column alone before deduplicating; the result then already has the
    partitioning that a later join or aggregate on ``cluster_by`` needs, which
    saves one shuffle of the table.
    """
    if cluster_by is not None:
        df = df.repartition(cluster_by)
    return df.dropDuplicates(list(keys))


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
             columns: Sequence[str] | None = None) -> DataFrame:
    """Per ``keys``, the row that sorts first by the ``order`` expressions
    (ascending; negate a numeric expression to sort it descending).

    Runs as one aggregate of ``min_by(struct(columns), struct(order))``, so a
    hot key is combined map-side instead of being sorted in one task.
    """
    columns = [c for c in (columns or df.columns) if c not in keys]
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    picked = F.min_by(F.struct(*[F.col(c) for c in columns]), ordering).alias("_pick")
    return (df.groupBy(*keys).agg(picked)
              .select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in columns]))
