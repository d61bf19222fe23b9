"""Repeatable sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = 1 << 30


def bernoulli_keep(fraction: float, seed: int, *key_cols: str) -> Column:
    """True for about ``fraction`` of rows, decided independently per row by a
    64-bit hash of ``seed`` and the key columns.  The same key and seed always
    give the same decision, on any cluster and partitioning."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    return F.pmod(h, F.lit(_SCALE)) < F.lit(int(round(fraction * _SCALE)))
