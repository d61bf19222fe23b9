"""Robust locations of zip-code prefixes from repeated, noisy coordinate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lower_median(col: str):
    """The lower middle value (the ceil(n/2)-th smallest)."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {col})")


def zip_points(zip_geo: DataFrame, max_offset_deg: float = 1.0) -> DataFrame:
    """Distinct coordinate rows of each prefix, flagged ``outlier`` when the
    latitude or longitude is more than ``max_offset_deg`` from the prefix's
    lower median.  The medians come from a grouped aggregate and are joined
    back by prefix (no per-prefix collection of rows)."""
    pts = zip_geo.select(F.col("geolocation_zip_code_prefix").alias("zip_prefix"),
                         F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng"),
                         F.col("geolocation_city").alias("city"),
                         F.col("geolocation_state").alias("state")).distinct()
    med = pts.groupBy("zip_prefix").agg(_lower_median("lat").alias("med_lat"),
                                        _lower_median("lng").alias("med_lng"))
    return (pts.join(med, "zip_prefix", "inner")
            .withColumn("outlier", (F.abs(F.col("lat") - F.col("med_lat")) > max_offset_deg) |
                        (F.abs(F.col("lng") - F.col("med_lng")) > max_offset_deg)))


def zip_locations(zip_geo: DataFrame, max_offset_deg: float = 1.0) -> DataFrame:
    """``zip_prefix, lat, lng``: mean of the non-outlier distinct points."""
    return (zip_points(zip_geo, max_offset_deg).where(~F.col("outlier"))
            .groupBy("zip_prefix").agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng")))
