"""Nearest sites of every place on the globe, by a grid instead of all pairs.

Points lie on a sphere of radius 1 and are found by cubes of that space, so neither the
poles nor the 180th meridian need care.  Cubes come in halving sizes.  For each place the
smallest cube around it with at least ``k`` sites is looked up by its counts; these sites
are nearer than 1.74 sides (the cube's diagonal).  The place's cube of twice that side and
the 26 around it hold everything within two sides, hence its ``k`` nearest sites.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.geo import EARTH_RADIUS_KM, haversine_km
from marketlens.operators.topk import top_n_per_group

WIDEST = 4.0  # one cube of this side holds the whole sphere
FINEST_KM = 6
SIDES = [WIDEST / 2 ** n for n in range(int(log2(WIDEST * EARTH_RADIUS_KM / FINEST_KM)) + 1)]
CUBE = ["side", "x", "y", "z"]


def _cubes(points: DataFrame, side: Column) -> DataFrame:
    """``points`` with the cube of the given side that each lies in."""
    lat, lng = F.radians("lat"), F.radians("lng")
    place = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    # rounding may put a coordinate just below -1; it must not leave the widest cube
    return points.withColumn("side", side).withColumns(
        {axis: F.floor(F.greatest(at + 1, F.lit(0.0)) / F.col("side")) for axis, at in place.items()})


def nearest_sites(places: DataFrame, sites: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of ``sites (site, lat, lng)`` for each of ``places (place, lat, lng)``.

    Returns ``place, rank, site, distance_km``; equal distances rank by ``site``.  Fewer
    rows come only if there are fewer sites.  ``place`` must be unique.  Points without
    coordinates are left out.
    """
    known = F.col("lat").isNotNull() & F.col("lng").isNotNull()
    places = places.where(known)
    # of the sites at one spot only the first k can be among the nearest of any place
    sites = top_n_per_group(sites.where(known), ["lat", "lng"], [F.col("site")], k, None)
    every_side = F.explode(F.array(*[F.lit(s) for s in SIDES]))
    held = _cubes(sites, every_side)
    full = held.groupBy(*CUBE).count().where(F.col("count") >= k).drop("count")
    enough = (_cubes(places, every_side).join(full, CUBE, "left_semi")
              .groupBy("place").agg(F.min("side").alias("enough")))
    searched = _cubes(places.join(enough, "place", "left"),
                      F.least(F.coalesce("enough", F.lit(WIDEST)) * 2, F.lit(WIDEST)))
    for axis in "xyz":
        searched = searched.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    pairs = (searched.withColumnsRenamed({"lat": "place_lat", "lng": "place_lng"}).join(held, CUBE)
             .select("place", "site", haversine_km("place_lat", "place_lng", "lat", "lng").alias("distance_km")))
    return (top_n_per_group(pairs, ["place"], [F.col("distance_km"), F.col("site")], k)
            .select("place", "rank", "site", "distance_km"))
