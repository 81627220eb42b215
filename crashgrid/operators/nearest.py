"""Nearest neighbours on the sphere.

Points and sites are put into cubes of space, so that neither the poles nor the
date line need care.  A point looks at the cubes around its own; if the best
site found there is nearer than any site outside them can be, the point is
done.  The others go on to cubes four times as wide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

EARTH_RADIUS = 6_371_000.0  # metres
FIRST_WIDTH = 200.0
STEP = 4


def distance_m(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance in whole metres between points in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    part = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return F.round(2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(part, F.lit(1.0))))).cast("long")


def _in_space(lat: Column, lon: Column) -> list[Column]:
    """Metres from the centre of the Earth along three axes."""
    lat, lon = F.radians(lat), F.radians(lon)
    return [EARTH_RADIUS * F.cos(lat) * F.cos(lon), EARTH_RADIUS * F.cos(lat) * F.sin(lon), EARTH_RADIUS * F.sin(lat)]


def nearest_sites(points: DataFrame, sites: DataFrame, by: str, lat: str = "lat_bin", lon: str = "lon_bin") -> DataFrame:
    """``(by, lat, lon, site_lat, site_lon, distance_m)``: the nearest site of equal ``by`` for every distinct point.

    Distances are compared in whole metres; ties go to the smaller latitude,
    then the smaller longitude.  Points with a null in ``by`` or a coordinate,
    and those without any site, are left out.
    """
    key = [by, lat, lon]
    rounds = []
    places = materialize(sites.select(F.col(by).alias("site_by"), F.col(lat).alias("site_lat"), F.col(lon).alias("site_lon")).dropna().distinct())
    present = places.select(F.col("site_by").alias(by)).distinct()
    still_open = materialize(points.select(*key).dropna().distinct().join(present, by, "left_semi"))
    width = FIRST_WIDTH
    while not still_open.isEmpty():
        cube = lambda at: [F.floor(x / width) for x in at]
        around = F.array(*(F.lit(i) for i in (-1, 0, 1)))
        looked = still_open
        for i, x in enumerate(cube(_in_space(F.col(lat), F.col(lon)))):
            looked = looked.withColumn(f"cube_{i}", F.explode(F.transform(around, lambda step: x + step)))
        held = places.select("*", *(x.alias(f"site_{i}") for i, x in enumerate(cube(_in_space(F.col("site_lat"), F.col("site_lon"))))))
        same = [F.col(by) == F.col("site_by"), *(F.col(f"cube_{i}") == F.col(f"site_{i}") for i in range(3))]
        distance = distance_m(F.col(lat), F.col(lon), F.col("site_lat"), F.col("site_lon"))
        best = F.min(F.when(F.col("site_lat").isNotNull(), F.struct(distance.alias("distance_m"), "site_lat", "site_lon")))
        tried = materialize(looked.join(held, same, "left").groupBy(*key).agg(best.alias("best")))
        # Whatever lies outside the cubes is farther away than one cube's width.
        done = F.coalesce(F.col("best.distance_m") + 1 <= width, F.lit(False)) | F.lit(width > 2 * EARTH_RADIUS)
        rounds.append(tried.where(done).select(*key, "best.site_lat", "best.site_lon", "best.distance_m"))
        still_open = tried.where(~done).select(*key)
        width *= STEP
    if not rounds:
        return still_open.select(*key, *(F.lit(None).cast("double").alias(c) for c in ("site_lat", "site_lon")), F.lit(None).cast("long").alias("distance_m"))
    return reduce(DataFrame.unionByName, rounds)
