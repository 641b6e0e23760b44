"""Distances on the globe, and nearest-point matching without a cross join.

Points are bucketed on a grid whose cells are twice the tolerance, and each
station looks only at its own cell and the eight around it, so the match is
an equi-join on cell ids followed by an exact distance filter.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.operators.keyed import first_per_key

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat: np.ndarray, lon: np.ndarray, to_lat: np.ndarray, to_lon: np.ndarray) -> np.ndarray:
    """Distances in km between points in degrees, from each of the first (rows) to each of the second (columns)."""
    lat, lon = np.radians(lat)[:, None], np.radians(lon)[:, None]
    to_lat, to_lon = np.radians(to_lat)[None, :], np.radians(to_lon)[None, :]
    half = np.sin((to_lat - lat) / 2) ** 2 + np.cos(lat) * np.cos(to_lat) * np.sin((to_lon - lon) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(half, 1.0)))


def nearest_point(sites: DataFrame, points: DataFrame, tolerance: float,
                  site_key: str = "site_id", site_lat: str = "lat", site_lon: str = "lon",
                  point_lat: str = "latitude", point_lon: str = "longitude") -> DataFrame:
    """For each site, the point with the least squared degree distance within ``tolerance``.

    A point qualifies only if it lies within ``tolerance`` degrees in both
    coordinates.  Ties go to the least latitude, then longitude.  Returns
    ``site_key, point_lat, point_lon`` for sites that have one.
    """
    cell = 2.0 * tolerance
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    located = sites.where(F.col(site_lat).isNotNull() & F.col(site_lon).isNotNull()).select(
        F.col(site_key).alias("__site"), F.col(site_lat).alias("__lat"), F.col(site_lon).alias("__lon"),
        F.explode(offsets).alias("__dy"),
    ).select("*", F.explode(offsets).alias("__dx")).select(
        "__site", "__lat", "__lon",
        (F.floor(F.col("__lat") / cell) + F.col("__dy")).alias("__cy"),
        (F.floor(F.col("__lon") / cell) + F.col("__dx")).alias("__cx"),
    )
    grid = points.select(
        F.col(point_lat).alias("point_lat"), F.col(point_lon).alias("point_lon"),
    ).distinct().select(
        "point_lat", "point_lon",
        F.floor(F.col("point_lat") / cell).alias("__cy"),
        F.floor(F.col("point_lon") / cell).alias("__cx"),
    )
    near = located.join(grid, ["__cy", "__cx"]).where(
        (F.abs(F.col("point_lat") - F.col("__lat")) <= tolerance)
        & (F.abs(F.col("point_lon") - F.col("__lon")) <= tolerance)
    ).select(
        "__site", "point_lat", "point_lon",
        (F.pow(F.col("point_lat") - F.col("__lat"), 2)
         + F.pow(F.col("point_lon") - F.col("__lon"), 2)).alias("__d2"),
    )
    best = first_per_key(near, ["__site"], [F.col("__d2").asc(), F.col("point_lat").asc(),
                                           F.col("point_lon").asc()])
    return best.select(F.col("__site").alias(site_key), "point_lat", "point_lon")
