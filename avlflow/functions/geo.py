"""Distances between positions given in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from avlflow.functions.text import col_of
from avlflow.schemas import EARTH_RADIUS_M


def planar_distance(lat1, lon1, lat2, lon2) -> Column:
    """Euclidean distance on raw degrees, ``sqrt(dlat*dlat + dlon*dlon)``.

    Written out rather than with ``hypot`` so that every engine computing the
    same expression gets the same bits.
    """
    dlat = col_of(lat2) - col_of(lat1)
    dlon = col_of(lon2) - col_of(lon1)
    return F.sqrt(dlat * dlat + dlon * dlon)


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in metres on a sphere of the mean Earth radius."""
    p1 = F.radians(col_of(lat1))
    p2 = F.radians(col_of(lat2))
    dp = p2 - p1
    dl = F.radians(col_of(lon2)) - F.radians(col_of(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))


def no_fix(lon, lat) -> Column:
    """True for the 0.0/0.0 position a unit reports when it has no GPS fix."""
    return (col_of(lon) == 0.0) & (col_of(lat) == 0.0)
