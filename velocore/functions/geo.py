"""Great-circle distance between station coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in km on a sphere of radius 6371 km; inputs in degrees."""
    p1 = F.radians(_col(lat1).cast("double"))
    p2 = F.radians(_col(lat2).cast("double"))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2).cast("double")) - F.radians(_col(lon1).cast("double"))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))
