"""Great-circle distance and grid cells for radius joins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomscope.constants import EARTH_RADIUS_M


def haversine_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column,
                radius_m: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_m) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
