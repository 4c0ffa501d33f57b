"""Great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geosieve.config import FLAGS


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = FLAGS.earth_radius_km) -> Column:
    """Great-circle distance in km between two points given in degrees.

    The haversine term is clamped to 1 so that nearly antipodal points, where rounding can
    push it just above 1, give the half circumference instead of NaN. A null input gives
    null (the clamp uses ``when`` rather than ``least``, which would turn null into 1).
    """
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dphi = p2 - p1
    dlambda = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlambda / 2), 2)
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))
