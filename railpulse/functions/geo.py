"""Great-circle distance and a 3-D grid for radius searches."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def unit_vector_cell(lat, lon, cell_km: float) -> tuple[Column, Column, Column]:
    """Integer cell of a point on a cubic grid over the sphere's 3-D coordinates.

    Two points within ``cell_km`` along the surface are within ``cell_km`` in a
    straight line, so they fall in the same or adjacent cells on every axis.
    The grid has no pole or date-line special cases.
    """
    phi, lmb = F.radians(_col(lat)), F.radians(_col(lon))
    r = F.lit(EARTH_RADIUS_KM / cell_km)
    x = F.floor(r * F.cos(phi) * F.cos(lmb)).cast("int")
    y = F.floor(r * F.cos(phi) * F.sin(lmb)).cast("int")
    z = F.floor(r * F.sin(phi)).cast("int")
    return x, y, z


def chord_km(arc_km: float) -> float:
    """Straight-line length of a surface arc."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))
