"""Great-circle geometry as native expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlab.schemas import EARTH_RADIUS_KM


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(
    lon1: str | Column,
    lat1: str | Column,
    lon2: str | Column,
    lat2: str | Column,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Great-circle distance in km between two points given in degrees, longitude first.

    ``2R asin(sqrt(sin^2(dlat/2) + cos lat1 cos lat2 sin^2(dlon/2)))``. A NULL coordinate
    gives NULL. Rounding can push the root a hair above 1, where ``asin`` is NaN, so it is
    clamped (``least`` would turn NULL into 1, hence ``when``).
    """
    p1 = F.radians(_col(lat1))
    p2 = F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    root = F.sqrt(a)
    root = F.when(root > 1, F.lit(1.0)).otherwise(root)
    return F.lit(2 * radius_km) * F.asin(root)


def unit_xyz(lat: str | Column, lon: str | Column) -> tuple[Column, Column, Column]:
    """Cartesian coordinates of a position on the unit sphere."""
    phi = F.radians(_col(lat))
    lmb = F.radians(_col(lon))
    return (F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi))


def chord_from_km(km: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    """Straight-line distance on the unit sphere between points ``km`` apart on the surface.

    Chord length grows monotonically with great-circle distance, so grids over unit
    vectors can bound a distance search exactly.
    """
    angle = min(km / radius_km, math.pi)
    return 2.0 * math.sin(angle / 2.0)
