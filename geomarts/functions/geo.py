"""Great-circle geometry as Spark column expressions.

Distances are haversine distances on a sphere of radius 6371 km.  The
haversine term is capped at 1 so that rounding near antipodal points never
yields NaN; the cap is written with ``when`` rather than ``least`` because
``least`` would turn a NULL term into 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_term(lat1, lon1, lat2, lon2) -> Column:
    """The haversine term h in [0, 1] between two points given in degrees."""
    lat1, lon1, lat2, lon2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    half_dlat = F.sin(F.radians(lat2 - lat1) / 2)
    half_dlon = F.sin(F.radians(lon2 - lon1) / 2)
    h = half_dlat * half_dlat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * (
        half_dlon * half_dlon
    )
    return F.when(h > 1, F.lit(1.0)).otherwise(h)


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km; NULL when any coordinate is NULL."""
    h = haversine_term(lat1, lon1, lat2, lon2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(h))


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """Cartesian coordinates (x, y, z) of a point on the unit sphere.

    The squared chord between two unit vectors is 4h, so comparing chords
    ranks points exactly as comparing haversine distances does, with three
    multiplications per candidate instead of four trigonometric calls.
    """
    lat, lon = _col(lat), _col(lon)
    phi, lam = F.radians(lat), F.radians(lon)
    cos_phi = F.cos(phi)
    return cos_phi * F.cos(lam), cos_phi * F.sin(lam), F.sin(phi)
