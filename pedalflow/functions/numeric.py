"""Numeric Column builders: safe rounding and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in km used for straight-line trip distance.
EARTH_RADIUS_KM = 6371.0088


def round_to_long(x: Column) -> Column:
    """Round half away from zero to a whole number; NULL for NULL, NaN or a
    value outside the BIGINT range."""
    return F.when(~F.isnan(x), F.round(x).try_cast("long"))


def nan_to_null(x: Column) -> Column:
    """Read NaN as missing, so that comparisons such as ``x >= 0.01`` stay NULL
    rather than true (Spark orders NaN above every number)."""
    return F.nanvl(x, F.lit(None).cast("double"))


def _valid_lat(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (c >= -90.0) & (c <= 90.0)


def _valid_lng(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (c >= -180.0) & (c <= 180.0)


def known_position(lat: Column, lng: Column) -> Column:
    """Whether a point is a position on Earth other than exactly (0, 0), the feed's
    marker for an unknown one."""
    return _valid_lat(lat) & _valid_lng(lng) & ~((lat == 0.0) & (lng == 0.0))


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points.

    NULL when any coordinate is NULL, NaN or out of range, or when either end
    sits exactly at (0, 0), the feed's marker for an unknown position.  A round
    trip (same point) is 0 km.  The ``asin`` argument is clamped to 1 inside the
    guard so rounding cannot push it past the function's domain.
    """
    ok = known_position(lat1, lng1) & known_position(lat2, lng2)
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lng2 - lng1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return F.when(ok, F.lit(2.0 * radius_km) * F.asin(F.least(F.sqrt(a), F.lit(1.0))))
