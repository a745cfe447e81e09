"""LiDAR geometry: ring elevations, polar to Cartesian, the forward sector box."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.time import col

# Elevation in degrees of laser rings 0..15 (interleaved low/high beams).
RING_ELEVATION_DEG = (-15, 1, -13, 3, -11, 5, -9, 7, -7, 9, -5, 11, -3, 13, -1, 15)
RING_COUNT = len(RING_ELEVATION_DEG)

# Forward obstacle box: ahead of the sensor, within 2 m sideways, between 1 m
# below and 2 m above; its volume used for the density figure is 12 m^3.
SECTOR_HALF_WIDTH = 2.0
SECTOR_Z_MIN = -1.0
SECTOR_Z_MAX = 2.0
SECTOR_VOLUME = 12.0


def finite(c: Column | str) -> Column:
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(math.inf))


def ring_elevation_rad(ring_id: Column | str = "ring_id") -> Column:
    """Elevation of a ring in radians; null for an unknown ring."""
    table = F.array(*[F.lit(math.radians(d)) for d in RING_ELEVATION_DEG])
    return F.get(table, col(ring_id))


def polar_to_cartesian(r: Column, azimuth: Column, elevation: Column) -> dict[str, Column]:
    ce = F.cos(elevation)
    return {"x": r * ce * F.cos(azimuth), "y": r * ce * F.sin(azimuth), "z": r * F.sin(elevation)}


def in_forward_sector(
    x: Column | str = "x",
    y: Column | str = "y",
    z: Column | str = "z",
    half_width: float = SECTOR_HALF_WIDTH,
    z_min: float = SECTOR_Z_MIN,
    z_max: float = SECTOR_Z_MAX,
) -> Column:
    """Strict box test; NaN coordinates fail (Spark orders NaN above every number)."""
    x, y, z = col(x), col(y), col(z)
    not_nan = ~F.isnan(x) & ~F.isnan(y) & ~F.isnan(z)
    return not_nan & (x > 0) & (F.abs(y) < half_width) & (z > z_min) & (z < z_max)


def is_no_return(x: Column | str = "x", y: Column | str = "y", z: Column | str = "z") -> Column:
    """Points exactly at the origin are no-return placeholders."""
    return (col(x) == 0) & (col(y) == 0) & (col(z) == 0)


def point_range(x: Column | str = "x", y: Column | str = "y", z: Column | str = "z") -> Column:
    x, y, z = col(x), col(y), col(z)
    return F.sqrt(x * x + y * y + z * z)
