"""Quaternion algebra on columns; a quaternion is four columns, ``w`` first."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard gravity (m/s^2) and the norm below which a quaternion is degenerate.
GRAVITY = 9.80665
DEGENERATE_NORM = 1e-6


def norm(w: Column, x: Column, y: Column, z: Column) -> Column:
    return F.sqrt(w * w + x * x + y * y + z * z)


def product(a: list[Column], b: list[Column]) -> list[Column]:
    """Hamilton product: the rotation ``b`` followed by ``a``."""
    (aw, ax, ay, az), (bw, bx, by, bz) = a, b
    return [
        aw * bw - ax * bx - ay * by - az * bz,
        aw * bx + ax * bw + ay * bz - az * by,
        aw * by - ax * bz + ay * bw + az * bx,
        aw * bz + ax * by - ay * bx + az * bw,
    ]


def normalize(w: Column, x: Column, y: Column, z: Column, n: Column) -> list[Column]:
    """Unit quaternion of (w, x, y, z) given its norm ``n``; identity when degenerate."""
    degenerate = n < DEGENERATE_NORM
    return [
        F.when(degenerate, F.lit(1.0)).otherwise(w / n),
        F.when(degenerate, F.lit(0.0)).otherwise(x / n),
        F.when(degenerate, F.lit(0.0)).otherwise(y / n),
        F.when(degenerate, F.lit(0.0)).otherwise(z / n),
    ]


def yaw(w: Column, x: Column, y: Column, z: Column) -> Column:
    """Heading about the vertical axis, in (-pi, pi] (a signed zero never gives -pi)."""
    angle = F.atan2(F.lit(2.0) * (w * z + x * y), F.lit(1.0) - F.lit(2.0) * (y * y + z * z))
    return F.when(angle == -math.pi, F.lit(math.pi)).otherwise(angle)


def tilt(mx: Column, my: Column, mz: Column, exact_roll: bool = False) -> dict[str, Column]:
    """Pitch and roll from a mean acceleration, as the onboard filter derives them.

    Defined only when the vector's norm is finite and above 0.5.  Onboard, roll
    uses ``sqrt(1 - ax^2)`` rather than ``az``: it ignores the sign of the
    vertical axis and saturates at 45 degrees for a sideways vector;
    ``exact_roll=True`` uses ``atan2(ay, az)`` instead.
    """
    n = F.sqrt(mx * mx + my * my + mz * mz)
    defined = (~F.isnan(n)) & (n != F.lit(math.inf)) & (n > 0.5)
    ax = F.least(F.greatest(mx / n, F.lit(-1.0)), F.lit(1.0))
    ay = my / n
    pitch = F.asin(-ax)
    roll = F.atan2(ay, mz / n) if exact_roll else F.atan2(ay, F.sqrt(F.lit(1.0) - ax * ax))
    return {
        "pitch": F.when(defined, pitch),
        "roll": F.when(defined, roll),
    }


def tilt_target(pitch: Column, roll: Column) -> dict[str, Column]:
    """Attitude with the given pitch and roll and zero yaw."""
    cp, sp = F.cos(pitch / 2), F.sin(pitch / 2)
    cr, sr = F.cos(roll / 2), F.sin(roll / 2)
    return {"tw": cp * cr, "tx": cp * sr, "ty": sp * cr, "tz": -sp * sr}
