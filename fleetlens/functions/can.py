"""CAN identifier flags and OBD-II payload decoding as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.time import col

# 29-bit identifier mask and the three flag bits stored above it
# (extended frame, remote frame, error frame).
ID_MASK = 0x1FFFFFFF
EXTENDED_FLAG = 0x80000000
REMOTE_FLAG = 0x40000000
ERROR_FLAG = 0x20000000

# OBD-II: functional request id, engine-unit response id, positive response
# mode for service 01, negative response marker.
OBD_REQUEST_ID = 0x7DF
OBD_RESPONSE_ID = 0x7E8
OBD_POSITIVE_MODE = 0x41
OBD_NEGATIVE_MODE = 0x7F

# Service 01 PIDs decoded onboard: vehicle speed, engine rpm, throttle position.
PID_SPEED = 0x0D
PID_RPM = 0x0C
PID_THROTTLE = 0x11
DECODED_PIDS = (PID_SPEED, PID_RPM, PID_THROTTLE)


def base_id(can_id: Column | str = "can_id") -> Column:
    """Identifier without flag bits."""
    return col(can_id).bitwiseAND(F.lit(ID_MASK))


def has_flag(can_id: Column | str, flag: int) -> Column:
    return col(can_id).bitwiseAND(F.lit(flag)) != 0


def payload_byte(i: int, data: Column | str = "data") -> Column:
    """Unsigned byte ``i`` (from 0) of the payload; a missing byte reads as 0."""
    hex_pair = F.substring(F.hex(col(data)), 2 * i + 1, 2)
    return F.coalesce(F.conv(F.nullif(hex_pair, F.lit("")), 16, 10).cast("int"), F.lit(0))


def obd_fields(df, data: str = "data"):
    """Adds ``mode`` (byte 1), ``pid`` (byte 2), ``a`` and ``b`` (bytes 3, 4)."""
    return df.withColumns(
        {
            "mode": payload_byte(1, data),
            "pid": payload_byte(2, data),
            "a": payload_byte(3, data),
            "b": payload_byte(4, data),
        }
    )


def is_positive_response(can_id: Column | str = "can_id") -> Column:
    """Engine-unit positive response (bytes must already be in ``mode``)."""
    return (base_id(can_id) == OBD_RESPONSE_ID) & (F.col("dlc") >= 3) & (F.col("mode") == OBD_POSITIVE_MODE)


def is_decodable(can_id: Column | str = "can_id") -> Column:
    return is_positive_response(can_id) & F.col("pid").isin(*DECODED_PIDS)


def speed_mps() -> Column:
    return F.when(F.col("pid") == PID_SPEED, F.col("a").cast("double") / 3.6).otherwise(F.lit(0.0))


def rpm() -> Column:
    return F.when(F.col("pid") == PID_RPM, (F.col("a") * 256 + F.col("b")).cast("double") / 4.0).otherwise(
        F.lit(0.0)
    )


def throttle_pct() -> Column:
    return F.when(F.col("pid") == PID_THROTTLE, F.col("a").cast("double") * 100.0 / 255.0).otherwise(F.lit(0.0))
