"""Declared schemas of the recorded tables; scans never infer types."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    FloatType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


L, F32, F64, I32, S = LongType(), FloatType(), DoubleType(), IntegerType(), StringType()

BOOT_SESSIONS = _struct(
    ("session_id", L),
    ("vehicle_id", L),
    ("boot_epoch_ns", L),
    ("reported_at", TimestampType()),
    ("firmware", S),
    ("clock_source", S),
    ("unit_serial", S),
)

IMU = _struct(
    ("session_id", L),
    ("vehicle_id", L),
    ("seq", L),
    ("timestamp_ns", L),
    ("accel_x", F32),
    ("accel_y", F32),
    ("accel_z", F32),
    ("gyro_x", F32),
    ("gyro_y", F32),
    ("gyro_z", F32),
    ("mag_x", F32),
    ("mag_y", F32),
    ("mag_z", F32),
    ("temperature_c", F32),
)

LIDAR = _struct(
    ("session_id", L),
    ("vehicle_id", L),
    ("seq", L),
    ("timestamp_ns", L),
    ("x", F64),
    ("y", F64),
    ("z", F64),
    ("intensity", F32),
    ("ring_id", I32),
)

LIDAR_RETURNS = _struct(
    ("session_id", L),
    ("vehicle_id", L),
    ("seq", L),
    ("timestamp_ns", L),
    ("range_m", F64),
    ("azimuth_rad", F64),
    ("intensity", F32),
    ("ring_id", I32),
)

CAN_FRAMES = _struct(
    ("session_id", L),
    ("vehicle_id", L),
    ("seq", L),
    ("timestamp_ns", L),
    ("can_id", L),
    ("dlc", I32),
    ("data", BinaryType()),
)

# The 18 typed columns of one fused tick, in their fixed export order.
FUSED_COLUMNS = (
    "timestamp_ns",
    "qw",
    "qx",
    "qy",
    "qz",
    "omega_x",
    "omega_y",
    "omega_z",
    "lin_accel_x",
    "lin_accel_y",
    "lin_accel_z",
    "pos_x",
    "pos_y",
    "pos_z",
    "speed_mps",
    "rpm",
    "throttle_pct",
    "lidar_density_fwd",
)

FUSED = _struct(
    ("session_id", L),
    ("vehicle_id", L),
    ("timestamp_ns", L),
    ("qw", F32),
    ("qx", F32),
    ("qy", F32),
    ("qz", F32),
    ("omega_x", F32),
    ("omega_y", F32),
    ("omega_z", F32),
    ("lin_accel_x", F32),
    ("lin_accel_y", F32),
    ("lin_accel_z", F32),
    ("pos_x", F64),
    ("pos_y", F64),
    ("pos_z", F64),
    ("speed_mps", F32),
    ("rpm", F32),
    ("throttle_pct", F32),
    ("lidar_density_fwd", F32),
    ("source_file", S),
)

# Fused rows of the sessions that also have raw clips.
CLIP_FUSED = StructType([f for f in FUSED.fields if f.name != "source_file"])

METRICS_LOG = _struct(
    ("session_id", L),
    ("vehicle_id", L),
    ("seq", L),
    ("timestamp_ns", L),
    ("stream", S),
    ("metric", S),
    ("value", L),
)

# Positions of whole drives, about one every 25 m, on the axes of their depot.
DRIVE_TRACKS = _struct(
    ("session_id", L),
    ("vehicle_id", L),
    ("depot_id", L),
    ("seq", L),
    ("timestamp_ns", L),
    ("recorded_at", TimestampType()),
    ("pos_x", F64),
    ("pos_y", F64),
)

SCHEMAS: dict[str, StructType] = {
    "boot_sessions": BOOT_SESSIONS,
    "imu": IMU,
    "lidar": LIDAR,
    "lidar_returns": LIDAR_RETURNS,
    "can_frames": CAN_FRAMES,
    "fused": FUSED,
    "clip_fused": CLIP_FUSED,
    "metrics_log": METRICS_LOG,
    "drive_tracks": DRIVE_TRACKS,
}

# Columns that identify one recorded row: copies of a row share them.
ROW_IDENTITY: dict[str, tuple[str, ...]] = {
    "imu": ("session_id", "seq"),
    "lidar": ("session_id", "seq"),
    "lidar_returns": ("session_id", "seq"),
    "can_frames": ("session_id", "seq"),
    "metrics_log": ("session_id", "seq"),
    "fused": ("session_id", "timestamp_ns"),
}
