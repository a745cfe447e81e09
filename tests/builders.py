"""Small hand-built telemetry tables for tests (all values are made up)."""

from __future__ import annotations

from fleetlens.sources.schemas import SCHEMAS

DEFAULTS = {
    "imu": {"vehicle_id": 1, "accel_x": 0.0, "accel_y": 0.0, "accel_z": 9.80665, "gyro_x": 0.0, "gyro_y": 0.0,
            "gyro_z": 0.0, "mag_x": None, "mag_y": None, "mag_z": None, "temperature_c": 25.0},
    "lidar": {"vehicle_id": 1, "x": 1.0, "y": 0.0, "z": 0.0, "intensity": 100.0, "ring_id": 0},
    "lidar_returns": {"vehicle_id": 1, "range_m": 10.0, "azimuth_rad": 0.0, "intensity": None, "ring_id": 0},
    "can_frames": {"vehicle_id": 1, "can_id": 0x7E8, "dlc": 8, "data": b""},
    "fused": {"vehicle_id": 1, "qw": 1.0, "qx": 0.0, "qy": 0.0, "qz": 0.0, "omega_x": 0.0, "omega_y": 0.0,
              "omega_z": 0.0, "lin_accel_x": 0.0, "lin_accel_y": 0.0, "lin_accel_z": 0.0, "pos_x": 0.0,
              "pos_y": 0.0, "pos_z": 0.0, "speed_mps": 0.0, "rpm": 0.0, "throttle_pct": 0.0,
              "lidar_density_fwd": 0.0, "source_file": "/up/telemetry_20260301_120000_0001.parquet"},
    "clip_fused": {"vehicle_id": 1, "qw": 1.0, "qx": 0.0, "qy": 0.0, "qz": 0.0, "pos_x": 0.0, "pos_y": 0.0},
    "metrics_log": {"vehicle_id": 1, "stream": "fused", "metric": "latency_ns", "value": 0},
    "drive_tracks": {"vehicle_id": 1, "depot_id": 1, "recorded_at": None, "pos_x": 0.0, "pos_y": 0.0},
    "boot_sessions": {"vehicle_id": 1, "boot_epoch_ns": 0, "firmware": "fw", "clock_source": "gps", "unit_serial": "U1"},
}


def table(spark, name: str, rows: list[dict]):
    """A DataFrame of ``name``'s schema; missing fields take harmless defaults."""
    schema = SCHEMAS[name]
    full = []
    for r in rows:
        merged = {"session_id": 1, **DEFAULTS[name], **r}
        full.append(tuple(merged.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)
