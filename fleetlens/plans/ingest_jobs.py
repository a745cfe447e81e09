"""Ingest jobs for recorded sensor logs: clean tables plus quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import ingest
from fleetlens.session import new_run_dir
from fleetlens.sources.schemas import IMU, LIDAR
from fleetlens.sources.tables import read_table, write_and_read

IMU_COLUMNS = [f.name for f in IMU.fields]
POINT_COLUMNS = [f.name for f in LIDAR.fields]

CLEAN_IMU_SQL = """
SELECT DISTINCT * FROM imu
WHERE timestamp_ns >= 0
  AND isfinite(accel_x) AND isfinite(accel_y) AND isfinite(accel_z)
  AND isfinite(gyro_x) AND isfinite(gyro_y) AND isfinite(gyro_z)
"""

CLEAN_LIDAR_SQL = """
SELECT DISTINCT * FROM lidar
WHERE timestamp_ns >= 0 AND isfinite(x) AND isfinite(y) AND isfinite(z) AND ring_id BETWEEN 0 AND 15
"""

CARTESIAN_RETURNS_SQL = """
WITH r AS (SELECT DISTINCT * FROM lidar_returns
           WHERE ring_id BETWEEN 0 AND 15 AND isfinite(range_m) AND isfinite(azimuth_rad)),
e AS (SELECT *, radians([-15, 1, -13, 3, -11, 5, -9, 7, -7, 9, -5, 11, -3, 13, -1, 15][ring_id + 1]) AS el FROM r)
SELECT session_id, vehicle_id, seq, timestamp_ns,
       range_m * cos(el) * cos(azimuth_rad) AS x, range_m * cos(el) * sin(azimuth_rad) AS y,
       range_m * sin(el) AS z, intensity, ring_id
FROM e
"""

CLEAN_CAN_SQL = """
SELECT DISTINCT session_id, vehicle_id, seq, timestamp_ns, can_id & 536870911 AS can_id,
       (can_id & 2147483648) <> 0 AS is_extended, (can_id & 1073741824) <> 0 AS is_remote,
       (can_id & 536870912) <> 0 AS is_error, dlc, data
FROM can_frames WHERE dlc BETWEEN 0 AND 8
"""


def _ingest(spark: SparkSession, outcomes: DataFrame, job: str, columns: list[str], out_dir: str | None) -> DataFrame:
    path = out_dir or new_run_dir(spark, job)
    ingest.write_outcomes(outcomes, path)
    return ingest.read_clean(spark, path, outcomes.schema).select(*columns)


def ingest_imu_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean IMU samples: one per (session, seq), invalid samples quarantined."""
    return _ingest(spark, ingest.imu_outcomes(read_table(spark, data_dir, "imu")), "ingest_imu_log", IMU_COLUMNS, out_dir)


def ingest_lidar_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean Cartesian LiDAR points: one per (session, seq), invalid points quarantined."""
    outcomes = ingest.lidar_outcomes(read_table(spark, data_dir, "lidar"))
    return _ingest(spark, outcomes, "ingest_lidar_log", POINT_COLUMNS, out_dir)


def convert_lidar_returns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Polar returns converted to Cartesian points in the point table's layout.

    The clean folder holds exactly the columns of the point table; returns that
    cannot be converted keep their raw values in the quarantine folder.
    """
    path = out_dir or new_run_dir(spark, "convert_lidar_returns")
    returns = read_table(spark, data_dir, "lidar_returns")
    ingest.rejected_returns(returns).write.parquet(f"{path}/outcome={ingest.QUARANTINED}")
    return write_and_read(ingest.lidar_to_cartesian(returns).select(*POINT_COLUMNS), f"{path}/outcome={ingest.CLEAN}")


def ingest_can_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean CAN frames: identifiers without flag bits, flags as booleans, bad dlc quarantined."""
    outcomes = ingest.can_outcomes(read_table(spark, data_dir, "can_frames"))
    return _ingest(spark, outcomes, "ingest_can_log", ingest.CLEAN_CAN_COLUMNS, out_dir)
