"""Jobs on the 10 ms tick grid: IMU means, tilt, attitude, LiDAR caps and density."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import attitude, fusion, ticks
from fleetlens.plans.sql_snippets import byte_at
from fleetlens.sources.tables import read_table

_TICK = "floor(timestamp_ns / 10000000)::BIGINT"

IMU_TICK_MEAN_SQL = f"""
SELECT session_id, {_TICK} AS tick, count(*) AS n,
       avg(accel_x::DOUBLE) AS accel_x, avg(accel_y::DOUBLE) AS accel_y,
       (9.80665 + sum(accel_z::DOUBLE)) / count(*) AS accel_z,
       avg(gyro_x::DOUBLE) AS gyro_x, avg(gyro_y::DOUBLE) AS gyro_y, avg(gyro_z::DOUBLE) AS gyro_z
FROM (SELECT DISTINCT * FROM imu) GROUP BY 1, 2
"""

LINEAR_ACCELERATION_SQL = f"""
SELECT session_id, {_TICK} AS tick,
       avg(gyro_x::DOUBLE) AS omega_x, avg(gyro_y::DOUBLE) AS omega_y, avg(gyro_z::DOUBLE) AS omega_z,
       avg(accel_x::DOUBLE) AS lin_accel_x, avg(accel_y::DOUBLE) AS lin_accel_y,
       (9.80665 + sum(accel_z::DOUBLE)) / count(*) - 9.80665 AS lin_accel_z
FROM (SELECT DISTINCT * FROM imu) GROUP BY 1, 2
"""

ACCEL_TILT_SQL = f"""
WITH m AS (
  SELECT session_id, {_TICK} AS tick, avg(accel_x::DOUBLE) AS mx, avg(accel_y::DOUBLE) AS my,
         (9.80665 + sum(accel_z::DOUBLE)) / count(*) AS mz
  FROM (SELECT DISTINCT * FROM imu) GROUP BY 1, 2),
n AS (SELECT *, sqrt(mx * mx + my * my + mz * mz) AS nrm FROM m),
a AS (SELECT session_id, tick,
             CASE WHEN isfinite(nrm) AND nrm > 0.5 THEN asin(-greatest(-1.0, least(1.0, mx / nrm))) END AS pitch,
             CASE WHEN isfinite(nrm) AND nrm > 0.5 THEN
               atan2(my / nrm, sqrt(1 - greatest(-1.0, least(1.0, mx / nrm)) ^ 2)) END AS roll
      FROM n)
SELECT session_id, tick, pitch, roll,
       cos(pitch / 2) * cos(roll / 2) AS tw, cos(pitch / 2) * sin(roll / 2) AS tx,
       sin(pitch / 2) * cos(roll / 2) AS ty, -sin(pitch / 2) * sin(roll / 2) AS tz
FROM a
"""

ALIGN_TICKS_SQL = f"""
WITH i AS (SELECT session_id, {_TICK} AS tick, count(*) AS n FROM (SELECT DISTINCT * FROM imu) GROUP BY 1, 2),
l AS (SELECT session_id, {_TICK} AS tick, count(*) AS n FROM (SELECT DISTINCT * FROM lidar) GROUP BY 1, 2),
o AS (SELECT session_id, {_TICK} AS tick, count(*) AS n FROM (SELECT DISTINCT * FROM can_frames)
      WHERE (can_id & 536870911) = 2024 AND dlc >= 3 AND {byte_at(1)} = 65 AND {byte_at(2)} IN (13, 12, 17)
      GROUP BY 1, 2),
b AS (SELECT session_id, min(tick) AS lo, max(tick) AS hi
      FROM (SELECT session_id, tick FROM i UNION ALL SELECT session_id, tick FROM l UNION ALL SELECT session_id, tick FROM o)
      GROUP BY 1),
s AS (SELECT session_id, unnest(range(lo, hi + 1)) AS tick FROM b)
SELECT s.session_id, s.tick, (s.tick + 1) * 10000000 AS timestamp_ns,
       coalesce(i.n, 0) AS imu_n, coalesce(l.n, 0) AS lidar_n, coalesce(o.n, 0) AS obd_n
FROM s LEFT JOIN i USING (session_id, tick) LEFT JOIN l USING (session_id, tick) LEFT JOIN o USING (session_id, tick)
"""

_RANKED_POINTS = f"""
r AS (SELECT *, {_TICK} AS tick,
             row_number() OVER (PARTITION BY session_id, {_TICK} ORDER BY timestamp_ns, seq) AS rk
      FROM (SELECT DISTINCT * FROM lidar))"""

CAPPED_POINTS_SQL = f"""
WITH {_RANKED_POINTS}
SELECT session_id, vehicle_id, seq, timestamp_ns, tick, x, y, z, intensity, ring_id FROM r WHERE rk <= 500
"""

LIDAR_FORWARD_DENSITY_SQL = f"""
WITH {_RANKED_POINTS}
SELECT session_id, tick, count(*) AS points, least(count(*), 500) AS kept,
       count(*) FILTER (WHERE rk <= 500 AND x > 0 AND abs(y) < 2 AND z > -1 AND z < 2
                        AND NOT isnan(x) AND NOT isnan(y) AND NOT isnan(z)) AS forward,
       count(*) FILTER (WHERE rk <= 500 AND x > 0 AND abs(y) < 2 AND z > -1 AND z < 2
                        AND NOT isnan(x) AND NOT isnan(y) AND NOT isnan(z)) / 12.0 AS density
FROM r GROUP BY 1, 2
"""

CAP_LOSS_SQL = f"""
WITH t AS (SELECT session_id, {_TICK} AS tick, count(*) AS n FROM (SELECT DISTINCT * FROM lidar) GROUP BY 1, 2)
SELECT session_id, count(*) AS ticks, sum(n) AS points, count(*) FILTER (WHERE n > 500) AS capped_ticks,
       sum(greatest(n - 500, 0)) AS discarded, max(n) AS max_points_tick
FROM t GROUP BY 1
"""

FORWARD_SECTOR_POINTS_SQL = """
SELECT DISTINCT * FROM lidar
WHERE x > 0 AND abs(y) < 2 AND z > -1 AND z < 2 AND NOT isnan(x) AND NOT isnan(y) AND NOT isnan(z)
"""

IMU_RATE_CHECK_SQL = f"""
WITH d AS (SELECT DISTINCT session_id, seq, timestamp_ns FROM imu),
t AS (SELECT session_id, {_TICK} AS tick, count(*) AS n FROM d GROUP BY 1, 2),
s AS (SELECT session_id, count(*) AS samples, min(timestamp_ns) AS first_ns, max(timestamp_ns) AS last_ns FROM d GROUP BY 1),
k AS (SELECT session_id, max(tick) - min(tick) + 1 AS span_ticks, count(*) AS ticks,
             count(*) FILTER (WHERE n = 10) AS full_ticks FROM t GROUP BY 1)
SELECT session_id, samples, first_ns, last_ns,
       CASE WHEN last_ns <> first_ns THEN (samples - 1) / ((last_ns - first_ns) / 1e9) END AS rate_hz,
       span_ticks, span_ticks - ticks AS empty_ticks, full_ticks
FROM s JOIN k USING (session_id)
"""


def imu_tick_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean IMU values per tick, with the onboard gravity seed on accel_z."""
    return ticks.imu_tick_mean(read_table(spark, data_dir, "imu"))


def linear_acceleration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotation rate and gravity-subtracted acceleration per tick, as fused rows carry them."""
    return ticks.linear_acceleration(read_table(spark, data_dir, "imu"))


def accel_tilt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitch, roll and tilt target per tick from the accelerometer."""
    return ticks.accel_tilt(read_table(spark, data_dir, "imu"))


def align_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-session tick spine with per-stream counts, empty ticks included."""
    return ticks.align_ticks(
        read_table(spark, data_dir, "imu"), read_table(spark, data_dir, "lidar"), read_table(spark, data_dir, "can_frames")
    )


def cap_points_per_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 500 LiDAR points of each tick."""
    return ticks.cap_points_per_tick(read_table(spark, data_dir, "lidar"))


def lidar_forward_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-sector point density per tick over the capped points."""
    return ticks.lidar_forward_density(read_table(spark, data_dir, "lidar"))


def cap_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks over the point cap and points discarded, per session."""
    return ticks.cap_loss_report(read_table(spark, data_dir, "lidar"))


def forward_sector_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """LiDAR points inside the forward obstacle box."""
    return ticks.forward_sector_points(read_table(spark, data_dir, "lidar"))


def imu_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured IMU rate and tick fill per session."""
    return ticks.imu_rate_check(read_table(spark, data_dir, "imu"))


def integrate_gyro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gyro-integrated attitude at the end of each tick."""
    return attitude.integrate_gyro(read_table(spark, data_dir, "imu"))


def complementary_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onboard complementary-filter attitude for every tick of each session."""
    return attitude.complementary_filter(read_table(spark, data_dir, "imu"))


def sensor_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """All LiDAR points: Cartesian clips plus polar clips converted (valid rows only)."""
    return fusion.sensor_points(read_table(spark, data_dir, "lidar"), read_table(spark, data_dir, "lidar_returns"))


def fuse_sensor_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fused rows per tick recomputed from raw IMU, LiDAR and CAN clips."""
    return fusion.fuse(read_table(spark, data_dir, "imu"), sensor_points(spark, data_dir), read_table(spark, data_dir, "can_frames"))
