"""Jobs on 100 ms LiDAR frames: IMU alignment, interpolation, nested frames, stats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import frames, obstacles
from fleetlens.session import new_run_dir
from fleetlens.sources.tables import read_table, write_and_read

_FRAME = "floor(timestamp_ns / 100000000)::BIGINT"
_VALID_IMU = """(SELECT DISTINCT session_id, seq, timestamp_ns, accel_x, accel_y, accel_z, gyro_x, gyro_y, gyro_z FROM imu
  WHERE isfinite(accel_x) AND isfinite(accel_y) AND isfinite(accel_z)
    AND isfinite(gyro_x) AND isfinite(gyro_y) AND isfinite(gyro_z))"""
_FRAMES = f"""fr AS (SELECT session_id, {_FRAME} AS frame, min(timestamp_ns) AS frame_ts
  FROM (SELECT DISTINCT * FROM lidar) GROUP BY 1, 2)"""

NEAREST_IMU_SQL = f"""
WITH {_FRAMES}, v AS {_VALID_IMU},
near AS (SELECT fr.session_id, fr.frame, v.seq, v.timestamp_ns, v.accel_x, v.accel_y, v.accel_z, v.gyro_x, v.gyro_y, v.gyro_z
         FROM fr JOIN v ON v.session_id = fr.session_id AND abs(v.timestamp_ns - fr.frame_ts) <= 5000000
         QUALIFY row_number() OVER (PARTITION BY fr.session_id, fr.frame
                                    ORDER BY abs(v.timestamp_ns - fr.frame_ts), v.timestamp_ns, v.seq) = 1),
before AS (SELECT fr.session_id, fr.frame,
                  arg_max({{'seq': v.seq, 'timestamp_ns': v.timestamp_ns, 'accel_x': v.accel_x, 'accel_y': v.accel_y,
                           'accel_z': v.accel_z, 'gyro_x': v.gyro_x, 'gyro_y': v.gyro_y, 'gyro_z': v.gyro_z}},
                          (v.timestamp_ns, v.seq)) AS s
           FROM fr JOIN v ON v.session_id = fr.session_id AND v.timestamp_ns <= fr.frame_ts GROUP BY 1, 2),
b AS (SELECT session_id, frame, s.* FROM before)
SELECT fr.session_id, fr.frame, fr.frame_ts,
       coalesce(n.seq, b.seq) AS imu_seq, coalesce(n.timestamp_ns, b.timestamp_ns) AS imu_timestamp_ns,
       CASE WHEN n.frame IS NOT NULL THEN n.accel_x ELSE b.accel_x END AS accel_x,
       CASE WHEN n.frame IS NOT NULL THEN n.accel_y ELSE b.accel_y END AS accel_y,
       CASE WHEN n.frame IS NOT NULL THEN n.accel_z ELSE b.accel_z END AS accel_z,
       CASE WHEN n.frame IS NOT NULL THEN n.gyro_x ELSE b.gyro_x END AS gyro_x,
       CASE WHEN n.frame IS NOT NULL THEN n.gyro_y ELSE b.gyro_y END AS gyro_y,
       CASE WHEN n.frame IS NOT NULL THEN n.gyro_z ELSE b.gyro_z END AS gyro_z,
       n.frame IS NULL AS stale
FROM fr LEFT JOIN near n USING (session_id, frame) LEFT JOIN b USING (session_id, frame)
"""

INTERPOLATED_IMU_SQL = f"""
WITH {_FRAMES}, v AS {_VALID_IMU},
a AS (SELECT fr.session_id, fr.frame, arg_max(v, (v.timestamp_ns, v.seq)) AS s
      FROM fr JOIN v ON v.session_id = fr.session_id AND v.timestamp_ns <= fr.frame_ts GROUP BY 1, 2),
b AS (SELECT fr.session_id, fr.frame, arg_min(v, (v.timestamp_ns, -v.seq)) AS s
      FROM fr JOIN v ON v.session_id = fr.session_id AND v.timestamp_ns >= fr.frame_ts GROUP BY 1, 2),
j AS (SELECT fr.*, a.s AS a, b.s AS b, (fr.frame_ts - a.s.timestamp_ns)::DOUBLE
                                       / nullif(b.s.timestamp_ns - a.s.timestamp_ns, 0) AS f
      FROM fr LEFT JOIN a USING (session_id, frame) LEFT JOIN b USING (session_id, frame))
SELECT session_id, frame, frame_ts,
       CASE WHEN a.timestamp_ns = b.timestamp_ns THEN a.accel_x ELSE a.accel_x + (b.accel_x - a.accel_x) * f END AS accel_x,
       CASE WHEN a.timestamp_ns = b.timestamp_ns THEN a.accel_y ELSE a.accel_y + (b.accel_y - a.accel_y) * f END AS accel_y,
       CASE WHEN a.timestamp_ns = b.timestamp_ns THEN a.accel_z ELSE a.accel_z + (b.accel_z - a.accel_z) * f END AS accel_z,
       CASE WHEN a.timestamp_ns = b.timestamp_ns THEN a.gyro_x ELSE a.gyro_x + (b.gyro_x - a.gyro_x) * f END AS gyro_x,
       CASE WHEN a.timestamp_ns = b.timestamp_ns THEN a.gyro_y ELSE a.gyro_y + (b.gyro_y - a.gyro_y) * f END AS gyro_y,
       CASE WHEN a.timestamp_ns = b.timestamp_ns THEN a.gyro_z ELSE a.gyro_z + (b.gyro_z - a.gyro_z) * f END AS gyro_z
FROM j
"""

POINT_CLOUD_STATS_SQL = f"""
WITH p AS (SELECT *, NOT (x = 0 AND y = 0 AND z = 0) AS ret, sqrt(x * x + y * y + z * z) AS r
           FROM (SELECT DISTINCT * FROM lidar))
SELECT session_id, {_FRAME} AS frame, count(*) AS points, count(*) FILTER (WHERE ret) AS returns,
       count(DISTINCT ring_id) FILTER (WHERE ret) AS rings,
       avg(r) FILTER (WHERE ret) AS mean_range_m, max(r) FILTER (WHERE ret) AS max_range_m,
       count(*) FILTER (WHERE ret AND x > 0 AND abs(y) < 2 AND z > -1 AND z < 2
                        AND NOT isnan(x) AND NOT isnan(y) AND NOT isnan(z)) AS forward,
       count(*) / 0.1 AS points_per_s
FROM p GROUP BY 1, 2
"""

IMU_DRIFT_SQL = f"""
WITH v AS (SELECT DISTINCT session_id, seq, timestamp_ns, gyro_x::DOUBLE AS gx, gyro_y::DOUBLE AS gy, gyro_z::DOUBLE AS gz
           FROM imu WHERE isfinite(gyro_x) AND isfinite(gyro_y) AND isfinite(gyro_z))
SELECT session_id, {_FRAME} AS frame, count(*) AS samples, avg(gx) AS mean_gx, avg(gy) AS mean_gy, avg(gz) AS mean_gz,
       regr_slope(gx, timestamp_ns / 1e9) AS slope_gx, regr_slope(gy, timestamp_ns / 1e9) AS slope_gy,
       regr_slope(gz, timestamp_ns / 1e9) AS slope_gz
FROM v GROUP BY 1, 2
"""


def align_nearest_imu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest IMU reading per LiDAR frame, or the last earlier one flagged stale."""
    return frames.align_nearest_imu(read_table(spark, data_dir, "lidar"), read_table(spark, data_dir, "imu"))


def interpolate_imu(spark: SparkSession, data_dir: str) -> DataFrame:
    """IMU values interpolated at each LiDAR frame's start."""
    return frames.interpolate_imu(read_table(spark, data_dir, "lidar"), read_table(spark, data_dir, "imu"))


def assemble_frames(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nested LiDAR frames with their IMU reading and CAN messages, written to Parquet."""
    path = out_dir or new_run_dir(spark, "assemble_frames")
    assembled = frames.assemble_frames(
        read_table(spark, data_dir, "lidar"), read_table(spark, data_dir, "imu"), read_table(spark, data_dir, "can_frames")
    )
    return write_and_read(assembled, path)


def point_cloud_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-frame point cloud statistics."""
    return frames.point_cloud_stats(read_table(spark, data_dir, "lidar"))


def imu_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-frame mean rotation rate and its drift."""
    return frames.imu_drift(read_table(spark, data_dir, "imu"))


def lidar_obstacles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate obstacles of each LiDAR frame with their size and distance."""
    return obstacles.lidar_obstacles(read_table(spark, data_dir, "lidar"))
