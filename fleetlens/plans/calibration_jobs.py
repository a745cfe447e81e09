"""Jobs that hold sensors against each other: bias, unknown signals, maps, deviations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import calibration, gyro_noise, lidar_mount
from fleetlens.plans.sql_snippets import byte_at
from fleetlens.session import new_run_dir
from fleetlens.sources.tables import read_table, write_and_read

_IS_SPEED = f"(can_id & 536870911) = 2024 AND dlc >= 3 AND {byte_at(1)} = 65 AND {byte_at(2)} = 13"

GYRO_BIAS_SQL = f"""
WITH s AS (SELECT DISTINCT session_id, seq, timestamp_ns, {byte_at(3)} AS speed FROM can_frames WHERE {_IS_SPEED}),
p AS (SELECT session_id, timestamp_ns, lead(timestamp_ns) OVER w AS next_ns, speed = 0 AND lead(speed) OVER w = 0 AS still
      FROM s WINDOW w AS (PARTITION BY session_id ORDER BY timestamp_ns, seq)),
i AS (SELECT DISTINCT session_id, vehicle_id, seq, timestamp_ns, gyro_x::DOUBLE AS x, gyro_y::DOUBLE AS y, gyro_z::DOUBLE AS z
      FROM imu WHERE isfinite(gyro_x) AND isfinite(gyro_y) AND isfinite(gyro_z))
SELECT vehicle_id, count(DISTINCT i.session_id) AS sessions, count(*) AS samples,
       avg(x) AS bias_x, avg(y) AS bias_y, avg(z) AS bias_z
FROM i JOIN p ON i.session_id = p.session_id AND i.timestamp_ns >= p.timestamp_ns AND i.timestamp_ns < p.next_ns
WHERE still GROUP BY vehicle_id
"""

CAN_SIGNAL_SEARCH_SQL = f"""
WITH d AS (SELECT DISTINCT session_id, vehicle_id, seq, timestamp_ns, can_id, dlc, data FROM can_frames),
h AS (SELECT *, last_value(CASE WHEN {_IS_SPEED} THEN {byte_at(3)} END IGNORE NULLS)
                  OVER (PARTITION BY session_id ORDER BY timestamp_ns, seq) AS speed FROM d),
b AS (SELECT vehicle_id, can_id & 536870911 AS can_id, speed, hex(data) AS digits,
             unnest(range(least(dlc, octet_length(data)))) AS byte_no
      FROM h WHERE speed IS NOT NULL AND (can_id & 1610612736) = 0 AND (can_id & 536870911) NOT BETWEEN 2015 AND 2031),
v AS (SELECT vehicle_id, can_id, byte_no::INTEGER AS byte_no, speed,
             ('0x' || substr(digits, 2 * byte_no::INTEGER + 1, 2))::INTEGER AS value FROM b)
SELECT vehicle_id, can_id, byte_no, count(*) AS frames,
       CASE WHEN min(value) < max(value) AND min(speed) < max(speed) THEN corr(value, speed) END AS correlation
FROM v GROUP BY 1, 2, 3
"""

CLOCK_OFFSETS_SQL = f"""
WITH f AS (SELECT session_id, timestamp_ns // 10000000 - 1 AS tick, avg(omega_z::DOUBLE) AS gyro,
                  avg(speed_mps::DOUBLE) FILTER (WHERE speed_mps > 0) AS speed
           FROM (SELECT DISTINCT * FROM clip_fused) GROUP BY 1, 2),
g AS (SELECT session_id, timestamp_ns // 10000000 AS tick, avg(gyro_z::DOUBLE) AS raw
      FROM (SELECT DISTINCT * FROM imu) WHERE isfinite(gyro_z) GROUP BY 1, 2),
s AS (SELECT session_id, timestamp_ns // 10000000 AS tick, arg_max({byte_at(3)}, (timestamp_ns, seq)) AS raw
      FROM (SELECT DISTINCT * FROM can_frames) WHERE {_IS_SPEED} AND {byte_at(3)} > 0 GROUP BY 1, 2),
n AS (SELECT unnest(range(-20, 21))::INTEGER AS lag),
p AS (SELECT f.session_id, 'gyro' AS signal, lag, raw, gyro AS fused
      FROM f, n JOIN g ON g.session_id = f.session_id AND g.tick = f.tick - lag WHERE gyro IS NOT NULL
      UNION ALL
      SELECT f.session_id, 'speed', lag, raw, speed
      FROM (SELECT *, tick - lag AS k FROM f, n WHERE speed IS NOT NULL) f
      ASOF JOIN s ON s.session_id = f.session_id AND s.tick <= f.k),
c AS (SELECT session_id, signal, lag, corr(raw, fused) AS r FROM p GROUP BY 1, 2, 3
      HAVING count(*) >= 20 AND min(raw) < max(raw) AND min(fused) < max(fused)),
t AS (SELECT *, max(r) OVER (PARTITION BY session_id, signal) AS top FROM c)
SELECT session_id, signal, arg_min(lag, (abs(lag), lag)) AS lag_ticks, arg_min(r, (abs(lag), lag)) AS correlation
FROM t WHERE r >= top - 1e-6 GROUP BY 1, 2
"""

GYRO_NOISE_SQL = f"""
WITH RECURSIVE s AS (SELECT DISTINCT session_id, seq, timestamp_ns, {byte_at(3)} AS speed FROM can_frames WHERE {_IS_SPEED}),
p AS (SELECT session_id, timestamp_ns, lead(timestamp_ns) OVER w AS next_ns, speed = 0 AND lead(speed) OVER w = 0 AS still
      FROM s WINDOW w AS (PARTITION BY session_id ORDER BY timestamp_ns, seq)),
i AS (SELECT DISTINCT session_id, seq, timestamp_ns, gyro_x::DOUBLE AS x, gyro_y::DOUBLE AS y, gyro_z::DOUBLE AS z
      FROM imu WHERE isfinite(gyro_x) AND isfinite(gyro_y) AND isfinite(gyro_z)),
q AS (SELECT i.*, coalesce(p.still, false) AS still
      FROM i LEFT JOIN p ON i.session_id = p.session_id AND i.timestamp_ns >= p.timestamp_ns AND i.timestamp_ns < p.next_ns),
g AS (SELECT *, CASE WHEN lag(still) OVER w THEN timestamp_ns - lag(timestamp_ns) OVER w END AS gap
      FROM q WINDOW w AS (PARTITION BY session_id ORDER BY timestamp_ns, seq)),
r AS (SELECT *, sum(CASE WHEN gap <= 10000000 THEN 0 ELSE 1 END) OVER (PARTITION BY session_id ORDER BY timestamp_ns, seq) AS run
      FROM g WHERE still),
n AS (SELECT *, row_number() OVER w AS k, sum(x) OVER w AS sx, sum(y) OVER w AS sy, sum(z) OVER w AS sz
      FROM r WINDOW w AS (PARTITION BY session_id, run ORDER BY timestamp_ns, seq)),
t AS (SELECT session_id, avg(gap) / 1e9 AS spacing_s FROM n WHERE k > 1 GROUP BY 1),
c AS (SELECT session_id, run, k, sx, sy, sz FROM n UNION ALL SELECT DISTINCT session_id, run, 0, 0, 0, 0 FROM n),
m AS (SELECT 1::BIGINT AS m UNION ALL SELECT 2 * m FROM m WHERE 4 * m <= (SELECT max(k) FROM n)),
d AS (SELECT a.session_id, m, (c2.sx - 2 * b.sx + a.sx) / m AS x, (c2.sy - 2 * b.sy + a.sy) / m AS y, (c2.sz - 2 * b.sz + a.sz) / m AS z
      FROM c a, m JOIN c b ON b.session_id = a.session_id AND b.run = a.run AND b.k = a.k + m
      JOIN c c2 ON c2.session_id = a.session_id AND c2.run = a.run AND c2.k = a.k + 2 * m)
SELECT session_id, m, count(*) AS windows, m * any_value(spacing_s) AS tau_s,
       sqrt(avg(x * x) / 2) AS adev_x, sqrt(avg(y * y) / 2) AS adev_y, sqrt(avg(z * z) / 2) AS adev_z
FROM d JOIN t USING (session_id) GROUP BY 1, 2
"""

OBSTACLE_MAP_SQL = """
WITH p AS (SELECT DISTINCT session_id, seq, timestamp_ns, x, y FROM lidar
           WHERE isfinite(x) AND isfinite(y) AND isfinite(z) AND z > -1 AND z < 2 AND NOT (x = 0 AND y = 0 AND z = 0)),
f AS (SELECT DISTINCT session_id, timestamp_ns, pos_x, pos_y,
             atan2(2 * (qw::DOUBLE * qz + qx::DOUBLE * qy), 1 - 2 * (qy::DOUBLE * qy + qz::DOUBLE * qz)) AS yaw FROM clip_fused),
m AS (SELECT p.session_id, f.timestamp_ns AS pose_ns, pos_x + x * cos(yaw) - y * sin(yaw) AS mx, pos_y + x * sin(yaw) + y * cos(yaw) AS my
      FROM p ASOF JOIN f ON p.session_id = f.session_id AND p.timestamp_ns <= f.timestamp_ns)
SELECT session_id, floor(mx)::BIGINT AS cell_x, floor(my)::BIGINT AS cell_y, count(*) AS points, count(DISTINCT pose_ns) AS poses
FROM m WHERE isfinite(mx) AND isfinite(my) GROUP BY 1, 2, 3
"""


def gyro_bias_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gyro bias of each vehicle from samples taken at standstill."""
    return calibration.gyro_bias(read_table(spark, data_dir, "imu"), read_table(spark, data_dir, "can_frames"))


def can_signal_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each payload byte of each broadcast identifier follows the speed."""
    return calibration.can_signal_search(read_table(spark, data_dir, "can_frames"))


def obstacle_map(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Obstacle points per one-metre cell of each clip, written as the map table."""
    cells = calibration.obstacle_map(read_table(spark, data_dir, "lidar"), read_table(spark, data_dir, "clip_fused"))
    return write_and_read(cells, out_dir or new_run_dir(spark, "obstacle_map"))


def fused_vs_recomputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each session's uploaded fused rows stray from rows recomputed from its clips."""
    tables = [read_table(spark, data_dir, n) for n in ("clip_fused", "imu", "lidar", "can_frames")]
    return calibration.fused_deviation(*tables)


def sensor_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """By how many ticks fused rotation rate and speed lag behind the raw sensors, per session."""
    return calibration.clock_offsets(*[read_table(spark, data_dir, name) for name in ("imu", "can_frames", "clip_fused")])


def gyro_noise_by_time(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Gyro noise of each session at standstill by averaging time (Allan deviation)."""
    imu, frames = read_table(spark, data_dir, "imu"), read_table(spark, data_dir, "can_frames")
    return gyro_noise.allan_deviation(imu, frames, work_dir or new_run_dir(spark, "gyro_noise_by_time"))


def lidar_mount_calibration(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Mounting height and tilt of each session's LiDAR from the ground it sees."""
    return lidar_mount.ground_planes(read_table(spark, data_dir, "lidar"), work_dir or new_run_dir(spark, "lidar_mount_calibration"))
