"""Data-quality jobs across all recorded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import diagnostics
from fleetlens.sources.schemas import ROW_IDENTITY
from fleetlens.sources.tables import read_table

SEQUENCED_TABLES = ("imu", "lidar", "lidar_returns", "can_frames", "metrics_log")
DROPOUT_TABLES = ("imu", "lidar", "can_frames", "fused")


def _gaps_sql(name: str, max_gap: int) -> str:
    return f"""
SELECT '{name}' AS stream, session_id, prev AS gap_start_ns, timestamp_ns AS gap_end_ns, timestamp_ns - prev AS gap_ns
FROM (SELECT session_id, timestamp_ns, lag(timestamp_ns) OVER (PARTITION BY session_id ORDER BY timestamp_ns) AS prev
      FROM (SELECT DISTINCT session_id, timestamp_ns FROM {name}))
WHERE timestamp_ns - prev > {max_gap}"""


SENSOR_DROPOUTS_SQL = " UNION ALL ".join(_gaps_sql(n, diagnostics.MAX_GAP_NS[n]) for n in DROPOUT_TABLES)
IMU_DROPOUTS_SQL = f"SELECT * EXCLUDE (stream) FROM ({_gaps_sql('imu', diagnostics.MAX_GAP_NS['imu'])})"


def _late_sql(name: str) -> str:
    return f"""
SELECT '{name}' AS stream, session_id, count(*) AS rows, count(*) FILTER (WHERE pm > timestamp_ns) AS late_rows,
       coalesce(max(pm - timestamp_ns) FILTER (WHERE pm > timestamp_ns), 0) AS max_lateness_ns
FROM (SELECT session_id, timestamp_ns,
             max(timestamp_ns) OVER (PARTITION BY session_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
      FROM (SELECT DISTINCT session_id, seq, timestamp_ns FROM {name}))
GROUP BY session_id"""


LATE_ROW_REPORT_SQL = " UNION ALL ".join(_late_sql(n) for n in SEQUENCED_TABLES)


def _dup_sql(name: str, ident: str) -> str:
    return f"""
SELECT '{name}' AS stream, session_id, count(*) AS rows, count(DISTINCT {ident}) AS distinct_rows,
       count(*) - count(DISTINCT {ident}) AS repeated
FROM {name} GROUP BY session_id"""


DUPLICATE_ROW_REPORT_SQL = " UNION ALL ".join(
    [_dup_sql(n, "seq") for n in SEQUENCED_TABLES] + [_dup_sql("fused", "timestamp_ns")]
)

SESSION_INVENTORY_SQL = """
WITH s AS (
  SELECT session_id, vehicle_id, 'imu' AS t, seq AS k, timestamp_ns FROM imu
  UNION ALL SELECT session_id, vehicle_id, 'lidar', seq, timestamp_ns FROM lidar
  UNION ALL SELECT session_id, vehicle_id, 'lidar_returns', seq, timestamp_ns FROM lidar_returns
  UNION ALL SELECT session_id, vehicle_id, 'can_frames', seq, timestamp_ns FROM can_frames
  UNION ALL SELECT session_id, vehicle_id, 'metrics_log', seq, timestamp_ns FROM metrics_log
  UNION ALL SELECT session_id, vehicle_id, 'fused', timestamp_ns, timestamp_ns FROM fused),
a AS (SELECT session_id, min(vehicle_id) AS row_vehicle,
             count(DISTINCT k) FILTER (WHERE t = 'imu') AS imu_rows,
             count(DISTINCT k) FILTER (WHERE t = 'lidar') AS lidar_rows,
             count(DISTINCT k) FILTER (WHERE t = 'lidar_returns') AS lidar_returns_rows,
             count(DISTINCT k) FILTER (WHERE t = 'can_frames') AS can_rows,
             count(DISTINCT k) FILTER (WHERE t = 'fused') AS fused_rows,
             count(DISTINCT k) FILTER (WHERE t = 'metrics_log') AS log_rows,
             min(timestamp_ns) AS first_ns, max(timestamp_ns) AS last_ns
      FROM s GROUP BY 1),
r AS (SELECT session_id, arg_max(vehicle_id, reported_at) AS reg_vehicle FROM boot_sessions GROUP BY 1)
SELECT session_id, coalesce(reg_vehicle, row_vehicle) AS vehicle_id, reg_vehicle IS NOT NULL AS registered,
       coalesce(imu_rows, 0) AS imu_rows, coalesce(lidar_rows, 0) AS lidar_rows,
       coalesce(lidar_returns_rows, 0) AS lidar_returns_rows, coalesce(can_rows, 0) AS can_rows,
       coalesce(fused_rows, 0) AS fused_rows, coalesce(log_rows, 0) AS log_rows, first_ns, last_ns
FROM a FULL JOIN r USING (session_id)
"""

LIDAR_RING_HEALTH_SQL = """
WITH p AS (SELECT DISTINCT session_id, seq, timestamp_ns // 100000000 AS frame, ring_id,
                  (x = 0 AND y = 0 AND z = 0) AS nr FROM lidar),
f AS (SELECT session_id, count(DISTINCT frame) AS frames FROM p GROUP BY 1)
SELECT session_id, ring_id, count(*) AS points, count(*) FILTER (WHERE nr) AS no_return,
       count(*) FILTER (WHERE nr) / count(*) AS no_return_ratio,
       count(DISTINCT frame) FILTER (WHERE NOT nr) AS frames_seen,
       count(DISTINCT frame) FILTER (WHERE NOT nr) / any_value(f.frames) AS frame_coverage
FROM p JOIN f USING (session_id) GROUP BY 1, 2
"""


def _tables(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


def sensor_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps per stream and session longer than the stream's allowed spacing."""
    return diagnostics.sensor_dropouts(_tables(spark, data_dir, DROPOUT_TABLES))


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows received after rows with later timestamps, per stream and session."""
    return diagnostics.late_row_report(_tables(spark, data_dir, SEQUENCED_TABLES))


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows per table and session."""
    tables = _tables(spark, data_dir, (*SEQUENCED_TABLES, "fused"))
    return diagnostics.duplicate_row_report(tables, ROW_IDENTITY)


def session_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue of every session across the seven tables."""
    return diagnostics.session_inventory(
        read_table(spark, data_dir, "boot_sessions"),
        _tables(spark, data_dir, SEQUENCED_TABLES),
        read_table(spark, data_dir, "fused"),
    )


def lidar_ring_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session and ring: points, no-returns and frame coverage."""
    return diagnostics.lidar_ring_health(read_table(spark, data_dir, "lidar"))
