"""Jobs over uploaded fused telemetry and the boot-session registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import diagnostics, incidents, motion, registry
from fleetlens.plans.sql_snippets import BOOT_EPOCH_CTE
from fleetlens.session import new_run_dir
from fleetlens.sources import telemetry_files as files
from fleetlens.sources.bucketed import merge_into, read_bucketed
from fleetlens.sources.schemas import BOOT_SESSIONS
from fleetlens.sources.tables import read_table, table_path, write_and_read

_FUSED_TICKS = "(SELECT * FROM fused QUALIFY row_number() OVER (PARTITION BY session_id, timestamp_ns) = 1)"
_FUSED_ROWS = "(SELECT * FROM fused QUALIFY row_number() OVER (PARTITION BY session_id, timestamp_ns, source_file) = 1)"

SESSION_REGISTRY_SQL = """
WITH r AS (SELECT DISTINCT * FROM boot_sessions)
SELECT session_id, arg_max(vehicle_id, reported_at) AS vehicle_id,
       arg_max(boot_epoch_ns, (reported_at, boot_epoch_ns)) FILTER (WHERE boot_epoch_ns IS NOT NULL) AS boot_epoch_ns,
       max(reported_at) AS reported_at, arg_max(firmware, reported_at) AS firmware,
       arg_max(clock_source, reported_at) AS clock_source, arg_max(unit_serial, reported_at) AS unit_serial,
       count(*) AS reports
FROM r GROUP BY session_id
"""

EVENT_TIMES_SQL = f"""
WITH {BOOT_EPOCH_CTE}
SELECT f.session_id, f.timestamp_ns, f.source_file,
       make_timestamp((coalesce(b.boot_epoch_ns, 0) + f.timestamp_ns) // 1000) AS event_time,
       b.boot_epoch_ns IS NOT NULL AS boot_known
FROM (SELECT DISTINCT session_id, timestamp_ns, source_file FROM fused) f LEFT JOIN boot b USING (session_id)
"""

SPEED_RPM_PER_SECOND_SQL = f"""
WITH {BOOT_EPOCH_CTE},
t AS (SELECT f.session_id, f.speed_mps, f.rpm,
             ((coalesce(b.boot_epoch_ns, 0) + f.timestamp_ns) // 1000) // 1000000 AS sec
      FROM {_FUSED_TICKS} f LEFT JOIN boot b USING (session_id))
SELECT session_id, make_timestamp(sec * 1000000) AS window_start, make_timestamp((sec + 1) * 1000000) AS window_end,
       avg(speed_mps::DOUBLE) AS avg_speed_mps, avg(rpm::DOUBLE) AS avg_rpm, count(*) AS samples
FROM t GROUP BY session_id, sec ORDER BY session_id, window_start
"""

VEHICLE_DAILY_DISTANCE_SQL = f"""
WITH {BOOT_EPOCH_CTE}
SELECT f.vehicle_id, CAST(make_timestamp((b.boot_epoch_ns + f.timestamp_ns) // 1000) AS DATE) AS day,
       sum(f.speed_mps::DOUBLE * 0.01) AS distance_m, count(*) * 0.01 AS drive_s, count(DISTINCT f.session_id) AS sessions
FROM {_FUSED_TICKS} f JOIN boot b USING (session_id) GROUP BY 1, 2
"""

SPEED_BAND_TIME_SQL = f"""
WITH b AS (
  SELECT vehicle_id, CASE WHEN NOT isfinite(speed_mps) OR speed_mps < 0 THEN NULL
                          WHEN speed_mps < 5 THEN '0-5' WHEN speed_mps < 15 THEN '5-15'
                          WHEN speed_mps < 25 THEN '15-25' WHEN speed_mps < 35 THEN '25-35' ELSE '35+' END AS band
  FROM {_FUSED_TICKS}),
c AS (SELECT vehicle_id, band, count(*) AS n FROM b WHERE band IS NOT NULL GROUP BY 1, 2)
SELECT vehicle_id, band, n * 0.01 AS seconds, n / sum(n) OVER (PARTITION BY vehicle_id) AS share FROM c
"""

SESSION_TRIP_SUMMARY_SQL = f"""
WITH {BOOT_EPOCH_CTE},
s AS (SELECT session_id, min(vehicle_id) AS vehicle_id, min(timestamp_ns) AS lo, max(timestamp_ns) AS hi,
             count(*) AS ticks, sum(speed_mps::DOUBLE * 0.01) AS distance_m, max(speed_mps::DOUBLE) AS max_speed_mps,
             avg(speed_mps::DOUBLE) AS mean_speed_mps, max(rpm::DOUBLE) AS max_rpm
      FROM {_FUSED_TICKS} GROUP BY 1)
SELECT s.session_id, vehicle_id, make_timestamp((coalesce(boot_epoch_ns, 0) + lo) // 1000) AS start_time,
       make_timestamp((coalesce(boot_epoch_ns, 0) + hi) // 1000) AS end_time, (hi - lo) / 1e9 AS duration_s,
       ticks, distance_m, max_speed_mps, mean_speed_mps, max_rpm
FROM s LEFT JOIN boot USING (session_id)
"""

DEAD_RECKONED_POSITION_SQL = f"""
WITH y AS (SELECT session_id, timestamp_ns, speed_mps::DOUBLE AS v,
                  atan2(2 * (qw::DOUBLE * qz + qx::DOUBLE * qy), 1 - 2 * (qy::DOUBLE * qy + qz::DOUBLE * qz)) AS yaw
           FROM {_FUSED_TICKS})
SELECT session_id, timestamp_ns,
       sum(v * cos(yaw) * 0.01) OVER w AS pos_x, sum(v * sin(yaw) * 0.01) OVER w AS pos_y, 0.0 AS pos_z
FROM y WINDOW w AS (PARTITION BY session_id ORDER BY timestamp_ns ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

ACCELERATION_EPISODES_SQL = f"""
WITH h AS (SELECT session_id, timestamp_ns, sqrt(lin_accel_x::DOUBLE ^ 2 + lin_accel_y::DOUBLE ^ 2) AS h FROM {_FUSED_TICKS}),
f AS (SELECT *, NOT isnan(h) AND h > 3.0 AS hot FROM h),
p AS (SELECT *, lag(hot) OVER (PARTITION BY session_id ORDER BY timestamp_ns) AS prev FROM f),
e AS (SELECT *, sum(CASE WHEN hot AND NOT coalesce(prev, false) THEN 1 ELSE 0 END)
                  OVER (PARTITION BY session_id ORDER BY timestamp_ns ROWS UNBOUNDED PRECEDING) AS ep FROM p)
SELECT session_id, ep::INTEGER AS episode_no, min(timestamp_ns) AS start_ns, max(timestamp_ns) AS end_ns,
       count(*) AS rows, max(h) AS peak
FROM e WHERE hot GROUP BY 1, 2
"""

# The recordings without the recorded values.
INCIDENT_ROWS_SQL = """
WITH h AS (SELECT session_id, timestamp_ns, any_value(sqrt(lin_accel_x::DOUBLE ^ 2 + lin_accel_y::DOUBLE ^ 2)) AS h
           FROM clip_fused GROUP BY 1, 2),
f AS (SELECT *, isfinite(h) AND h > 3.0 AS hot, row_number() OVER (PARTITION BY session_id ORDER BY timestamp_ns) AS n FROM h),
g AS (SELECT *, n - row_number() OVER (PARTITION BY session_id ORDER BY timestamp_ns) AS run FROM f WHERE hot),
e AS (SELECT session_id, min(timestamp_ns) AS start_ns, max(timestamp_ns) AS end_ns, max(h) AS peak FROM g GROUP BY session_id, run),
r AS (SELECT DISTINCT 'imu' AS stream, session_id, seq, timestamp_ns FROM imu
      UNION ALL SELECT DISTINCT 'lidar', session_id, seq, timestamp_ns FROM lidar
      UNION ALL SELECT DISTINCT 'can_frames', session_id, seq, timestamp_ns FROM can_frames)
SELECT e.session_id, start_ns, end_ns, peak, stream, seq, timestamp_ns
FROM e JOIN r ON r.session_id = e.session_id AND timestamp_ns BETWEEN start_ns - 1000000000 AND end_ns + 1000000000
"""

QUAT_YAW_SQL = f"""
WITH a AS (SELECT session_id, timestamp_ns, source_file,
                  atan2(2 * (qw::DOUBLE * qz + qx::DOUBLE * qy), 1 - 2 * (qy::DOUBLE * qy + qz::DOUBLE * qz)) AS yaw
           FROM {_FUSED_ROWS})
SELECT session_id, timestamp_ns, source_file, CASE WHEN yaw = -pi() THEN pi() ELSE yaw END AS yaw FROM a
"""

QUAT_NORMALIZE_SQL = f"""
WITH n AS (SELECT *, sqrt(qw::DOUBLE ^ 2 + qx::DOUBLE ^ 2 + qy::DOUBLE ^ 2 + qz::DOUBLE ^ 2) AS nrm FROM {_FUSED_ROWS})
SELECT session_id, timestamp_ns, source_file,
       CASE WHEN nrm < 1e-6 THEN 1.0 ELSE qw / nrm END AS qw, CASE WHEN nrm < 1e-6 THEN 0.0 ELSE qx / nrm END AS qx,
       CASE WHEN nrm < 1e-6 THEN 0.0 ELSE qy / nrm END AS qy, CASE WHEN nrm < 1e-6 THEN 0.0 ELSE qz / nrm END AS qz
FROM n
"""

QUATERNION_NORM_CHECK_SQL = f"""
WITH n AS (SELECT session_id, timestamp_ns, source_file,
                  sqrt(qw::DOUBLE ^ 2 + qx::DOUBLE ^ 2 + qy::DOUBLE ^ 2 + qz::DOUBLE ^ 2) AS norm FROM {_FUSED_ROWS})
SELECT *, norm - 1 AS deviation FROM n WHERE NOT isfinite(norm) OR abs(norm - 1) > 1e-5
"""

UPLOAD_FILE_INVENTORY_SQL = """
WITH n AS (SELECT *, regexp_extract(source_file, '([^/]*)$', 1) AS file_name FROM fused),
m AS (SELECT *, regexp_matches(file_name, '^telemetry_(\\d{8})_(\\d{6})_(\\d{4})\\.parquet$') AS ok FROM n)
SELECT source_file, min(session_id) AS session_id, any_value(file_name) AS file_name,
       any_value(CASE WHEN ok THEN try_strptime(regexp_extract(file_name, '(\\d{8}_\\d{6})', 1), '%Y%m%d_%H%M%S') END) AS file_stamp,
       any_value(CASE WHEN ok THEN regexp_extract(file_name, '_(\\d{4})\\.parquet$', 1)::INTEGER END) AS file_seq,
       count(*) AS rows, count(DISTINCT timestamp_ns) AS ticks, count(*) / count(DISTINCT timestamp_ns) AS copies,
       min(timestamp_ns) AS first_ns, max(timestamp_ns) AS last_ns, count(DISTINCT timestamp_ns) = 1 AS one_row
FROM m GROUP BY source_file
"""

EXPORT_PERIOD_SUMMARY_SQL = """
SELECT session_id, floor(timestamp_ns / 60000000000)::BIGINT AS period, count(DISTINCT timestamp_ns) AS rows_written,
       min(timestamp_ns) AS first_timestamp_ns, max(timestamp_ns) AS last_timestamp_ns
FROM fused GROUP BY 1, 2
"""

FUSED_WITH_FILE_PARTS_SQL = """
WITH n AS (SELECT *, regexp_extract(source_file, '([^/]*)$', 1) AS file_name FROM fused),
m AS (SELECT *, regexp_matches(file_name, '^telemetry_(\\d{8})_(\\d{6})_(\\d{4})\\.parquet$') AS ok FROM n)
SELECT * EXCLUDE (ok),
       CASE WHEN ok THEN try_strptime(regexp_extract(file_name, '(\\d{8}_\\d{6})', 1), '%Y%m%d_%H%M%S') END AS file_stamp,
       CASE WHEN ok THEN regexp_extract(file_name, '_(\\d{4})\\.parquet$', 1)::INTEGER END AS file_seq
FROM m
"""

MERGED_UPLOADS_SQL = """
WITH n AS (SELECT *, regexp_extract(source_file, '([^/]*)$', 1) AS fname FROM fused),
k AS (SELECT *, CASE WHEN regexp_matches(fname, '^telemetry_(\\d{8})_(\\d{6})_(\\d{4})\\.parquet$')
                     THEN regexp_extract(fname, '(\\d{8}_\\d{6})', 1) END AS stamp,
                CASE WHEN regexp_matches(fname, '^telemetry_(\\d{8})_(\\d{6})_(\\d{4})\\.parquet$')
                     THEN regexp_extract(fname, '_(\\d{4})\\.parquet$', 1)::INTEGER END AS fseq FROM n)
SELECT * EXCLUDE (fname, stamp, fseq) FROM k
QUALIFY row_number() OVER (PARTITION BY session_id, timestamp_ns
                           ORDER BY stamp DESC NULLS LAST, fseq DESC NULLS LAST, source_file DESC) = 1
"""

COMPACTED_DAYS_SQL = f"""
WITH {BOOT_EPOCH_CTE},
d AS (SELECT CAST(make_timestamp((coalesce(boot_epoch_ns, 0) + timestamp_ns) // 1000) AS DATE) AS day, session_id, timestamp_ns, source_file
      FROM fused LEFT JOIN boot USING (session_id))
SELECT day, count(DISTINCT (session_id, timestamp_ns)) AS rows_written, count(DISTINCT source_file) AS files_before FROM d GROUP BY 1
"""

VEHICLE_STATUS_SQL = f"""
WITH {BOOT_EPOCH_CTE},
w AS (SELECT f.*, coalesce(boot_epoch_ns, 0) + timestamp_ns AS wall FROM fused f LEFT JOIN boot USING (session_id))
SELECT vehicle_id, session_id, make_timestamp(wall // 1000) AS event_time, pos_x, pos_y, speed_mps, rpm, throttle_pct FROM w
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY wall DESC, session_id DESC, source_file DESC) = 1
"""


def _fused(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fused")


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "boot_sessions")


def read_fused_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded fused rows with their file name, stamp and sequence."""
    return files.read_fused_telemetry(spark, table_path(data_dir, "fused"))


def export_fused_telemetry(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export distinct fused ticks into per-period Parquet folders; report what was written."""
    path = out_dir or new_run_dir(spark, "export_fused_telemetry")
    files.write_telemetry(motion.fused_ticks(_fused(spark, data_dir), *files.EXPORT_COLUMNS), path)
    return files.period_summary(files.read_exported(spark, path))


def compact_telemetry_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the many small uploaded files as few large ones per UTC day."""
    path = out_dir or new_run_dir(spark, "compact_telemetry_files")
    return files.compact_by_day(_fused(spark, data_dir), _reports(spark, data_dir), path)


def upsert_fused_uploads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the uploads into a telemetry table keyed by session and tick time,
    then merge the same uploads again, which must leave the table unchanged.

    The table lives under ``out_dir/table``, bucketed so that a merge rewrites
    only the buckets its uploads touch.
    """
    path = out_dir or new_run_dir(spark, "upsert_fused_uploads")
    uploads = _fused(spark, data_dir)
    files.upsert_into(spark, f"{path}/table", uploads)
    files.upsert_into(spark, f"{path}/table", uploads)
    return files.read_merged(spark, f"{path}/table")


def merge_session_registry(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge boot reports into the session registry table: one current row per session.

    Run again on the same ``out_dir`` with newer reports, it replaces older ones.  All
    distinct reports are kept beside the registry, since a session's boot clock and
    number of reports depend on them.
    """
    path = out_dir or new_run_dir(spark, "merge_session_registry")
    reports, key = _reports(spark, data_dir), F.xxhash64("session_id")

    def all_distinct(known: DataFrame | None, new: DataFrame) -> DataFrame:
        return (new if known is None else known.unionByName(new)).dropDuplicates()

    merge_into(spark, f"{path}/reports", BOOT_SESSIONS, reports, key, registry.REGISTRY_BUCKETS, all_distinct)
    touched = reports.select("session_id").distinct()
    known = read_bucketed(spark, f"{path}/reports", BOOT_SESSIONS)
    rows = registry.merge_session_registry(known.join(touched, "session_id", "left_semi"))

    def newest(old: DataFrame | None, new: DataFrame) -> DataFrame:
        return new if old is None else old.join(touched, "session_id", "left_anti").unionByName(new)

    merge_into(spark, f"{path}/registry", rows.schema, rows, key, registry.REGISTRY_BUCKETS, newest)
    return read_bucketed(spark, f"{path}/registry", rows.schema)


def attach_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wall-clock event time of every distinct fused row."""
    return registry.attach_event_time(_fused(spark, data_dir), _reports(spark, data_dir))


def speed_rpm_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed and rpm per session per one-second wall-clock window."""
    return motion.speed_rpm_by_window(_fused(spark, data_dir), _reports(spark, data_dir))


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance and drive time per vehicle per UTC day."""
    return motion.vehicle_daily_distance(_fused(spark, data_dir), _reports(spark, data_dir))


def speed_band_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time per vehicle in each speed band."""
    return motion.speed_band_time(_fused(spark, data_dir))


def session_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip summary per driven session."""
    return motion.session_trip_summary(_fused(spark, data_dir), _reports(spark, data_dir))


def dead_reckon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-reckoned position per session and tick time."""
    return motion.dead_reckon(_fused(spark, data_dir))


def sudden_acceleration_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of horizontal acceleration above 3 m/s^2."""
    return motion.acceleration_episodes(_fused(spark, data_dir))


def quat_yaw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heading of every distinct fused row."""
    return motion.quat_yaw(_fused(spark, data_dir))


def quat_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit attitude quaternion of every distinct fused row."""
    return motion.quat_normalize(_fused(spark, data_dir))


def quaternion_norm_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fused rows whose attitude is not of unit length."""
    return motion.quaternion_norm_check(_fused(spark, data_dir))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate speed percentiles per vehicle."""
    return motion.approx_speed_quantiles(_fused(spark, data_dir))


def upload_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per uploaded telemetry file."""
    return diagnostics.upload_file_inventory(_fused(spark, data_dir))




def incident_recordings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw sensor rows around each sudden acceleration of a clip, written with a folder per incident."""
    sensors = {name: read_table(spark, data_dir, name) for name in ("imu", "lidar", "can_frames")}
    rows = incidents.incident_recordings(read_table(spark, data_dir, "clip_fused"), sensors)
    incident = ("session_id", "start_ns")
    ordered = rows.repartition(*incident).sortWithinPartitions(*incident, "stream", "timestamp_ns", "seq")
    path = out_dir or new_run_dir(spark, "incident_recordings")
    return write_and_read(ordered, path, partition_by=incident).select(*rows.columns)
