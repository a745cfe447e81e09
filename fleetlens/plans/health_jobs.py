"""Jobs over the onboard metrics log: reports, latency, gauges, delivery, drop rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import health, latency_history
from fleetlens.plans.sql_snippets import BOOT_EPOCH_CTE
from fleetlens.session import new_run_dir
from fleetlens.sources.tables import read_table

_LOG = "(SELECT DISTINCT * FROM metrics_log)"

_REPORT_ROWS = f"""
l AS {_LOG},
b AS (SELECT session_id, min(timestamp_ns) AS st, max(timestamp_ns) AS en FROM l GROUP BY 1),
k AS (SELECT session_id, st, unnest(range(1, (en - st) // 5000000000 + 1)) AS k FROM b)"""

METRICS_REPORT_SQL = f"""
WITH {_REPORT_ROWS}
SELECT k.session_id, k.k::INTEGER AS report_no, k.k * 5.0 AS uptime_s,
       coalesce(sum(value) FILTER (WHERE metric = 'published' AND stream = 'lidar'), 0) / (k.k * 5.0) AS lidar_rate,
       coalesce(sum(value) FILTER (WHERE metric = 'published' AND stream = 'imu'), 0) / (k.k * 5.0) AS imu_rate,
       coalesce(sum(value) FILTER (WHERE metric = 'published' AND stream = 'can'), 0) / (k.k * 5.0) AS can_rate,
       coalesce(sum(value) FILTER (WHERE metric = 'published' AND stream = 'fused'), 0) / (k.k * 5.0) AS fused_rate,
       coalesce(sum(value) FILTER (WHERE metric = 'dropped' AND stream = 'fused'), 0)::BIGINT AS drops,
       coalesce(avg(value) FILTER (WHERE metric = 'latency_ns') / 1000.0, 0.0) AS latency_avg_us,
       coalesce(max(value) FILTER (WHERE metric = 'latency_ns') / 1000.0, 0.0) AS latency_max_us
FROM k LEFT JOIN l ON l.session_id = k.session_id AND l.timestamp_ns < k.st + k.k * 5000000000
GROUP BY k.session_id, k.k
"""

STREAM_RATES_SQL = f"""
WITH {_REPORT_ROWS},
s AS (SELECT DISTINCT session_id, stream FROM l WHERE metric = 'published')
SELECT k.session_id, s.stream, k.k::INTEGER AS report_no,
       coalesce(sum(l.value), 0)::BIGINT AS published_total, coalesce(sum(l.value), 0) / (k.k * 5.0) AS rate_per_s
FROM k JOIN s USING (session_id)
LEFT JOIN l ON l.session_id = k.session_id AND l.stream = s.stream AND l.metric = 'published'
           AND l.timestamp_ns < k.st + k.k * 5000000000
GROUP BY k.session_id, s.stream, k.k
"""

LATENCY_STATS_SQL = f"""
SELECT session_id, count(value) FILTER (WHERE metric = 'latency_ns') AS samples,
       coalesce(avg(value) FILTER (WHERE metric = 'latency_ns') / 1000.0, 0.0) AS mean_us,
       coalesce(max(value) FILTER (WHERE metric = 'latency_ns') / 1000.0, 0.0) AS max_us
FROM {_LOG} GROUP BY 1
"""

LATEST_GAUGES_SQL = f"""
SELECT session_id, stream, arg_max(value, (timestamp_ns, seq)) AS depth, max(timestamp_ns) AS as_of_ns
FROM {_LOG} WHERE metric = 'depth' AND value IS NOT NULL GROUP BY 1, 2
"""

LATENCY_SHIFT_SQL = f"""
WITH {BOOT_EPOCH_CTE},
v AS (SELECT vehicle_id, session_id, seq, value, boot_epoch_ns + timestamp_ns AS wall_ns
      FROM {_LOG} JOIN boot USING (session_id) WHERE metric = 'latency_ns' AND value IS NOT NULL),
r AS (SELECT *, count(*) OVER (PARTITION BY vehicle_id) + 1 - count(*) OVER (PARTITION BY vehicle_id, value)
                - 2 * rank() OVER (PARTITION BY vehicle_id ORDER BY value) + 1 AS higher FROM v),
s AS (SELECT vehicle_id, row_number() OVER w AS before, count(*) OVER p AS samples, lead(wall_ns) OVER w AS next_ns,
             sum(higher) OVER w AS u, sum(value) OVER w AS sum_before, sum(value) OVER p AS total
      FROM r WINDOW p AS (PARTITION BY vehicle_id), w AS (PARTITION BY vehicle_id ORDER BY wall_ns, session_id, seq
                                                          ROWS UNBOUNDED PRECEDING))
SELECT vehicle_id, samples, before, make_timestamp(next_ns // 1000) AS shifted_at,
       (u / (before * (samples - before)))::DOUBLE AS strength, sum_before / before / 1000 AS mean_before_us,
       (total - sum_before) / (samples - before) / 1000 AS mean_after_us
FROM s WHERE before < samples
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY abs(u) DESC, before) = 1
"""

QUEUE_DEPTH_REPORT_SQL = f"""
SELECT session_id, stream, count(*) AS samples, avg(value) AS mean_depth, max(value) AS max_depth,
       arg_max(value, (timestamp_ns, seq)) AS last_depth
FROM {_LOG} WHERE metric = 'depth' AND value IS NOT NULL GROUP BY 1, 2
"""

LATENCY_PERCENTILES_SQL = f"""
SELECT session_id, count(*) AS samples, min(value) AS min_ns,
       quantile_cont(value, 0.5) AS p50_ns, quantile_cont(value, 0.95) AS p95_ns, quantile_cont(value, 0.99) AS p99_ns,
       max(value) AS max_ns, quantile_cont(value, 0.99) <= 10000000 AS p99_in_budget
FROM {_LOG} WHERE metric = 'latency_ns' AND value IS NOT NULL GROUP BY 1
"""

DELIVERY_SUMMARY_SQL = f"""
WITH c AS (
  SELECT session_id,
         coalesce(sum(value) FILTER (WHERE stream = 'lidar' AND metric = 'published'), 0)::BIGINT AS lidar_published,
         coalesce(sum(value) FILTER (WHERE stream = 'lidar' AND metric = 'dropped'), 0)::BIGINT AS lidar_dropped,
         coalesce(sum(value) FILTER (WHERE stream = 'imu' AND metric = 'published'), 0)::BIGINT AS imu_published,
         coalesce(sum(value) FILTER (WHERE stream = 'imu' AND metric = 'dropped'), 0)::BIGINT AS imu_dropped,
         coalesce(sum(value) FILTER (WHERE stream = 'fused' AND metric = 'published'), 0)::BIGINT AS fused_published
  FROM {_LOG} GROUP BY 1),
pf AS (SELECT session_id, source_file, count(DISTINCT timestamp_ns) AS ticks FROM fused GROUP BY 1, 2),
d AS (SELECT session_id, count(*) AS files_written, count(*) FILTER (WHERE ticks = 1) AS one_row_files FROM pf GROUP BY 1),
r AS (SELECT session_id, count(DISTINCT timestamp_ns) AS rows_written FROM fused GROUP BY 1)
SELECT session_id, coalesce(lidar_published, 0) AS lidar_published, coalesce(lidar_dropped, 0) AS lidar_dropped,
       coalesce(imu_published, 0) AS imu_published, coalesce(imu_dropped, 0) AS imu_dropped,
       coalesce(fused_published, 0) AS fused_published, coalesce(files_written, 0) AS files_written,
       coalesce(rows_written, 0) AS rows_written, coalesce(one_row_files, 0) AS one_row_files
FROM c FULL JOIN (d JOIN r USING (session_id)) USING (session_id)
"""

FLEET_DROP_RATE_DAILY_SQL = f"""
WITH {BOOT_EPOCH_CTE},
l AS (SELECT * FROM {_LOG} WHERE metric IN ('published', 'dropped') AND value IS NOT NULL),
a AS (SELECT l.vehicle_id, CAST(make_timestamp((b.boot_epoch_ns + l.timestamp_ns) // 1000) AS DATE) AS day, l.stream,
             coalesce(sum(value) FILTER (WHERE metric = 'published'), 0)::BIGINT AS published,
             coalesce(sum(value) FILTER (WHERE metric = 'dropped'), 0)::BIGINT AS dropped
      FROM l JOIN boot b USING (session_id) GROUP BY 1, 2, 3)
SELECT *, CASE WHEN published + dropped <> 0 THEN dropped / (published + dropped) END AS drop_ratio FROM a
"""

FIRMWARE_HEALTH_SQL = f"""
WITH v AS (SELECT session_id, lower(trim(split_part(firmware, '+', 1), ' ')) AS version, reported_at
           FROM boot_sessions WHERE firmware IS NOT NULL),
n AS (SELECT session_id, arg_max(version, (reported_at, version)) AS version FROM v GROUP BY 1),
l AS (SELECT DISTINCT session_id, seq, stream, metric, value FROM metrics_log),
m AS (SELECT coalesce(version, 'unknown') AS version, l.*, CASE WHEN metric = 'latency_ns' THEN value END AS latency,
             CASE WHEN stream = 'fused' THEN value END AS fused
      FROM l LEFT JOIN n USING (session_id)),
t AS (SELECT version, count(DISTINCT session_id) AS sessions, count(latency) AS latency_samples,
             avg(latency) / 1000 AS mean_latency_us, max(latency) / 1000 AS max_latency_us,
             count(*) FILTER (WHERE latency > 10000000) AS over_budget,
             coalesce(sum(fused) FILTER (WHERE metric = 'published'), 0) AS published,
             coalesce(sum(fused) FILTER (WHERE metric = 'dropped'), 0) AS dropped
      FROM m GROUP BY 1)
SELECT *, CASE WHEN published + dropped <> 0 THEN dropped / (published + dropped) END AS drop_ratio FROM t
"""


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metrics_log")


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-second onboard metrics report, rebuilt per session."""
    return health.metrics_report(_log(spark, data_dir))


def stream_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Since-start published rate per session and stream at each report."""
    return health.stream_rates(_log(spark, data_dir))


def latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and max fusion latency per session."""
    return health.latency_stats(_log(spark, data_dir))


def latest_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last queue depth per session and queue."""
    return health.latest_gauges(_log(spark, data_dir))


def queue_depth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, maximum and last depth of each onboard queue per session."""
    return health.queue_depth_report(_log(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact fusion latency percentiles per session and the 10 ms budget check."""
    return health.latency_percentiles(_log(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fusion latency percentiles per session."""
    return health.approx_latency_percentiles(_log(spark, data_dir))


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-session shutdown summary of published, dropped and delivered data."""
    return health.delivery_summary(_log(spark, data_dir), read_table(spark, data_dir, "fused"))


def fleet_drop_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop ratio per vehicle, UTC day and stream."""
    return health.fleet_drop_rate_daily(_log(spark, data_dir), read_table(spark, data_dir, "boot_sessions"))


def firmware_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fusion latency and dropped rows by firmware version."""
    return health.firmware_health_report(_log(spark, data_dir), read_table(spark, data_dir, "boot_sessions"))


def add_latency_days(spark: SparkSession, data_dir: str, days_dir: str) -> DataFrame:
    """Adds the daily latency summaries of newly uploaded sessions to those in ``days_dir``
    and returns all of them.  Stored summaries are not changed, and older logs not read."""
    days = latency_history.daily_latency(read_table(spark, data_dir, "metrics_log"), read_table(spark, data_dir, "boot_sessions"))
    days.coalesce(1).write.mode("append").parquet(days_dir)
    return spark.read.schema(days.schema).parquet(days_dir)


def latency_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fleet's latency percentiles by day, week and month, from stored daily summaries."""
    return latency_history.latency_by_period(add_latency_days(spark, data_dir, new_run_dir(spark, "latency_days")))


def latency_shift_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Since when each vehicle's fusion latency has been lastingly higher or lower."""
    return latency_history.latency_shift(read_table(spark, data_dir, "metrics_log"), read_table(spark, data_dir, "boot_sessions"))
