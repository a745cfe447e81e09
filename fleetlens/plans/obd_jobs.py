"""CAN and OBD-II jobs over the raw bus log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import obd
from fleetlens.plans.sql_snippets import DECODED_OBD_CTE, byte_at
from fleetlens.session import new_run_dir
from fleetlens.sources.tables import read_table, write_and_read

# Identifiers kept by the allow-list job by default: OBD request, engine and
# transmission responses, and one J1939 broadcast id.
DEFAULT_ALLOWED_IDS = (0x7DF, 0x7E8, 0x7E9, 0x18FEF100)

DECODED_OBD_SIGNALS_SQL = f"WITH {DECODED_OBD_CTE} SELECT * FROM signals"

OBD_RESPONSES_SQL = f"""
SELECT DISTINCT session_id, vehicle_id, seq, timestamp_ns, can_id & 536870911 AS can_id, dlc, data
FROM can_frames
WHERE (can_id & 536870911) = 2024 AND dlc >= 3 AND {byte_at(1)} = 65
"""

ALLOWED_CAN_FRAMES_SQL = """
SELECT DISTINCT session_id, vehicle_id, seq, timestamp_ns, can_id & 536870911 AS can_id, dlc, data
FROM can_frames WHERE (can_id & 536870911) IN (2015, 2024, 2025, 419361024)
"""

DECODE_REJECT_COUNTS_SQL = f"""
WITH f AS (SELECT DISTINCT session_id, seq, dlc, data FROM can_frames WHERE (can_id & 536870911) = 2024)
SELECT session_id,
       CASE WHEN dlc < 3 THEN 'short' WHEN {byte_at(1)} = 127 THEN 'negative'
            WHEN {byte_at(1)} <> 65 THEN 'other_mode'
            WHEN {byte_at(2)} NOT IN (13, 12, 17) THEN 'unsupported_pid' ELSE 'accepted' END AS reason,
       count(*) AS frames
FROM f GROUP BY ALL
"""

CAN_ID_INVENTORY_SQL = """
WITH f AS (SELECT DISTINCT * FROM can_frames)
SELECT vehicle_id, can_id & 536870911 AS can_id, count(*) AS frames, count(DISTINCT session_id) AS sessions,
       bool_or((can_id & 2147483648) <> 0) AS extended,
       count(*) FILTER (WHERE (can_id & 1073741824) <> 0 OR (can_id & 536870912) <> 0) AS remote_or_error,
       max(dlc) AS max_dlc
FROM f GROUP BY 1, 2
"""

CAN_MESSAGE_RATE_SQL = """
WITH f AS (SELECT DISTINCT * FROM can_frames)
SELECT session_id, floor(timestamp_ns / 100000000)::BIGINT AS frame, can_id & 536870911 AS can_id,
       count(*) AS messages, count(*) / 0.1 AS rate_per_s
FROM f GROUP BY 1, 2, 3
"""

HELD_OBD_SIGNALS_SQL = f"""
WITH {DECODED_OBD_CTE},
t AS (SELECT *, floor(timestamp_ns / 10000000)::BIGINT AS tick FROM signals),
spine AS (SELECT session_id, unnest(range(min(tick), max(tick) + 1)) AS tick FROM t GROUP BY session_id),
per_tick AS (
  SELECT session_id, tick,
         arg_max(speed_mps, (timestamp_ns, seq)) FILTER (WHERE speed_mps > 0) AS speed_mps,
         arg_max(rpm, (timestamp_ns, seq)) FILTER (WHERE rpm > 0) AS rpm,
         arg_max(throttle_pct, (timestamp_ns, seq)) FILTER (WHERE throttle_pct > 0) AS throttle_pct
  FROM t GROUP BY 1, 2
)
SELECT s.session_id, s.tick,
       coalesce(last_value(p.speed_mps IGNORE NULLS) OVER w, 0.0) AS speed_mps,
       coalesce(last_value(p.rpm IGNORE NULLS) OVER w, 0.0) AS rpm,
       coalesce(last_value(p.throttle_pct IGNORE NULLS) OVER w, 0.0) AS throttle_pct
FROM spine s LEFT JOIN per_tick p USING (session_id, tick)
WINDOW w AS (PARTITION BY s.session_id ORDER BY s.tick ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

OBD_SIGNAL_STALENESS_SQL = f"""
WITH {DECODED_OBD_CTE},
v AS (SELECT *, CASE pid WHEN 13 THEN speed_mps WHEN 12 THEN rpm ELSE throttle_pct END > 0 AS valid FROM signals),
g AS (SELECT session_id, pid, timestamp_ns - lag(timestamp_ns) OVER (PARTITION BY session_id, pid ORDER BY timestamp_ns) AS gap
      FROM (SELECT DISTINCT session_id, pid, timestamp_ns FROM v WHERE valid))
SELECT c.session_id, c.pid, c.responses, c.valid, g2.longest_gap_ns, c.first_valid_ns
FROM (SELECT session_id, pid, count(*) AS responses, count(*) FILTER (WHERE valid) AS valid,
             min(timestamp_ns) FILTER (WHERE valid) AS first_valid_ns FROM v GROUP BY 1, 2) c
LEFT JOIN (SELECT session_id, pid, max(gap) AS longest_gap_ns FROM g GROUP BY 1, 2) g2 USING (session_id, pid)
"""


def decode_obd_signals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decoded speed, rpm and throttle responses of the whole fleet, written as a signal table."""
    path = out_dir or new_run_dir(spark, "decode_obd_signals")
    return write_and_read(obd.decode_obd(read_table(spark, data_dir, "can_frames")), path)


def filter_obd_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive OBD-II responses of the engine unit."""
    return obd.filter_obd_responses(read_table(spark, data_dir, "can_frames"))


def filter_can_ids(spark: SparkSession, data_dir: str, ids=DEFAULT_ALLOWED_IDS) -> DataFrame:
    """CAN frames whose identifier is on the allow-list."""
    return obd.filter_can_ids(read_table(spark, data_dir, "can_frames"), ids)


def hold_obd_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last valid value of each OBD-II signal, tick by tick."""
    return obd.hold_obd_signals(obd.decode_obd(read_table(spark, data_dir, "can_frames")))


def can_decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engine-unit frames per session by decode outcome."""
    return obd.decode_rejects(read_table(spark, data_dir, "can_frames"))


def obd_signal_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh statistics of each OBD-II signal per session."""
    return obd.signal_staleness(obd.decode_obd(read_table(spark, data_dir, "can_frames")))


def can_id_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every identifier seen on each vehicle's bus."""
    return obd.can_id_inventory(read_table(spark, data_dir, "can_frames"))


def approx_distinct_can_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct identifiers per vehicle."""
    return obd.approx_distinct_ids(read_table(spark, data_dir, "can_frames"))


def can_message_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """CAN messages per second by session, LiDAR frame and identifier."""
    return obd.message_rate(read_table(spark, data_dir, "can_frames"))
