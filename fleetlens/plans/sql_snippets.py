"""Fragments shared by the equivalent SQL (DuckDB dialect) of the query jobs."""


def byte_at(i: int, data: str = "data") -> str:
    """Unsigned payload byte ``i`` (from 0), 0 when missing."""
    return f"coalesce(try_cast('0x' || nullif(substr(hex({data}), {2 * i + 1}, 2), '') AS INTEGER), 0)"


DECODED_OBD_CTE = f"""
decoded AS (
  SELECT session_id, vehicle_id, seq, timestamp_ns,
         {byte_at(2)} AS pid, {byte_at(3)} AS a, {byte_at(4)} AS b
  FROM (SELECT DISTINCT * FROM can_frames)
  WHERE (can_id & 536870911) = 2024 AND dlc >= 3 AND {byte_at(1)} = 65
    AND {byte_at(2)} IN (13, 12, 17)
),
signals AS (
  SELECT session_id, vehicle_id, seq, timestamp_ns, pid::INTEGER AS pid,
         CASE WHEN pid = 13 THEN a / 3.6 ELSE 0.0 END AS speed_mps,
         CASE WHEN pid = 12 THEN (256 * a + b) / 4.0 ELSE 0.0 END AS rpm,
         CASE WHEN pid = 17 THEN 100.0 * a / 255.0 ELSE 0.0 END AS throttle_pct
  FROM decoded
)"""

BOOT_EPOCH_CTE = """
boot AS (
  SELECT session_id, arg_max(boot_epoch_ns, (reported_at, boot_epoch_ns)) AS boot_epoch_ns
  FROM boot_sessions WHERE boot_epoch_ns IS NOT NULL GROUP BY session_id
)"""
