"""CAN frame cleaning and OBD-II signal decoding."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import can
from fleetlens.functions.time import block_of, frame_of, tick_of
from fleetlens.operators.rows import distinct_rows
from fleetlens.operators.scans import fill_forward, previous_value, tick_spine

FRAME_COLUMNS = ("session_id", "vehicle_id", "seq", "timestamp_ns", "can_id", "dlc", "data")
SIGNALS = ("speed_mps", "rpm", "throttle_pct")


def normalize_can_frames(frames: DataFrame) -> DataFrame:
    """Identifier without flag bits plus the three flags as booleans."""
    return frames.withColumns(
        {
            "is_extended": can.has_flag("can_id", can.EXTENDED_FLAG),
            "is_remote": can.has_flag("can_id", can.REMOTE_FLAG),
            "is_error": can.has_flag("can_id", can.ERROR_FLAG),
        }
    ).withColumn("can_id", can.base_id("can_id"))


def filter_obd_responses(frames: DataFrame) -> DataFrame:
    """Positive OBD-II responses of the engine unit, flag bits stripped.

    Frames are filtered before copies are dropped: copies are identical, so the
    order does not change the result and the shuffle carries fewer rows.
    """
    kept = can.obd_fields(frames).where(can.is_positive_response())
    kept = kept.select(*FRAME_COLUMNS).withColumn("can_id", can.base_id("can_id"))
    return distinct_rows(kept, ("session_id", "seq"))


def filter_can_ids(frames: DataFrame, ids: Iterable[int]) -> DataFrame:
    """Frames whose identifier (without flags) is on the allow-list."""
    masked = frames.select(*FRAME_COLUMNS).withColumn("can_id", can.base_id("can_id"))
    kept = masked.where(F.col("can_id").isin(sorted({int(i) for i in ids})))
    return distinct_rows(kept, ("session_id", "seq"))


def decode_obd(frames: DataFrame, distinct: bool = True, strict: bool = False) -> DataFrame:
    """One signal row per accepted response: speed, rpm or throttle, the others 0.

    Onboard, ``dlc >= 3`` admits payloads shorter than the value bytes, which
    then read as zero; ``strict=True`` drops frames whose ``dlc`` or stored
    payload does not reach the last byte the PID needs.
    """
    fields = can.obd_fields(frames).where(can.is_decodable())
    if strict:
        needed = F.when(F.col("pid") == can.PID_RPM, F.lit(5)).otherwise(F.lit(4))
        fields = fields.where((F.col("dlc") >= needed) & (F.length("data") >= needed))
    decoded = fields.select(
        "session_id",
        "vehicle_id",
        "seq",
        "timestamp_ns",
        F.col("pid").cast("int").alias("pid"),
        can.speed_mps().alias("speed_mps"),
        can.rpm().alias("rpm"),
        can.throttle_pct().alias("throttle_pct"),
    )
    return distinct_rows(decoded, ("session_id", "seq")) if distinct else decoded


def hold_obd_signals(
    signals: DataFrame, tick_ns: int = 10_000_000, block_ticks: int = 6000, zero_is_missing: bool = True
) -> DataFrame:
    """Per session and tick, each signal's last value above zero so far (0 before any).

    Zero counts as missing, as onboard: a stopped vehicle keeps its last speed.
    With ``zero_is_missing=False`` each signal holds the last value decoded for
    its own PID, zero included.  Ticks run from the session's first to its last
    accepted frame, gaps included.
    """
    ticked = signals.withColumn("tick", tick_of("timestamp_ns", tick_ns))
    order = F.struct("timestamp_ns", "seq")
    own_pid = {"speed_mps": can.PID_SPEED, "rpm": can.PID_RPM, "throttle_pct": can.PID_THROTTLE}

    def valid(s: str):
        return (F.col(s) > 0) if zero_is_missing else (F.col("pid") == own_pid[s])

    per_tick = ticked.groupBy("session_id", "tick").agg(
        *[F.max_by(F.when(valid(s), F.col(s)), F.when(valid(s), order)).alias(s) for s in SIGNALS]
    )
    spine = tick_spine(per_tick.groupBy("session_id").agg(F.min("tick").alias("lo"), F.max("tick").alias("hi")))
    filled = spine.join(per_tick, ["session_id", "tick"], "left").withColumn("block", block_of("tick", block_ticks))
    filled = fill_forward(filled, ["session_id"], ["tick"], "block", {s: s for s in SIGNALS})
    return filled.select("session_id", "tick", *[F.coalesce(F.col(s), F.lit(0.0)).alias(s) for s in SIGNALS])


def decode_rejects(frames: DataFrame) -> DataFrame:
    """Every engine-unit frame classified by the first reason it is rejected, or accepted."""
    fields = can.obd_fields(frames.where(can.base_id("can_id") == can.OBD_RESPONSE_ID))
    reason = (
        F.when(F.col("dlc") < 3, "short")
        .when(F.col("mode") == can.OBD_NEGATIVE_MODE, "negative")
        .when(F.col("mode") != can.OBD_POSITIVE_MODE, "other_mode")
        .when(~F.col("pid").isin(*can.DECODED_PIDS), "unsupported_pid")
        .otherwise("accepted")
    )
    classified = distinct_rows(fields.select("session_id", "seq", reason.alias("reason")), ("session_id", "seq"))
    return classified.groupBy("session_id", "reason").agg(F.count(F.lit(1)).alias("frames"))


def signal_staleness(signals: DataFrame, block_ns: int = 60_000_000_000) -> DataFrame:
    """Per session and PID: responses, valid (> 0) responses, the longest time
    between consecutive valid values and the first valid time."""
    value = (
        F.when(F.col("pid") == can.PID_SPEED, F.col("speed_mps"))
        .when(F.col("pid") == can.PID_RPM, F.col("rpm"))
        .otherwise(F.col("throttle_pct"))
    )
    valued = signals.withColumn("valid", value > 0)
    counts = valued.groupBy("session_id", "pid").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if("valid").alias("valid"),
        F.min(F.when(F.col("valid"), F.col("timestamp_ns"))).alias("first_valid_ns"),
    )
    times = (
        valued.where("valid")
        .select("session_id", "pid", "timestamp_ns")
        .dropDuplicates()
        .withColumn("block", block_of("timestamp_ns", block_ns))
    )
    times = previous_value(times, ["session_id", "pid"], ["timestamp_ns"], "block", {"prev_ns": "timestamp_ns"})
    gaps = times.groupBy("session_id", "pid").agg(F.max(F.col("timestamp_ns") - F.col("prev_ns")).alias("longest_gap_ns"))
    return counts.join(gaps, ["session_id", "pid"], "left").select(
        "session_id", "pid", "responses", "valid", "longest_gap_ns", "first_valid_ns"
    )


def can_id_inventory(frames: DataFrame) -> DataFrame:
    """Per vehicle and identifier: frames, sessions, extended use, remote/error frames, max dlc."""
    distinct = distinct_rows(frames.select("session_id", "vehicle_id", "seq", "can_id", "dlc"), ("session_id", "seq"))
    flagged = distinct.select(
        "vehicle_id",
        "session_id",
        "dlc",
        can.base_id("can_id").alias("id"),
        can.has_flag("can_id", can.EXTENDED_FLAG).alias("ext"),
        (can.has_flag("can_id", can.REMOTE_FLAG) | can.has_flag("can_id", can.ERROR_FLAG)).alias("rer"),
    )
    per_session = flagged.groupBy("vehicle_id", "id", "session_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.max("ext").alias("ext"),
        F.count_if("rer").alias("rer"),
        F.max("dlc").alias("max_dlc"),
    )
    return per_session.groupBy("vehicle_id", F.col("id").alias("can_id")).agg(
        F.sum("frames").alias("frames"),
        F.count(F.lit(1)).alias("sessions"),
        F.max("ext").alias("extended"),
        F.sum("rer").alias("remote_or_error"),
        F.max("max_dlc").alias("max_dlc"),
    )


def approx_distinct_ids(frames: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact frame count and a HyperLogLog estimate of distinct identifiers per vehicle."""
    distinct = distinct_rows(frames.select("session_id", "vehicle_id", "seq", "can_id"), ("session_id", "seq"))
    return distinct.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.approx_count_distinct(can.base_id("can_id"), rsd).alias("distinct_ids"),
    )


def message_rate(frames: DataFrame, frame_ns: int = 100_000_000) -> DataFrame:
    """Messages and messages per second per session, LiDAR-frame window and identifier."""
    distinct = distinct_rows(frames.select("session_id", "seq", "timestamp_ns", "can_id"), ("session_id", "seq"))
    counted = distinct.groupBy(
        "session_id", frame_of("timestamp_ns", frame_ns).alias("frame"), can.base_id("can_id").alias("can_id")
    ).agg(F.count(F.lit(1)).alias("messages"))
    return counted.withColumn("rate_per_s", F.col("messages") / (frame_ns / 1e9))

