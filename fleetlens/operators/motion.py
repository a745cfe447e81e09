"""Driving analytics over fused telemetry: heading, position, episodes, distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.geometry import finite
from fleetlens.functions.quaternion import norm, normalize, yaw
from fleetlens.functions.time import block_of, epoch_micros, event_time, utc_day
from fleetlens.operators.registry import with_boot_epoch
from fleetlens.operators.rows import distinct_rows
from fleetlens.operators.scans import previous_value, running_sum

# Each fused row stands for one 10 ms tick of driving.
ROW_SECONDS = 0.01
# Blocks of one minute of uptime for the ordered scans within a session.
SCAN_BLOCK_NS = 60_000_000_000
# Horizontal acceleration (m/s^2) above which driving counts as sudden.
SUDDEN_ACCELERATION = 3.0
# Speed bands in m/s: label, lower bound (inclusive), upper bound (exclusive).
SPEED_BANDS = (("0-5", 0.0, 5.0), ("5-15", 5.0, 15.0), ("15-25", 15.0, 25.0), ("25-35", 25.0, 35.0), ("35+", 35.0, None))

TICK_IDENTITY = ("session_id", "timestamp_ns")
ROW_IDENTITY = ("session_id", "timestamp_ns", "source_file")


def fused_ticks(fused: DataFrame, *columns: str) -> DataFrame:
    """One fused row per session and tick time (re-uploads and copies count once)."""
    wanted = list(dict.fromkeys(["session_id", "timestamp_ns", *columns]))
    return distinct_rows(fused.select(*wanted), TICK_IDENTITY)


def _q(prefix: str = "q"):
    return [F.col(f"{prefix}{c}").cast("double") for c in "wxyz"]


def quat_yaw(fused: DataFrame) -> DataFrame:
    """Heading of each distinct fused row from its stored attitude, not renormalised."""
    rows = fused.select(*ROW_IDENTITY, "qw", "qx", "qy", "qz").dropDuplicates(list(ROW_IDENTITY))
    return rows.select(*ROW_IDENTITY, yaw(*_q()).alias("yaw"))


def quat_normalize(fused: DataFrame) -> DataFrame:
    """Unit-length attitude of each distinct fused row; identity when degenerate."""
    rows = fused.select(*ROW_IDENTITY, "qw", "qx", "qy", "qz").dropDuplicates(list(ROW_IDENTITY))
    with_norm = rows.withColumn("__n", norm(*_q()))
    unit = normalize(*_q(), F.col("__n"))
    return with_norm.select(*ROW_IDENTITY, *[c.alias(f"q{n}") for c, n in zip(unit, "wxyz")])


def quaternion_norm_check(fused: DataFrame, tol: float = 1e-5) -> DataFrame:
    """Distinct fused rows whose attitude norm strays from 1 by more than ``tol``."""
    rows = fused.select(*ROW_IDENTITY, "qw", "qx", "qy", "qz").dropDuplicates(list(ROW_IDENTITY))
    normed = rows.select(*ROW_IDENTITY, norm(*_q()).alias("norm"))
    off = ~finite("norm") | (F.abs(F.col("norm") - 1.0) > tol)
    return normed.where(off).select(*ROW_IDENTITY, "norm", (F.col("norm") - 1.0).alias("deviation"))


def dead_reckon(fused: DataFrame, dt: float = ROW_SECONDS, block_ns: int = SCAN_BLOCK_NS) -> DataFrame:
    """Position per row from heading and speed, a fixed ``dt`` per row from the origin."""
    rows = fused_ticks(fused, "qw", "qx", "qy", "qz", "speed_mps")
    steps = rows.select(
        "session_id",
        "timestamp_ns",
        block_of("timestamp_ns", block_ns).alias("block"),
        yaw(*_q()).alias("__yaw"),
        F.col("speed_mps").cast("double").alias("__v"),
    ).select(
        "session_id",
        "timestamp_ns",
        "block",
        (F.col("__v") * F.cos("__yaw") * dt).alias("__dx"),
        (F.col("__v") * F.sin("__yaw") * dt).alias("__dy"),
    )
    summed = running_sum(steps, ["session_id"], ["timestamp_ns"], "block", {"pos_x": "__dx", "pos_y": "__dy"})
    return summed.select("session_id", "timestamp_ns", "pos_x", "pos_y", F.lit(0.0).alias("pos_z"))


def acceleration_episodes(
    fused: DataFrame, threshold: float = SUDDEN_ACCELERATION, block_ns: int = SCAN_BLOCK_NS
) -> DataFrame:
    """Maximal runs of consecutive rows with horizontal acceleration above ``threshold``."""
    rows = fused_ticks(fused, "lin_accel_x", "lin_accel_y")
    h = F.hypot(F.col("lin_accel_x").cast("double"), F.col("lin_accel_y").cast("double"))
    flagged = rows.select(
        "session_id", "timestamp_ns", block_of("timestamp_ns", block_ns).alias("block"), h.alias("h")
    ).withColumn("hot", ~F.isnan("h") & (F.col("h") > threshold))
    with_prev = previous_value(flagged, ["session_id"], ["timestamp_ns"], "block", {"prev_hot": "hot"})
    starts = with_prev.withColumn(
        "__start", (F.col("hot") & ~F.coalesce(F.col("prev_hot"), F.lit(False))).cast("long")
    )
    numbered = running_sum(starts, ["session_id"], ["timestamp_ns"], "block", {"episode_no": "__start"})
    return (
        numbered.where("hot")
        .groupBy("session_id", F.col("episode_no").cast("int").alias("episode_no"))
        .agg(
            F.min("timestamp_ns").alias("start_ns"),
            F.max("timestamp_ns").alias("end_ns"),
            F.count(F.lit(1)).alias("rows"),
            F.max("h").alias("peak"),
        )
    )


def speed_band_time(fused: DataFrame, bands=SPEED_BANDS, dt: float = ROW_SECONDS) -> DataFrame:
    """Seconds and share of driving time per vehicle in each speed band."""
    rows = fused_ticks(fused, "vehicle_id", "speed_mps")
    v = F.col("speed_mps")
    band = F.lit(None).cast("string")
    for label, lo, hi in reversed(bands):
        test = (v >= lo) if hi is None else ((v >= lo) & (v < hi))
        band = F.when(finite(v) & test, F.lit(label)).otherwise(band)
    counted = rows.select("vehicle_id", band.alias("band")).where(F.col("band").isNotNull())
    per_band = counted.groupBy("vehicle_id", "band").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("vehicle_id"))
    return per_band.select(
        "vehicle_id", "band", (F.col("rows") * dt).alias("seconds"), (F.col("rows") / total).alias("share")
    )


def vehicle_daily_distance(fused: DataFrame, reports: DataFrame, dt: float = ROW_SECONDS) -> DataFrame:
    """Distance and time on the road per vehicle and UTC day (sessions with a known boot clock)."""
    rows = fused_ticks(fused, "vehicle_id", "speed_mps")
    timed = with_boot_epoch(rows, reports, unknown_as_zero=False)
    daily = timed.select(
        "vehicle_id", "session_id", "speed_mps", utc_day(epoch_micros("boot_epoch_ns")).alias("day")
    )
    return daily.groupBy("vehicle_id", "day").agg(
        F.sum(F.col("speed_mps").cast("double") * dt).alias("distance_m"),
        (F.count(F.lit(1)) * dt).alias("drive_s"),
        F.count_distinct("session_id").alias("sessions"),
    )


def session_trip_summary(fused: DataFrame, reports: DataFrame, dt: float = ROW_SECONDS) -> DataFrame:
    """One summary row per session in the fused telemetry."""
    rows = fused_ticks(fused, "vehicle_id", "speed_mps", "rpm")
    per_session = rows.groupBy("session_id").agg(
        F.min("vehicle_id").alias("vehicle_id"),
        F.min("timestamp_ns").alias("first_ns"),
        F.max("timestamp_ns").alias("last_ns"),
        F.count(F.lit(1)).alias("ticks"),
        F.sum(F.col("speed_mps").cast("double") * dt).alias("distance_m"),
        F.max(F.col("speed_mps").cast("double")).alias("max_speed_mps"),
        F.avg(F.col("speed_mps").cast("double")).alias("mean_speed_mps"),
        F.max(F.col("rpm").cast("double")).alias("max_rpm"),
    )
    timed = with_boot_epoch(per_session, reports)
    return timed.select(
        "session_id",
        "vehicle_id",
        event_time("boot_epoch_ns", "first_ns").alias("start_time"),
        event_time("boot_epoch_ns", "last_ns").alias("end_time"),
        ((F.col("last_ns") - F.col("first_ns")) / 1e9).alias("duration_s"),
        "ticks",
        "distance_m",
        "max_speed_mps",
        "mean_speed_mps",
        "max_rpm",
    )


def speed_rpm_by_window(fused: DataFrame, reports: DataFrame, duration: str = "1 second") -> DataFrame:
    """Mean speed and rpm per session and tumbling wall-clock window, ordered by window."""
    rows = fused_ticks(fused, "speed_mps", "rpm")
    timed = with_boot_epoch(rows, reports).withColumn("event_time", event_time("boot_epoch_ns"))
    windows = timed.groupBy("session_id", F.window("event_time", duration).alias("w")).agg(
        F.avg(F.col("speed_mps").cast("double")).alias("avg_speed_mps"),
        F.avg(F.col("rpm").cast("double")).alias("avg_rpm"),
        F.count(F.lit(1)).alias("samples"),
    )
    return windows.select(
        "session_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "avg_speed_mps",
        "avg_rpm",
        "samples",
    ).orderBy("session_id", "window_start")


def approx_speed_quantiles(fused: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based median, p90 and p99 of speed per vehicle (rank error 1 / accuracy)."""
    rows = fused_ticks(fused, "vehicle_id", "speed_mps")
    q = F.percentile_approx(F.col("speed_mps").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("samples"), q.alias("q"))
    return agg.select(
        "vehicle_id", "samples", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50_mps", "p90_mps", "p99_mps"))]
    )


STATUS_VALUES = ("pos_x", "pos_y", "speed_mps", "rpm", "throttle_pct")


def vehicle_status(fused: DataFrame, reports: DataFrame) -> DataFrame:
    """Each vehicle's newest row by wall clock (then session and file), with ``wall_ns``
    and ``source_file`` to compare it with other such rows."""
    state = F.struct("timestamp_ns", "source_file", *STATUS_VALUES)
    # Within a session the boot clock is one constant, so its last row decides.
    last = fused.groupBy("vehicle_id", "session_id").agg(F.max_by(state, F.struct("timestamp_ns", "source_file")).alias("s"))
    timed = with_boot_epoch(last.select("vehicle_id", "session_id", "s.*"), reports)
    return newest_status(timed.withColumn("wall_ns", F.col("boot_epoch_ns") + F.col("timestamp_ns")))


def newest_status(states: DataFrame) -> DataFrame:
    """The newest of several states of each vehicle, in whatever order they came."""
    state = F.struct("session_id", "wall_ns", "source_file", *STATUS_VALUES)
    newest = states.groupBy("vehicle_id").agg(F.max_by(state, F.struct("wall_ns", "session_id", "source_file")).alias("s"))
    return newest.select("vehicle_id", "s.*")
