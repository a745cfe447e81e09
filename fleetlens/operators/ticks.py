"""Per-tick reductions of the IMU and LiDAR streams onto the 10 ms grid.

Each reduction drops re-sent copies and aggregates in one shuffle: rows are
hash-partitioned on ``(session_id, tick)``, which also spreads a hot session
over every task, and both the copy removal and the tick aggregate reuse it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import can
from fleetlens.functions.geometry import SECTOR_VOLUME, in_forward_sector
from fleetlens.functions.quaternion import GRAVITY, tilt, tilt_target
from fleetlens.functions.time import TICK_NS, tick_of
from fleetlens.operators.scans import tick_spine
from fleetlens.operators.rows import distinct_rows

# Points per tick the onboard fusion consumes; samples in a full 1 kHz tick.
MAX_POINTS_PER_TICK = 500
FULL_TICK_SAMPLES = 10

ACCEL = ("accel_x", "accel_y", "accel_z")
GYRO = ("gyro_x", "gyro_y", "gyro_z")


def ticked_distinct(df: DataFrame, columns: list[str], tick_ns: int = TICK_NS) -> DataFrame:
    """Distinct ``(session_id, seq)`` rows with their ``tick``, partitioned by ``(session_id, tick)``."""
    ticked = df.select(*columns, tick_of("timestamp_ns", tick_ns).alias("tick"))
    return distinct_rows(ticked, ("session_id", "seq"), cluster=("session_id", "tick"))


def imu_tick_sums(imu: DataFrame, tick_ns: int = TICK_NS) -> DataFrame:
    """Per session and tick: sample count ``n`` and the sums of accel and gyro."""
    samples = ticked_distinct(imu, ["session_id", "seq", "timestamp_ns", *ACCEL, *GYRO], tick_ns)
    return samples.groupBy("session_id", "tick").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col(c).cast("double")).alias(f"sum_{c}") for c in (*ACCEL, *GYRO)],
    )


def imu_tick_mean(imu: DataFrame, seed_gravity: bool = True, tick_ns: int = TICK_NS) -> DataFrame:
    """Count and mean accel and gyro per tick.

    Onboard, the vertical sum starts at g, so the mean ``accel_z`` is ``g / n``
    above the true mean; ``seed_gravity=False`` gives the plain mean.
    """
    sums = imu_tick_sums(imu, tick_ns)
    seed = GRAVITY if seed_gravity else 0.0
    return sums.select(
        "session_id",
        "tick",
        "n",
        *[(F.col(f"sum_{c}") / F.col("n")).alias(c) for c in ("accel_x", "accel_y")],
        ((F.lit(seed) + F.col("sum_accel_z")) / F.col("n")).alias("accel_z"),
        *[(F.col(f"sum_{c}") / F.col("n")).alias(c) for c in GYRO],
    )


def linear_acceleration(imu: DataFrame, tick_ns: int = TICK_NS) -> DataFrame:
    """Body rotation rate and linear acceleration per tick, as fused rows report them:
    gravity comes off the body z axis only, without rotating it."""
    means = imu_tick_mean(imu, True, tick_ns)
    return means.select(
        "session_id",
        "tick",
        F.col("gyro_x").alias("omega_x"),
        F.col("gyro_y").alias("omega_y"),
        F.col("gyro_z").alias("omega_z"),
        F.col("accel_x").alias("lin_accel_x"),
        F.col("accel_y").alias("lin_accel_y"),
        (F.col("accel_z") - GRAVITY).alias("lin_accel_z"),
    )


def accel_tilt(imu: DataFrame, tick_ns: int = TICK_NS) -> DataFrame:
    """Pitch, roll and the zero-yaw target attitude per tick from the seeded mean acceleration."""
    means = imu_tick_mean(imu, True, tick_ns)
    angles = means.select(
        "session_id", "tick", *[v.alias(k) for k, v in tilt(F.col("accel_x"), F.col("accel_y"), F.col("accel_z")).items()]
    )
    return angles.select(
        "session_id",
        "tick",
        "pitch",
        "roll",
        *[v.alias(k) for k, v in tilt_target(F.col("pitch"), F.col("roll")).items()],
    )


def stream_tick_counts(imu: DataFrame, lidar: DataFrame, frames: DataFrame, tick_ns: int = TICK_NS) -> DataFrame:
    """Per session and tick: IMU samples, LiDAR points and decodable OBD responses."""
    def counts(df: DataFrame, name: str) -> DataFrame:
        return ticked_distinct(df, ["session_id", "seq", "timestamp_ns"], tick_ns).groupBy("session_id", "tick").agg(
            F.count(F.lit(1)).alias(name)
        )

    obd = can.obd_fields(frames).where(can.is_decodable())
    zero = F.lit(0).cast("long")
    parts = [
        counts(imu, "imu_n").select("session_id", "tick", "imu_n", zero.alias("lidar_n"), zero.alias("obd_n")),
        counts(lidar, "lidar_n").select("session_id", "tick", zero.alias("imu_n"), "lidar_n", zero.alias("obd_n")),
        counts(obd, "obd_n").select("session_id", "tick", zero.alias("imu_n"), zero.alias("lidar_n"), "obd_n"),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.groupBy("session_id", "tick").agg(*[F.sum(c).alias(c) for c in ("imu_n", "lidar_n", "obd_n")])


def align_ticks(imu: DataFrame, lidar: DataFrame, frames: DataFrame, tick_ns: int = TICK_NS) -> DataFrame:
    """The tick spine of each session, first to last sensor tick, with per-stream counts.

    Empty ticks exist as rows with zero counts; each row is stamped at its
    tick's end, as the fused output is.
    """
    counts = stream_tick_counts(imu, lidar, frames, tick_ns)
    spine = tick_spine(counts.groupBy("session_id").agg(F.min("tick").alias("lo"), F.max("tick").alias("hi")))
    joined = spine.join(counts, ["session_id", "tick"], "left")
    return joined.select(
        "session_id",
        "tick",
        ((F.col("tick") + 1) * F.lit(tick_ns)).alias("timestamp_ns"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("imu_n", "lidar_n", "obd_n")],
    )


LIDAR_COLUMNS = ["session_id", "vehicle_id", "seq", "timestamp_ns", "x", "y", "z", "intensity", "ring_id"]


def ranked_points(lidar: DataFrame, tick_ns: int = TICK_NS) -> DataFrame:
    """Distinct points with ``tick`` and their rank in the tick by ``(timestamp_ns, seq)``."""
    points = ticked_distinct(lidar, LIDAR_COLUMNS, tick_ns)
    in_tick = Window.partitionBy("session_id", "tick").orderBy("timestamp_ns", "seq")
    return points.withColumn("rank", F.row_number().over(in_tick))


def cap_points_per_tick(
    lidar: DataFrame, max_points: int | None = MAX_POINTS_PER_TICK, tick_ns: int = TICK_NS
) -> DataFrame:
    """The first ``max_points`` points of each tick in time order (``None`` keeps all).

    Onboard, points beyond the cap are left for later ticks and eventually
    dropped; here the cap applies within each event-time tick with no backlog.
    """
    columns = ["session_id", "vehicle_id", "seq", "timestamp_ns", "tick", "x", "y", "z", "intensity", "ring_id"]
    if max_points is None:
        return ticked_distinct(lidar, LIDAR_COLUMNS, tick_ns).select(*columns)
    return ranked_points(lidar, tick_ns).where(F.col("rank") <= max_points).select(*columns)


def lidar_forward_density(
    lidar: DataFrame, max_points: int = MAX_POINTS_PER_TICK, volume: float = SECTOR_VOLUME, tick_ns: int = TICK_NS
) -> DataFrame:
    """Forward-sector density per tick over the points the cap keeps."""
    ranked = ranked_points(lidar, tick_ns)
    kept = F.col("rank") <= max_points
    per_tick = ranked.groupBy("session_id", "tick").agg(
        F.count(F.lit(1)).alias("points"),
        F.count_if(kept & in_forward_sector()).alias("forward"),
    )
    return per_tick.select(
        "session_id",
        "tick",
        "points",
        F.least(F.col("points"), F.lit(max_points)).cast("long").alias("kept"),
        "forward",
        (F.col("forward") / F.lit(volume)).alias("density"),
    )


def lidar_tick_counts(lidar: DataFrame, tick_ns: int = TICK_NS) -> DataFrame:
    points = ticked_distinct(lidar, ["session_id", "seq", "timestamp_ns"], tick_ns)
    return points.groupBy("session_id", "tick").agg(F.count(F.lit(1)).alias("points"))


def cap_loss_report(lidar: DataFrame, max_points: int = MAX_POINTS_PER_TICK, tick_ns: int = TICK_NS) -> DataFrame:
    """Per session: ticks over the cap and the points the cap discards."""
    per_tick = lidar_tick_counts(lidar, tick_ns)
    return per_tick.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.sum("points").alias("points"),
        F.count_if(F.col("points") > max_points).alias("capped_ticks"),
        F.sum(F.greatest(F.col("points") - max_points, F.lit(0))).cast("long").alias("discarded"),
        F.max("points").alias("max_points_tick"),
    )


def forward_sector_points(
    lidar: DataFrame, half_width: float = 2.0, z_min: float = -1.0, z_max: float = 2.0
) -> DataFrame:
    """Points inside the forward obstacle box (strict bounds, no upper limit on x)."""
    kept = lidar.select(*LIDAR_COLUMNS).where(in_forward_sector("x", "y", "z", half_width, z_min, z_max))
    return distinct_rows(kept, ("session_id", "seq"))


def imu_rate_check(imu: DataFrame, tick_ns: int = TICK_NS) -> DataFrame:
    """Measured sample rate and tick fill per session."""
    samples = ticked_distinct(imu, ["session_id", "seq", "timestamp_ns"], tick_ns)
    per_tick = samples.groupBy("session_id", "tick").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp_ns").alias("lo"), F.max("timestamp_ns").alias("hi")
    )
    per_session = per_tick.groupBy("session_id").agg(
        F.sum("n").alias("samples"),
        F.min("lo").alias("first_ns"),
        F.max("hi").alias("last_ns"),
        (F.max("tick") - F.min("tick") + 1).alias("span_ticks"),
        F.count(F.lit(1)).alias("ticks"),
        F.count_if(F.col("n") == FULL_TICK_SAMPLES).alias("full_ticks"),
    )
    span_s = (F.col("last_ns") - F.col("first_ns")) / 1e9
    return per_session.select(
        "session_id",
        "samples",
        "first_ns",
        "last_ns",
        F.when(F.col("last_ns") != F.col("first_ns"), (F.col("samples") - 1) / span_s).alias("rate_hz"),
        "span_ticks",
        (F.col("span_ticks") - F.col("ticks")).alias("empty_ticks"),
        "full_ticks",
    )
