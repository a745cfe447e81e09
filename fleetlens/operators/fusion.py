"""The fused row per 10 ms tick, recomputed from raw sensor clips.

Onboard, one loop drains each tick's IMU samples, LiDAR points and decoded OBD
frames and emits one row.  Here each part is a table job on the tick grid --
per-tick reductions in parallel, the attitude recurrence per session, held
signals and position as blocked scans -- joined on ``(session_id, tick)`` over
the spine of every tick from a session's first to last sensor row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geometry import SECTOR_VOLUME, in_forward_sector
from fleetlens.functions.quaternion import GRAVITY, yaw
from fleetlens.functions.time import TICK_NS, block_of, tick_of
from fleetlens.operators.attitude import ALPHA, BLOCK_TICKS, IMU_DT, SCAN_COLUMNS, attitude_from_ticks, tick_inputs
from fleetlens.operators.obd import SIGNALS, decode_obd
from fleetlens.operators.scans import fill_forward, running_sum, tick_spine
from fleetlens.operators.ingest import lidar_to_cartesian
from fleetlens.operators.ticks import LIDAR_COLUMNS, MAX_POINTS_PER_TICK, ranked_points
from fleetlens.session import new_run_dir
from fleetlens.sources.tables import write_and_read

FUSED_TYPES = {
    "qw": "float", "qx": "float", "qy": "float", "qz": "float",
    "omega_x": "float", "omega_y": "float", "omega_z": "float",
    "lin_accel_x": "float", "lin_accel_y": "float", "lin_accel_z": "float",
    "pos_x": "double", "pos_y": "double", "pos_z": "double",
    "speed_mps": "float", "rpm": "float", "throttle_pct": "float", "lidar_density_fwd": "float",
}
# What the tick reduction of the IMU hands on to the attitude scan and the fused row.
MOTION = tuple(dict.fromkeys([*SCAN_COLUMNS[2:], "omega_x", "omega_y", "omega_z", "mx", "my", "mz"]))


def fuse(
    imu: DataFrame,
    points: DataFrame,
    frames: DataFrame,
    alpha: float = ALPHA,
    imu_dt: float = IMU_DT,
    tick_ns: int = TICK_NS,
    max_points: int = MAX_POINTS_PER_TICK,
    volume: float = SECTOR_VOLUME,
) -> DataFrame:
    """One fused row per session and tick, stamped at the tick's end.

    An empty tick keeps the attitude, has zero rotation rate and linear
    acceleration and zero density; OBD signals hold their last value above
    zero (0 before the first); position advances by this tick's held speed
    along this tick's heading for a fixed ``tick_ns``.
    """
    rows = fused_values(imu, points, frames, alpha, imu_dt, tick_ns, max_points, volume)
    return rows.select("session_id", "vehicle_id", "timestamp_ns", *[F.col(c).cast(t).alias(c) for c, t in FUSED_TYPES.items()])


def sensor_ticks(
    imu: DataFrame,
    points: DataFrame,
    frames: DataFrame,
    imu_dt: float = IMU_DT,
    tick_ns: int = TICK_NS,
    max_points: int = MAX_POINTS_PER_TICK,
) -> DataFrame:
    """One row per session and tick with data of any sensor: ``motion`` (its
    ``tick_inputs`` row), ``forward`` (capped points ahead) and the last OBD values
    above zero; null where a sensor was silent."""
    signals = decode_obd(frames).withColumn("tick", tick_of("timestamp_ns", tick_ns))
    order = F.struct("timestamp_ns", "seq")
    parts = [
        tick_inputs(imu, imu_dt, tick_ns).select("session_id", "tick", "vehicle_id", F.struct(*MOTION).alias("motion")),
        ranked_points(points, tick_ns).groupBy("session_id", "tick").agg(
            F.min("vehicle_id").alias("vehicle_id"),
            F.count_if((F.col("rank") <= max_points) & in_forward_sector()).alias("forward"),
        ),
        signals.groupBy("session_id", "tick").agg(
            F.min("vehicle_id").alias("vehicle_id"),
            *[F.max_by(F.when(F.col(s) > 0, F.col(s)), F.when(F.col(s) > 0, order)).alias(s) for s in SIGNALS],
        ),
    ]
    stacked = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return stacked.groupBy("session_id", "tick").agg(
        F.min("vehicle_id").alias("vehicle_id"), *[F.first(c, ignorenulls=True).alias(c) for c in ("motion", "forward", *SIGNALS)]
    )


def fused_values(
    imu: DataFrame,
    points: DataFrame,
    frames: DataFrame,
    alpha: float = ALPHA,
    imu_dt: float = IMU_DT,
    tick_ns: int = TICK_NS,
    max_points: int = MAX_POINTS_PER_TICK,
    volume: float = SECTOR_VOLUME,
) -> DataFrame:
    """The rows of :func:`fuse` in double precision.

    Raw rows are read once: reduced to ticks, they are written to the shared
    workspace, and every later step reads that much smaller table.
    """
    dt = tick_ns / 1e9
    reduced = sensor_ticks(imu, points, frames, imu_dt, tick_ns, max_points)
    seen = write_and_read(reduced, new_run_dir(imu.sparkSession, "sensor_ticks"))
    bounds = seen.groupBy("session_id").agg(
        F.min("tick").alias("lo"), F.max("tick").alias("hi"), F.min("vehicle_id").alias("vehicle_id")
    )
    moved = seen.where("motion is not null").select("session_id", "tick", "motion.*")
    attitude = attitude_from_ticks(moved, alpha).select("session_id", "tick", F.struct("qw", "qx", "qy", "qz").alias("q"))
    values = seen.select(
        "session_id",
        "tick",
        *[F.col(f"motion.{c}").alias(c) for c in ("omega_x", "omega_y", "omega_z")],
        F.col("motion.mx").alias("lin_accel_x"),
        F.col("motion.my").alias("lin_accel_y"),
        (F.col("motion.mz") - GRAVITY).alias("lin_accel_z"),
        (F.col("forward") / F.lit(volume)).alias("lidar_density_fwd"),
        *SIGNALS,
    )
    keys = ["session_id", "tick"]
    joined = (
        tick_spine(bounds).join(values, keys, "left").join(attitude, keys, "left").withColumn("block", block_of("tick", BLOCK_TICKS))
    )
    filled = fill_forward(joined, ["session_id"], ["tick"], "block", {"q": "q", **{s: s for s in SIGNALS}})
    identity = F.struct(F.lit(1.0).alias("qw"), F.lit(0.0).alias("qx"), F.lit(0.0).alias("qy"), F.lit(0.0).alias("qz"))
    ticks = filled.select(
        "session_id",
        "tick",
        "block",
        F.coalesce(F.col("q"), identity).alias("q"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("omega_x", "omega_y", "omega_z")],
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("lin_accel_x", "lin_accel_y", "lin_accel_z")],
        F.coalesce(F.col("lidar_density_fwd"), F.lit(0.0)).alias("lidar_density_fwd"),
        *[F.coalesce(F.col(s), F.lit(0.0)).alias(s) for s in SIGNALS],
    )
    heading = yaw(F.col("q.qw"), F.col("q.qx"), F.col("q.qy"), F.col("q.qz"))
    steps = ticks.withColumn("__yaw", heading).withColumns(
        {
            "__dx": F.col("speed_mps") * F.cos("__yaw") * dt,
            "__dy": F.col("speed_mps") * F.sin("__yaw") * dt,
        }
    )
    placed = running_sum(steps, ["session_id"], ["tick"], "block", {"pos_x": "__dx", "pos_y": "__dy"})
    vehicles = bounds.select("session_id", "vehicle_id")
    return placed.join(vehicles, "session_id", "left").select(
        "session_id",
        "vehicle_id",
        ((F.col("tick") + 1) * F.lit(tick_ns)).alias("timestamp_ns"),
        "q.*",
        *[c for c in FUSED_TYPES if c.startswith(("omega", "lin_accel"))],
        "pos_x",
        "pos_y",
        F.lit(0.0).alias("pos_z"),
        *SIGNALS,
        "lidar_density_fwd",
    )


def sensor_points(lidar: DataFrame, returns: DataFrame) -> DataFrame:
    """All LiDAR points: Cartesian clips plus valid polar returns converted.

    Copies are left in; the per-tick reduction removes them.
    """
    return lidar.select(*LIDAR_COLUMNS).unionByName(lidar_to_cartesian(returns, distinct=False).select(*LIDAR_COLUMNS))
