"""LiDAR-frame analytics: 100 ms frames, IMU alignment, nested frame assembly.

A frame is ``floor(timestamp_ns / 100 ms)`` of a session; its ``frame_ts`` is
its first point's timestamp.  Aligning IMU readings to frames is an as-of join,
which Spark lacks; it is expressed as (a) a bucketed equi-join for the nearest
reading within a tolerance, whose candidates are bounded by the tolerance, and
(b) a blocked forward/backward fill over the merged time line for unbounded
look-back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.can import base_id
from fleetlens.functions.geometry import finite, in_forward_sector, is_no_return, point_range
from fleetlens.functions.time import FRAME_NS, block_of, floor_div, frame_of
from fleetlens.operators.rows import distinct_rows
from fleetlens.operators.scans import fill_forward

NEAREST_TOLERANCE_NS = 5_000_000
SCAN_BLOCK_NS = 60_000_000_000
IMU_VALUES = ("accel_x", "accel_y", "accel_z", "gyro_x", "gyro_y", "gyro_z")


def lidar_frames(lidar: DataFrame, frame_ns: int = FRAME_NS) -> DataFrame:
    """``(session_id, frame, frame_ts)`` for every frame holding points."""
    points = distinct_rows(lidar.select("session_id", "seq", "timestamp_ns"), ("session_id", "seq"))
    return points.groupBy("session_id", frame_of("timestamp_ns", frame_ns).alias("frame")).agg(
        F.min("timestamp_ns").alias("frame_ts")
    )


def valid_imu(imu: DataFrame) -> DataFrame:
    """Distinct IMU samples with finite accel and gyro."""
    ok = F.lit(True)
    for c in IMU_VALUES:
        ok = ok & finite(c)
    rows = imu.select("session_id", "seq", "timestamp_ns", *IMU_VALUES).where(ok)
    return distinct_rows(rows, ("session_id", "seq"))


def nearest_within(frames: DataFrame, imu: DataFrame, tolerance_ns: int = NEAREST_TOLERANCE_NS) -> DataFrame:
    """For each frame, the valid sample nearest ``frame_ts`` within the tolerance.

    Ties go to the earlier timestamp, then the smaller seq.  Samples are bucketed
    by the tolerance and each frame probes its bucket and the two neighbours, so
    the candidate set per frame is bounded by the IMU rate.
    """
    samples = imu.withColumn("bucket", floor_div("timestamp_ns", tolerance_ns))
    probes = frames.select(
        "session_id",
        "frame",
        "frame_ts",
        F.explode(F.sequence(floor_div("frame_ts", tolerance_ns) - 1, floor_div("frame_ts", tolerance_ns) + 1)).alias("bucket"),
    )
    dist = F.abs(F.col("timestamp_ns") - F.col("frame_ts"))
    cands = probes.join(samples, ["session_id", "bucket"]).where(dist <= tolerance_ns)
    sample = F.struct("seq", "timestamp_ns", *IMU_VALUES)
    best = cands.groupBy("session_id", "frame").agg(
        F.min_by(sample, F.struct(dist.alias("d"), F.col("timestamp_ns"), F.col("seq"))).alias("imu")
    )
    return best


def _timeline(frames: DataFrame, imu: DataFrame, block_ns: int) -> DataFrame:
    """Frames and samples merged per session; at equal times samples come first."""
    sample = F.struct("seq", "timestamp_ns", *IMU_VALUES)
    f = frames.select(
        "session_id",
        F.col("frame_ts").alias("t"),
        F.lit(1).alias("kind"),
        F.lit(0).cast("long").alias("seq"),
        "frame",
        F.lit(None).cast(imu.select(sample.alias("s")).schema["s"].dataType).alias("sample"),
    )
    s = imu.select(
        "session_id",
        F.col("timestamp_ns").alias("t"),
        F.lit(0).alias("kind"),
        "seq",
        F.lit(None).cast("long").alias("frame"),
        sample.alias("sample"),
    )
    return f.unionByName(s).withColumn("block", block_of("t", block_ns))


def as_of_before(frames: DataFrame, imu: DataFrame, block_ns: int = SCAN_BLOCK_NS) -> DataFrame:
    """For each frame, the latest sample at or before ``frame_ts`` (greatest seq on ties)."""
    line = _timeline(frames, imu, block_ns)
    filled = fill_forward(line, ["session_id"], ["t", "kind", "seq"], "block", {"before": "sample"})
    return filled.where(F.col("kind") == 1).select("session_id", "frame", "before")


def as_of_after(frames: DataFrame, imu: DataFrame, block_ns: int = SCAN_BLOCK_NS) -> DataFrame:
    """For each frame, the earliest sample at or after ``frame_ts`` (greatest seq on ties)."""
    # Descending order: time descending, samples before the frame at equal
    # time, and among equal-time samples the greatest seq last.
    line = _timeline(frames, imu, block_ns).withColumn("kind", 1 - F.col("kind")).withColumn("seq", -F.col("seq"))
    filled = fill_forward(line, ["session_id"], ["t", "kind", "seq"], "block", {"after": "sample"}, descending=True)
    return filled.where(F.col("kind") == 0).select("session_id", "frame", "after")


def align_nearest_imu(
    lidar: DataFrame, imu: DataFrame, tolerance_ns: int = NEAREST_TOLERANCE_NS, frame_ns: int = FRAME_NS
) -> DataFrame:
    """Per frame: the nearest valid IMU reading within the tolerance, else the last
    earlier reading flagged stale (null when none)."""
    frames = lidar_frames(lidar, frame_ns)
    samples = valid_imu(imu)
    near = nearest_within(frames, samples, tolerance_ns)
    before = as_of_before(frames, samples)
    joined = frames.join(near, ["session_id", "frame"], "left").join(before, ["session_id", "frame"], "left")
    chosen = F.coalesce(F.col("imu"), F.col("before"))
    return joined.select(
        "session_id",
        "frame",
        "frame_ts",
        chosen["seq"].alias("imu_seq"),
        chosen["timestamp_ns"].alias("imu_timestamp_ns"),
        *[chosen[c].alias(c) for c in IMU_VALUES],
        F.col("imu").isNull().alias("stale"),
    )


def interpolate_imu(lidar: DataFrame, imu: DataFrame, frame_ns: int = FRAME_NS) -> DataFrame:
    """IMU values linearly interpolated at each frame's start time."""
    frames = lidar_frames(lidar, frame_ns)
    samples = valid_imu(imu)
    a = as_of_before(frames, samples)
    b = as_of_after(frames, samples)
    joined = frames.join(a, ["session_id", "frame"], "left").join(b, ["session_id", "frame"], "left")
    ta = F.col("before.timestamp_ns")
    tb = F.col("after.timestamp_ns")
    frac = (F.col("frame_ts") - ta).cast("double") / (tb - ta).cast("double")
    cols = []
    for c in IMU_VALUES:
        va = F.col(f"before.{c}").cast("double")
        vb = F.col(f"after.{c}").cast("double")
        cols.append(F.when(tb == ta, va).otherwise(va + (vb - va) * frac).alias(c))
    return joined.select("session_id", "frame", "frame_ts", *cols)


def assemble_frames(
    lidar: DataFrame,
    imu: DataFrame,
    frames_can: DataFrame,
    tolerance_ns: int = NEAREST_TOLERANCE_NS,
    frame_ns: int = FRAME_NS,
) -> DataFrame:
    """One nested row per frame: its points, the nearest IMU reading and the CAN
    messages in the frame window, each list in time order."""
    points = distinct_rows(
        lidar.select("session_id", "seq", "timestamp_ns", "x", "y", "z", "intensity", "ring_id"), ("session_id", "seq")
    ).withColumn("frame", frame_of("timestamp_ns", frame_ns))
    per_frame = points.groupBy("session_id", "frame").agg(
        F.min("timestamp_ns").alias("frame_ts"),
        F.array_sort(F.collect_list(F.struct("timestamp_ns", "seq", "x", "y", "z", "intensity", "ring_id"))).alias("p"),
    )
    per_frame = per_frame.select(
        "session_id",
        "frame",
        "frame_ts",
        F.transform(
            "p",
            lambda s: F.struct(
                s["seq"].alias("seq"),
                s["timestamp_ns"].alias("timestamp_ns"),
                s["x"].alias("x"),
                s["y"].alias("y"),
                s["z"].alias("z"),
                s["intensity"].alias("intensity"),
                s["ring_id"].alias("ring_id"),
            ),
        ).alias("points"),
    )
    near = nearest_within(per_frame.select("session_id", "frame", "frame_ts"), valid_imu(imu), tolerance_ns)
    near = near.select(
        "session_id",
        "frame",
        F.struct(
            F.col("imu.seq").alias("seq"),
            F.col("imu.timestamp_ns").alias("timestamp_ns"),
            *[F.col(f"imu.{c}").alias(c) for c in IMU_VALUES],
        ).alias("imu"),
    )
    messages = distinct_rows(
        frames_can.select("session_id", "seq", "timestamp_ns", "can_id", "dlc", "data"), ("session_id", "seq")
    )
    per_can = messages.groupBy("session_id", frame_of("timestamp_ns", frame_ns).alias("frame")).agg(
        F.array_sort(F.collect_list(F.struct("timestamp_ns", "seq", base_id("can_id").alias("can_id"), "dlc", "data"))).alias("m")
    )
    per_can = per_can.select(
        "session_id",
        "frame",
        F.transform(
            "m",
            lambda s: F.struct(
                s["seq"].alias("seq"),
                s["timestamp_ns"].alias("timestamp_ns"),
                s["can_id"].alias("can_id"),
                s["dlc"].alias("dlc"),
                s["data"].alias("data"),
            ),
        ).alias("can_messages"),
    )
    joined = per_frame.join(near, ["session_id", "frame"], "left").join(per_can, ["session_id", "frame"], "left")
    empty = F.array().cast(per_can.schema["can_messages"].dataType)
    return joined.select(
        "session_id", "frame", "frame_ts", "points", "imu", F.coalesce(F.col("can_messages"), empty).alias("can_messages")
    )


def point_cloud_stats(lidar: DataFrame, frame_ns: int = FRAME_NS) -> DataFrame:
    """Per frame: points, returns, rings with returns, range statistics, forward returns, rate."""
    points = distinct_rows(lidar.select("session_id", "seq", "timestamp_ns", "x", "y", "z", "ring_id"), ("session_id", "seq"))
    tagged = points.select(
        "session_id",
        frame_of("timestamp_ns", frame_ns).alias("frame"),
        "ring_id",
        (~is_no_return()).alias("ret"),
        point_range().alias("r"),
        in_forward_sector().alias("fwd"),
    )
    ret = F.col("ret")
    agg = tagged.groupBy("session_id", "frame").agg(
        F.count(F.lit(1)).alias("points"),
        F.count_if(ret).alias("returns"),
        F.count_distinct(F.when(ret, F.col("ring_id"))).alias("rings"),
        F.avg(F.when(ret, F.col("r"))).alias("mean_range_m"),
        F.max(F.when(ret, F.col("r"))).alias("max_range_m"),
        F.count_if(ret & F.col("fwd")).alias("forward"),
    )
    return agg.withColumn("points_per_s", F.col("points") / (frame_ns / 1e9))


def imu_drift(imu: DataFrame, frame_ns: int = FRAME_NS) -> DataFrame:
    """Per frame: mean rotation rate and its least-squares slope over time (gyro bias drift)."""
    ok = finite("gyro_x") & finite("gyro_y") & finite("gyro_z")
    rows = distinct_rows(imu.select("session_id", "seq", "timestamp_ns", "gyro_x", "gyro_y", "gyro_z").where(ok), ("session_id", "seq"))
    t = F.col("timestamp_ns") / 1e9
    g = {a: F.col(f"gyro_{a}").cast("double") for a in "xyz"}
    agg = rows.groupBy("session_id", frame_of("timestamp_ns", frame_ns).alias("frame")).agg(
        F.count(F.lit(1)).alias("samples"),
        *[F.avg(g[a]).alias(f"mean_g{a}") for a in "xyz"],
        *[F.regr_slope(g[a], t).alias(f"slope_g{a}") for a in "xyz"],
    )
    return agg
