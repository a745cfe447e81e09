"""Attitude estimation: gyro integration and the onboard complementary filter.

The gyro steps inside a tick compose by quaternion product, which is
associative, and normalising only rescales; so each tick's rotation is reduced
to one product in the JVM, in parallel over all ticks.  Only the per-tick
recurrence -- rotate, then blend toward the accelerometer tilt, then
normalise -- is sequential.  It runs as a grouped pandas scan per block of a
session that receives the block's tick rows in order as a stream of Arrow batches.
It sees and returns only ticks with samples; gaps are filled in the JVM.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.geometry import finite
from fleetlens.functions.quaternion import DEGENERATE_NORM, GRAVITY, product, tilt, tilt_target
from fleetlens.functions.time import TICK_NS, block_of, tick_of
from fleetlens.operators.scans import fill_forward, tick_spine
from fleetlens.operators.ticks import ACCEL, GYRO, ticked_distinct
from fleetlens.session import new_run_dir
from fleetlens.sources.tables import write_and_read

# Fixed integration step of the 1 kHz gyro, and the weight kept by the gyro
# estimate when blending toward the accelerometer tilt each tick.
IMU_DT = 0.001
ALPHA = 0.98
# Ticks per block of the per-session scans (one minute at 10 ms).
BLOCK_TICKS = 6000

# How far the attitudes of two blocks may lie apart at their border.
BORDER_TOLERANCE = 1e-12

ATTITUDE_SCHEMA = "session_id long, tick long, qw double, qx double, qy double, qz double"

# The per-session scan is shipped to Python workers by value, so executors need
# only pandas and numpy, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _tick_rotation(dt: float) -> F.Column:
    """Ordered product of ``(1, g dt/2)`` over a tick's samples with finite gyro."""
    h = dt / 2.0
    return F.expr(
        f"""aggregate(
              array_sort(collect_list(CASE WHEN __gyro_ok THEN
                  struct(timestamp_ns, seq, CAST(gyro_x AS DOUBLE) * {h!r} AS hx,
                         CAST(gyro_y AS DOUBLE) * {h!r} AS hy, CAST(gyro_z AS DOUBLE) * {h!r} AS hz) END)),
              named_struct('w', 1D, 'x', 0D, 'y', 0D, 'z', 0D),
              (q, s) -> named_struct(
                  'w', q.w - q.x * s.hx - q.y * s.hy - q.z * s.hz,
                  'x', q.w * s.hx + q.x + q.y * s.hz - q.z * s.hy,
                  'y', q.w * s.hy - q.x * s.hz + q.y + q.z * s.hx,
                  'z', q.w * s.hz + q.x * s.hy - q.y * s.hx + q.z))"""
    )


def tick_inputs(
    imu: DataFrame,
    dt: float = IMU_DT,
    tick_ns: int = TICK_NS,
    seed_gravity: bool = True,
    exact_roll: bool = False,
) -> DataFrame:
    """One row per session and tick with samples: the tick's gyro rotation
    (``dw..dz``, ``used`` = samples with finite gyro), the tilt target, and the
    sample count ``n`` with the mean rotation rate and seeded mean acceleration."""
    samples = ticked_distinct(imu, ["session_id", "vehicle_id", "seq", "timestamp_ns", *ACCEL, *GYRO], tick_ns).withColumn(
        "__gyro_ok", finite("gyro_x") & finite("gyro_y") & finite("gyro_z")
    )
    per_tick = samples.groupBy("session_id", "tick").agg(
        F.min("vehicle_id").alias("vehicle_id"),
        F.count(F.lit(1)).alias("n"),
        F.count_if("__gyro_ok").alias("used"),
        F.avg(F.col("accel_x").cast("double")).alias("mx"),
        F.avg(F.col("accel_y").cast("double")).alias("my"),
        ((F.lit(GRAVITY if seed_gravity else 0.0) + F.sum(F.col("accel_z").cast("double"))) / F.count(F.lit(1))).alias(
            "mz"
        ),
        *[F.avg(F.col(f"gyro_{a}").cast("double")).alias(f"omega_{a}") for a in "xyz"],
        _tick_rotation(dt).alias("d"),
    )
    angles = per_tick.select(
        "*", *[v.alias(k) for k, v in tilt(F.col("mx"), F.col("my"), F.col("mz"), exact_roll).items()]
    )
    return angles.select(
        "session_id",
        "tick",
        "vehicle_id",
        "n",
        "used",
        F.col("d.w").alias("dw"),
        F.col("d.x").alias("dx"),
        F.col("d.y").alias("dy"),
        F.col("d.z").alias("dz"),
        *[v.alias(k) for k, v in tilt_target(F.col("pitch"), F.col("roll")).items()],
        "omega_x",
        "omega_y",
        "omega_z",
        "mx",
        "my",
        "mz",
    )


SCAN_COLUMNS = ("session_id", "tick", "used", "dw", "dx", "dy", "dz", "tw", "tx", "ty", "tz")


def _normalized(w: float, x: float, y: float, z: float) -> tuple[float, float, float, float]:
    n = math.sqrt(w * w + x * x + y * y + z * z)
    if n < DEGENERATE_NORM:
        return 1.0, 0.0, 0.0, 0.0
    return w / n, x / n, y / n, z / n


def attitude_scan(alpha: float, preserve_yaw: bool = False):
    """Grouped-map function stepping one group's ticks in order.

    ``alpha`` < 1 blends toward the tilt target after each tick's rotation.
    Onboard, the target has zero yaw, so heading decays toward zero;
    ``preserve_yaw`` turns the target to the current heading first.
    """

    def scan(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        session = int(key[0])
        q = (1.0, 0.0, 0.0, 0.0)
        last_tick = None
        beta = 1.0 - alpha
        for pdf in batches:
            ticks = pdf["tick"].to_numpy(dtype=np.int64)
            if len(ticks) == 0:
                continue
            if (last_tick is not None and ticks[0] <= last_tick) or np.any(np.diff(ticks) <= 0):
                raise RuntimeError(f"tick rows of session {session} did not arrive in order")
            d = pdf[["dw", "dx", "dy", "dz"]].to_numpy(dtype=np.float64)
            t = pdf[["tw", "tx", "ty", "tz"]].to_numpy(dtype=np.float64, na_value=np.nan)
            used = pdf["used"].to_numpy(dtype=np.int64)
            states = np.empty((len(ticks), 4))
            for i in range(len(ticks)):
                if used[i] > 0:
                    aw, ax, ay, az = q
                    bw, bx, by, bz = d[i]
                    q = _normalized(
                        aw * bw - ax * bx - ay * by - az * bz,
                        aw * bx + ax * bw + ay * bz - az * by,
                        aw * by - ax * bz + ay * bw + az * bx,
                        aw * bz + ax * by - ay * bx + az * bw,
                    )
                if beta > 0.0 and not math.isnan(t[i, 0]):
                    tw, tx, ty, tz = t[i]
                    if preserve_yaw:
                        half = 0.5 * math.atan2(2 * (q[0] * q[3] + q[1] * q[2]), 1 - 2 * (q[2] * q[2] + q[3] * q[3]))
                        c, s = math.cos(half), math.sin(half)
                        tw, tx, ty, tz = c * tw - s * tz, c * tx - s * ty, c * ty + s * tx, c * tz + s * tw
                    q = _normalized(
                        alpha * q[0] + beta * tw,
                        alpha * q[1] + beta * tx,
                        alpha * q[2] + beta * ty,
                        alpha * q[3] + beta * tz,
                    )
                states[i] = q
            last_tick = int(ticks[-1])
            yield pd.DataFrame(
                {
                    "session_id": np.full(len(ticks), session, dtype=np.int64),
                    "tick": ticks,
                    "qw": states[:, 0],
                    "qx": states[:, 1],
                    "qy": states[:, 2],
                    "qz": states[:, 3],
                }
            )

    return scan


def _scan(inputs: DataFrame, keys: Sequence[str], alpha: float, preserve_yaw: bool = False) -> DataFrame:
    # Hash by group and sort by tick once: the grouped scan needs exactly this
    # clustering and ordering, so no further shuffle or sort is planned, and each
    # group's rows reach Python in tick order.
    columns = dict.fromkeys([*SCAN_COLUMNS, *keys])
    ordered = inputs.select(*columns).repartition(*keys).sortWithinPartitions(*keys, "tick")
    return ordered.groupBy(*keys).applyInPandas(attitude_scan(alpha, preserve_yaw), ATTITUDE_SCHEMA)


def _block_scan(alpha: float):
    scan = attitude_scan(alpha)

    def run(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for states in scan(key, batches):
            yield states.assign(block=int(key[1]))

    return run


def attitude_from_ticks(
    inputs: DataFrame, alpha: float = ALPHA, preserve_yaw: bool = False, block_ticks: int = BLOCK_TICKS
) -> DataFrame:
    """Complementary-filter attitude at each tick with samples, from ``tick_inputs`` rows.

    Each tick forgets a little of its past, so all blocks of a session are stepped at the
    same time: a block starts early enough for its state at the border to be right
    whatever it started from.  Borders are then compared with the end of the block
    before.  Where they differ, after a gap or a start upside down, the block is stepped
    again from that end, until all borders agree.  With ``preserve_yaw`` the heading is
    never forgotten, and a session is one scan.
    """
    if preserve_yaw or alpha >= 1:
        return _scan(inputs, ["session_id"], alpha, preserve_yaw)
    early = min(block_ticks, math.ceil(math.log(BORDER_TOLERANCE / 100) / math.log(alpha)))
    keys, q = ["session_id", "block"], F.struct("qw", "qx", "qy", "qz")
    steps = inputs.select(*SCAN_COLUMNS).withColumn("own", block_of("tick", block_ticks))
    is_early = (F.col("own") + 1) * block_ticks - F.col("tick") <= early
    blocks = F.when(is_early, F.array("own", F.col("own") + 1)).otherwise(F.array("own"))
    todo, rounds, borders = steps.withColumn("block", F.explode(blocks)), [], None
    while True:
        ordered = todo.select(*SCAN_COLUMNS, "block").repartition(*keys).sortWithinPartitions(*keys, "tick")
        scanned = ordered.groupBy(*keys).applyInPandas(_block_scan(alpha), f"{ATTITUDE_SCHEMA}, block long")
        scanned = scanned.withColumn("round", F.lit(len(rounds)))
        rounds.append(write_and_read(scanned, new_run_dir(inputs.sparkSession, "attitude")))
        inside = F.col("tick") >= F.col("block") * block_ticks
        ends = rounds[-1].groupBy(*keys, "round").agg(
            F.max_by(F.when(~inside, q), F.when(~inside, F.col("tick"))).alias("start"),
            F.max_by(F.when(inside, q), F.when(inside, F.col("tick"))).alias("end"),
        )
        ends = ends.where("end is not null")
        if borders is not None:
            ends = borders.drop("before").join(ends, keys, "left_anti").unionByName(ends)
        before = F.lag("end").over(Window.partitionBy("session_id").orderBy("block"))
        borders = write_and_read(ends.withColumn("before", before), new_run_dir(inputs.sparkSession, "attitude_borders"))
        apart = F.greatest(*[F.abs(F.col(f"start.{c}") - F.col(f"before.{c}")) for c in ("qw", "qx", "qy", "qz")])
        wrong = borders.where(F.col("before").isNotNull() & (F.coalesce(apart, F.lit(1.0)) > BORDER_TOLERANCE))
        if wrong.isEmpty():
            break
        begin = wrong.select(
            "session_id",
            "block",
            (F.col("block") * block_ticks - 1).alias("tick"),
            F.lit(1).cast("long").alias("used"),
            *[F.col(f"before.q{c}").alias(f"d{c}") for c in "wxyz"],
        )
        again = steps.withColumnRenamed("own", "block").join(wrong.select(*keys), keys, "left_semi")
        todo = again.unionByName(begin, allowMissingColumns=True)
    found = rounds[0]
    if len(rounds) > 1:
        for more in rounds[1:]:
            found = found.unionByName(more)
        found = found.join(borders.select(*keys, "round"), [*keys, "round"], "left_semi")
    return found.where(F.col("tick") >= F.col("block") * block_ticks).select("session_id", "tick", "qw", "qx", "qy", "qz")


def integrate_gyro(
    imu: DataFrame, dt: float = IMU_DT, tick_ns: int = TICK_NS, block_ticks: int = BLOCK_TICKS
) -> DataFrame:
    """Attitude from gyro integration alone, at the end of each tick with used samples.

    Rotations compose in any grouping, so a session is integrated in blocks at the
    same time; the product of all earlier blocks then turns each block into place.
    """
    inputs = tick_inputs(imu, dt, tick_ns).where(F.col("used") > 0).withColumn("block", block_of("tick", block_ticks))
    q = F.struct("qw", "qx", "qy", "qz")
    whole = Window.partitionBy("session_id", "block")
    inside = (
        _scan(inputs, ["session_id", "block"], 1.0)
        .withColumn("block", block_of("tick", block_ticks))
        .withColumn("turn", F.max(F.struct("tick", q.alias("q"))).over(whole)["q"])
    )
    turns = inside.select("session_id", "block", "turn").dropDuplicates(["session_id", "block"])
    no_tilt = [F.lit(None).cast("double").alias(c) for c in ("tw", "tx", "ty", "tz")]
    steps = turns.select(
        "session_id", F.col("block").alias("tick"), F.lit(1).alias("used"), *[F.col(f"turn.q{c}").alias(f"d{c}") for c in "wxyz"], *no_tilt
    )
    upto = _scan(steps, ["session_id"], 1.0).withColumnRenamed("tick", "block")
    before = F.lag(q).over(Window.partitionBy("session_id").orderBy("block"))
    starts = upto.select("session_id", "block", before.alias("start"))
    placed = inside.join(starts, ["session_id", "block"])
    turned = product([F.col(f"start.q{c}") for c in "wxyz"], [F.col(f"q{c}") for c in "wxyz"])
    return placed.select(
        "session_id", "tick", *[F.coalesce(v, F.col(f"q{c}")).alias(f"q{c}") for c, v in zip("wxyz", turned)]
    )


def complementary_filter(
    imu: DataFrame,
    alpha: float = ALPHA,
    dt: float = IMU_DT,
    tick_ns: int = TICK_NS,
    preserve_yaw: bool = False,
    exact_roll: bool = False,
    seed_gravity: bool = True,
) -> DataFrame:
    """Onboard attitude per tick, every tick from the session's first to last IMU tick.

    As onboard, the tilt target has zero yaw and all four components are
    blended without a sign check, so heading decays toward zero by ``1 - alpha``
    per tick.  ``preserve_yaw``, ``exact_roll`` and ``seed_gravity=False`` give
    the corrected filter for real trajectories.  A tick without samples keeps the
    attitude of the one before.
    """
    inputs = tick_inputs(imu, dt, tick_ns, seed_gravity, exact_roll)
    states = attitude_from_ticks(inputs, alpha, preserve_yaw).select("session_id", "tick", F.struct("qw", "qx", "qy", "qz").alias("q"))
    tick = tick_of("timestamp_ns", tick_ns)
    spine = tick_spine(imu.groupBy("session_id").agg(F.min(tick).alias("lo"), F.max(tick).alias("hi")))
    every = spine.join(states, ["session_id", "tick"], "left").withColumn("block", block_of("tick", BLOCK_TICKS))
    return fill_forward(every, ["session_id"], ["tick"], "block", {"q": "q"}).select("session_id", "tick", "q.*")
