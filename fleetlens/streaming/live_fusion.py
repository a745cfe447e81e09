"""Fusion of sensor rows while they arrive, with one state per session.

A session's state holds its unfinished ticks, and the attitude, held signals and
position at the end of the last finished one.  A micro-batch therefore only works
on what is new: ticks end for good as soon as the session has newer rows by
``LATENESS_NS``, or when a timer finds that it has been silent.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from fleetlens.functions.geometry import SECTOR_VOLUME, in_forward_sector
from fleetlens.functions.quaternion import GRAVITY
from fleetlens.functions.time import TICK_NS
from fleetlens.operators.attitude import ALPHA, IMU_DT, attitude_scan
from fleetlens.operators.fusion import FUSED_TYPES, sensor_points
from fleetlens.operators.obd import SIGNALS, decode_obd
from fleetlens.operators.ticks import ACCEL, GYRO, MAX_POINTS_PER_TICK

# Rows may arrive so much later than the newest row of their session.
LATENESS_NS = 2_000_000_000
# A session without new rows for so long ends all its ticks.
IDLE_MS = 60_000

IMU, POINT, OBD = 0, 1, 2
VALUES = ("a", "b", "c", "d", "e", "f")
ROW = np.dtype([("kind", "i1"), ("seq", "i8"), ("timestamp_ns", "i8"), *[(v, "f8") for v in VALUES]])
STATE = "next_tick long, newest_ns long, vehicle_id long, carried array<double>, open_rows binary, timer_ms long"
OUTPUT = ", ".join(
    ["session_id long", "vehicle_id long", "timestamp_ns long", *[f"{c} double" for c in FUSED_TYPES], "is_final boolean", "is_late boolean"]
)
# Attitude, held signals and position of a session that has no tick yet.
START = (1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)

# Shipped to Python workers by value, as the attitude scan is.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sensor_rows(imu: DataFrame, lidar: DataFrame, returns: DataFrame, frames: DataFrame) -> DataFrame:
    """Rows of all sensors in one narrow layout; batch or streaming."""

    def rows(df: DataFrame, kind: int, *values) -> DataFrame:
        padded = [*values, *[F.lit(None)] * (len(VALUES) - len(values))]
        columns = [v.cast("double").alias(name) for name, v in zip(VALUES, padded)]
        return df.select("session_id", "vehicle_id", F.lit(kind).alias("kind"), "seq", "timestamp_ns", *columns)

    samples = rows(imu, IMU, *[F.col(c) for c in (*ACCEL, *GYRO)])
    points = rows(sensor_points(lidar, returns), POINT, in_forward_sector())
    return samples.union(points).union(rows(decode_obd(frames, distinct=False), OBD, *[F.col(s) for s in SIGNALS]))


def tick_motion(samples: np.ndarray, ticks: np.ndarray) -> pd.DataFrame:
    """Rotation, tilt target and means of each tick with IMU samples; ``samples`` are in order."""
    tick, first, n = np.unique(ticks, return_index=True, return_counts=True)
    sums = {v: np.add.reduceat(samples[v], first) if len(first) else np.zeros(0) for v in VALUES}
    mx, my, mz = sums["a"] / n, sums["b"] / n, (GRAVITY + sums["c"]) / n
    finite = np.isfinite(samples["d"]) & np.isfinite(samples["e"]) & np.isfinite(samples["f"])
    w, x, y, z = np.ones(len(tick)), *np.zeros((3, len(tick)))
    for k in range(int(n.max()) if len(n) else 0):
        at = np.flatnonzero(n > k)
        at = at[finite[first[at] + k]]
        hx, hy, hz = (samples[v][first[at] + k] * IMU_DT / 2 for v in "def")
        a, b, c, d = w[at], x[at], y[at], z[at]
        w[at], x[at], y[at], z[at] = a - b * hx - c * hy - d * hz, a * hx + b + c * hz - d * hy, a * hy - b * hz + c + d * hx, a * hz + b * hy - c * hx + d
    with np.errstate(invalid="ignore", divide="ignore", over="ignore"):
        norm = np.sqrt(mx * mx + my * my + mz * mz)
        ax = np.clip(mx / norm, -1, 1)
        pitch, roll = np.arcsin(-ax) / 2, np.arctan2(my / norm, np.sqrt(1 - ax * ax)) / 2
    unknown = ~(np.isfinite(norm) & (norm > 0.5))
    pitch[unknown] = roll[unknown] = np.nan
    target = {"tw": np.cos(pitch) * np.cos(roll), "tx": np.cos(pitch) * np.sin(roll), "ty": np.sin(pitch) * np.cos(roll), "tz": -np.sin(pitch) * np.sin(roll)}
    used = np.add.reduceat(finite.astype(np.int64), first) if len(first) else first
    means = {"omega_x": sums["d"] / n, "omega_y": sums["e"] / n, "omega_z": sums["f"] / n, "mx": mx, "my": my, "mz": mz}
    return pd.DataFrame({"tick": tick, "used": used, "dw": w, "dx": x, "dy": y, "dz": z, **target, **means})


def fuse_ticks(rows: np.ndarray, first: int, last: int, carried: tuple[float, ...]) -> tuple[pd.DataFrame, np.ndarray]:
    """Fused values of the ticks from ``first`` to ``last``, going on from what was
    ``carried`` there, and what each of them carries on.  ``rows`` are distinct and in order."""
    tick, n = rows["timestamp_ns"] // TICK_NS, last - first + 1
    moved = tick_motion(rows[rows["kind"] == IMU], tick[rows["kind"] == IMU])
    begin = dict(zip(("dw", "dx", "dy", "dz"), carried[:4]), tick=first - 1, used=1)
    steps = pd.concat([pd.DataFrame([begin]), moved], ignore_index=True)
    states = pd.concat(attitude_scan(ALPHA)((0,), iter([steps])))
    at = moved["tick"].to_numpy() - first
    held = np.full((n + 1, 9), np.nan)
    held[0] = carried
    held[at + 1, :4] = states[["qw", "qx", "qy", "qz"]].to_numpy()[1:]
    for i in np.flatnonzero(rows["kind"] == OBD):
        for column, value in zip((4, 5, 6), (rows[v][i] for v in "abc")):
            if value > 0:
                held[tick[i] - first + 1, column] = value
    held[:, :7] = pd.DataFrame(held[:, :7]).ffill().to_numpy()
    held = held[1:]
    w, x, y, z = held[:, :4].T
    yaw, step = np.arctan2(2 * (w * z + x * y), 1 - 2 * (y * y + z * z)), held[:, 4] * TICK_NS / 1e9
    held[:, 7] = carried[7] + np.cumsum(step * np.cos(yaw))
    held[:, 8] = carried[8] + np.cumsum(step * np.sin(yaw))
    out = np.zeros((n, len(FUSED_TYPES)))
    names = list(FUSED_TYPES)
    out[:, :4] = held[:, :4]
    out[at, 4:7] = moved[["omega_x", "omega_y", "omega_z"]]
    out[at, 7:10] = moved[["mx", "my", "mz"]] - np.array([0.0, 0.0, GRAVITY])
    out[:, names.index("pos_x")], out[:, names.index("pos_y")] = held[:, 7], held[:, 8]
    for column, signal in enumerate(SIGNALS, start=4):
        out[:, names.index(signal)] = held[:, column]
    points = rows["kind"] == POINT
    ahead = np.bincount(tick[points] - first, weights=rows["a"][points], minlength=n)
    out[:, names.index("lidar_density_fwd")] = ahead / SECTOR_VOLUME
    table = pd.DataFrame(out, columns=names)
    table.insert(0, "timestamp_ns", (np.arange(first, last + 1) + 1) * TICK_NS)
    return table, held


def first_copies(rows: np.ndarray) -> np.ndarray:
    """Distinct rows by time; of points, those that a tick takes."""
    rows = rows[np.unique(rows[["kind", "seq"]], return_index=True)[1]]
    rows = rows[np.lexsort((rows["seq"], rows["timestamp_ns"], rows["kind"]))]
    tick = rows["timestamp_ns"] // TICK_NS
    starts = np.flatnonzero(np.r_[True, (np.diff(rows["kind"]) != 0) | (np.diff(tick) != 0)])[: len(rows)]
    rank = np.arange(len(rows)) - np.repeat(starts, np.diff(np.r_[starts, len(rows)]))
    return rows[(rows["kind"] != POINT) | (rank < MAX_POINTS_PER_TICK)]


class SessionFusion(StatefulProcessor):
    """Fuses one session's rows as they come.

    Every call returns the ticks that are now final, and the unfinished ones as they
    stand (``is_final`` false), which later calls replace.  Rows of ticks that have
    ended already change nothing; one row with ``is_late`` reports them.
    """

    def __init__(self, lateness_ns: int = LATENESS_NS, idle_ms: int = IDLE_MS):
        self.lateness_ns, self.idle_ms = lateness_ns, idle_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("session", STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        next_tick, newest, vehicle, carried, opened, timer = self.state.get() if self.state.exists() else (None, None, None, START, b"", None)
        parts = [np.frombuffer(opened, ROW)]
        for batch in rows:
            part = np.zeros(len(batch), ROW)
            for name in ROW.names:
                part[name] = batch[name]
            parts.append(part)
            vehicle = min(v for v in (vehicle, batch["vehicle_id"].min()) if v is not None and v == v)
        merged = np.concatenate(parts)
        if next_tick is not None:
            late = merged["timestamp_ns"] // TICK_NS < next_tick
            if late.any():
                yield self._table(key, vehicle, pd.DataFrame({"timestamp_ns": [None]}), False, True)
                merged = merged[~late]
        if len(merged):
            if timer is not None:
                self.handle.deleteTimer(timer)
            timer = timerValues.getCurrentProcessingTimeInMs() + self.idle_ms
            self.handle.registerTimer(timer)
            newest = max(int(merged["timestamp_ns"].max()), newest or 0)
            end = (newest - self.lateness_ns) // TICK_NS
            yield from self._advance(key, (next_tick, newest, int(vehicle), carried, timer), first_copies(merged), end)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        next_tick, newest, vehicle, carried, opened, _ = self.state.get()
        rows = np.frombuffer(opened, ROW)
        if len(rows):
            yield from self._advance(key, (next_tick, newest, vehicle, carried, None), rows, newest // TICK_NS + 1)

    def _advance(self, key, state: tuple, rows: np.ndarray, end: int) -> Iterator[pd.DataFrame]:
        """Fuses all unfinished ticks; those before ``end`` are final."""
        next_tick, newest, vehicle, carried, timer = state
        tick = rows["timestamp_ns"] // TICK_NS
        first = int(tick.min()) if next_tick is None else next_tick
        table, held = fuse_ticks(rows, first, int(tick.max()), tuple(carried))
        final = min(max(end - first, 0), len(table))
        if final:
            yield self._table(key, vehicle, table[:final], True, False)
            next_tick, carried = first + final, held[final - 1]
        if final < len(table):
            yield self._table(key, vehicle, table[final:], False, False)
        kept = rows[tick >= first + final]
        self.state.update((next_tick, newest, vehicle, [float(c) for c in carried], kept.tobytes(), timer))

    @staticmethod
    def _table(key, vehicle, values: pd.DataFrame, is_final: bool, is_late: bool) -> pd.DataFrame:
        table = values.reindex(columns=["timestamp_ns", *FUSED_TYPES]).astype({"timestamp_ns": "Int64"})
        table.insert(0, "session_id", int(key[0]))
        table.insert(1, "vehicle_id", int(vehicle))
        return table.assign(is_final=is_final, is_late=is_late)


def fuse_live(rows: DataFrame, lateness_ns: int = LATENESS_NS, idle_ms: int = IDLE_MS) -> DataFrame:
    """Fused rows of a stream of :func:`sensor_rows`, see :class:`SessionFusion`."""
    return rows.groupBy("session_id").transformWithStateInPandas(SessionFusion(lateness_ns, idle_ms), OUTPUT, "Update", "ProcessingTime")


def current_ticks(found: DataFrame) -> DataFrame:
    """The fused rows as they stand, from all output so far with its ``batch_id``: final
    ticks, and those of each session's last micro-batch that no final one has replaced."""
    ticks = found.where("not is_late")
    ended = F.max(F.when(F.col("is_final"), F.col("timestamp_ns"))).alias("ended")
    last = ticks.groupBy("session_id").agg(F.max("batch_id").alias("batch_id"), ended)
    unfinished = ticks.where("not is_final").join(last, ["session_id", "batch_id"]).where("ended is null or timestamp_ns > ended")
    unfinished = unfinished.select(*ticks.columns)
    return ticks.where("is_final").union(unfinished)
