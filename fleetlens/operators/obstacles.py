"""Separate obstacles in the LiDAR points of each 100 ms frame."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geometry import SECTOR_Z_MAX, SECTOR_Z_MIN, finite, is_no_return
from fleetlens.functions.time import FRAME_NS, frame_of
from fleetlens.operators.rows import distinct_rows

# Points this close are neighbours; a core point has so many, itself included.
NEIGHBOUR_M = 0.5
CORE_POINTS = 5
# Pairs of points that are compared at once.
PAIRS_AT_ONCE = 1_000_000

EXTENTS = [f"{side}_{axis}" for axis in "xyz" for side in ("min", "max")]
OBSTACLES = ", ".join(["session_id long", "frame long", "first_seq long", "points long", "distance_m double", *[f"{c} double" for c in EXTENTS]])


def close_pairs(points: np.ndarray, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indexes of all pairs of points at most ``reach`` apart, each once, part by part.

    Points are sorted into cubes of that size, so only neighbouring cubes are compared.
    """
    cells = np.floor(points / reach).astype(np.int64)
    cells -= cells.min(axis=0) - 1
    span = cells.max(axis=0) + 2
    keys = (cells[:, 0] * span[1] + cells[:, 1]) * span[2] + cells[:, 2]
    order = np.argsort(keys, kind="stable")
    cell, start, size = np.unique(keys[order], return_index=True, return_counts=True)
    steps = [s for s in itertools.product((-1, 0, 1), repeat=3) if s >= (0, 0, 0)]
    for dx, dy, dz in steps:
        wanted = cell + (dx * span[1] + dy) * span[2] + dz
        at = np.minimum(np.searchsorted(cell, wanted), len(cell) - 1)
        here = np.flatnonzero(cell[at] == wanted)
        pairs = size[here] * size[at[here]]
        part = np.cumsum(pairs) // PAIRS_AT_ONCE
        for cut in np.split(here, np.flatnonzero(np.diff(part)) + 1):
            counts = size[cut] * size[at[cut]]
            place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            width = np.repeat(size[at[cut]], counts)
            a = order[np.repeat(start[cut], counts) + place // np.maximum(width, 1)]
            b = order[np.repeat(start[at[cut]], counts) + place % np.maximum(width, 1)]
            near = ((points[a] - points[b]) ** 2).sum(axis=1) <= reach * reach
            if (dx, dy, dz) == (0, 0, 0):
                near &= a < b
            yield a[near], b[near]


def core_groups(points: np.ndarray, reach: float = NEIGHBOUR_M, least: int = CORE_POINTS) -> np.ndarray:
    """Per point, the smallest index in its group of connected core points; -1 for other points."""
    neighbours = np.ones(len(points), np.int64)
    for a, b in close_pairs(points, reach):
        neighbours += np.bincount(a, minlength=len(points)) + np.bincount(b, minlength=len(points))
    core, top = neighbours >= least, np.arange(len(points))
    for a, b in close_pairs(points, reach):
        both = core[a] & core[b]
        a, b = a[both], b[both]
        while (apart := top[a] != top[b]).any():
            x, y = top[a[apart]], top[b[apart]]
            np.minimum.at(top, np.maximum(x, y), np.minimum(x, y))
            while (top[top] != top).any():
                top = top[top]
    return np.where(core, top, -1)


def lidar_obstacles(lidar: DataFrame, frame_ns: int = FRAME_NS) -> DataFrame:
    """One row per obstacle of each session's frame: its first point, size and distance.

    An obstacle is a largest group of points in the height range used onboard that are
    connected by steps of half a metre between points with five neighbours or more.
    A frame is one group of rows; the sensor's rate bounds it, however long a session is.
    """
    real = finite("x") & finite("y") & finite("z") & ~is_no_return() & (F.col("z") > SECTOR_Z_MIN) & (F.col("z") < SECTOR_Z_MAX)
    points = lidar.where(real).select("session_id", "seq", frame_of("timestamp_ns", frame_ns).alias("frame"), "x", "y", "z")
    points = distinct_rows(points, ("session_id", "seq"), cluster=("session_id", "frame"))

    def find(frame: pd.DataFrame) -> pd.DataFrame:
        group = core_groups(frame[["x", "y", "z"]].to_numpy(np.float64))
        frame = frame.assign(group=group, distance_m=np.sqrt(frame.x**2 + frame.y**2))[group >= 0]
        extents = {f"{side}_{axis}": (axis, side) for axis in "xyz" for side in ("min", "max")}
        grouped = frame.groupby(["session_id", "frame", "group"])
        found = grouped.agg(first_seq=("seq", "min"), points=("seq", "size"), distance_m=("distance_m", "min"), **extents)
        return found.reset_index().drop(columns="group")

    return points.groupBy("session_id", "frame").applyInPandas(find, OBSTACLES)
