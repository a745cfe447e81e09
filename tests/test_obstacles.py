"""Obstacles against a search over all pairs of points."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from fleetlens.operators.obstacles import core_groups
from fleetlens.plans import frame_jobs


def _groups(points):
    """Smallest index of each core point's group, from the full distance matrix; -1 otherwise."""
    near = ((points[:, None] - points[None]) ** 2).sum(axis=2) <= 0.25
    core = near.sum(axis=1) >= 5
    found = np.full(len(points), -1)
    for i in np.flatnonzero(core):
        if found[i] < 0:
            todo = [i]
            while todo:
                j = todo.pop()
                if found[j] < 0:
                    found[j] = i
                    todo += np.flatnonzero(near[j] & core & (found < 0)).tolist()
    return found


def test_groups_are_those_of_all_pairs(monkeypatch):
    monkeypatch.setattr("fleetlens.operators.obstacles.PAIRS_AT_ONCE", 500)
    rng = np.random.default_rng(7)
    for n in (1, 4, 5, 60, 400):
        points = np.concatenate([rng.normal(rng.uniform(-4, 4, 3), rng.uniform(0.05, 0.8), (n, 3)) for _ in range(4)])
        points[: n // 2] = points[n : n + n // 2]
        assert (core_groups(points) == _groups(points)).all()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_obstacles_of_the_fleet(spark, data_root, dataset):
    rows = pq.read_table(f"{data_root}/{dataset}/lidar.parquet").to_pandas().drop_duplicates(["session_id", "seq"])
    xyz = rows[["x", "y", "z"]].to_numpy(float)
    rows = rows[np.isfinite(xyz).all(axis=1) & (rows.z > -1) & (rows.z < 2) & (xyz != 0).any(axis=1)]
    expected = set()
    for (session, frame), part in rows.groupby(["session_id", rows.timestamp_ns // 100_000_000]):
        part = part.assign(group=_groups(part[["x", "y", "z"]].to_numpy(float)))
        for group, own in part[part.group >= 0].groupby("group"):
            extents = [round(float(own[a].agg(side)), 9) for a in "xyz" for side in ("min", "max")]
            expected.add((session, frame, own.seq.min(), len(own), round(float(np.hypot(own.x, own.y).min()), 9), *extents))
    found = frame_jobs.lidar_obstacles(spark, f"{data_root}/{dataset}").collect()
    assert {(*r[:4], *[round(x, 9) for x in r[4:]]) for r in found} == expected and len(found) == len(expected)
