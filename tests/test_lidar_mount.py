"""Ground planes against a plain loop, and sessions that have none."""

import os

import numpy as np
import pytest

from fleetlens.plans.calibration_jobs import lidar_mount_calibration
from fleetlens.sources.tables import read_table
from tests.builders import table


def plane_by_loop(points):
    x, y, z = points.T
    plane, before = np.array([0, 0, np.median(z)]), None
    for _ in range(20):
        near = np.abs(z - plane[0] * x - plane[1] * y - plane[2]) <= 0.2
        seen = np.column_stack([x, y, np.ones(len(x))])[near]
        if near.sum() < 100 or np.linalg.matrix_rank(seen) < 3:
            return None
        if before is not None and (near == before).all():
            break
        plane, before = np.linalg.lstsq(seen, z[near], rcond=None)[0], near
    rest = z[before] - np.column_stack([x, y, np.ones(len(x))])[before] @ plane
    return before.sum(), -plane[2], plane[0], plane[1], np.sqrt(np.mean(rest**2))


def assert_planes(spark, data_dir, at_least):
    sessions = {}
    for r in read_table(spark, data_dir, "lidar").select("session_id", "seq", "x", "y", "z").distinct().collect():
        if np.isfinite([r.x, r.y, r.z]).all() and r.z < -1:
            sessions.setdefault(r.session_id, []).append((r.x, r.y, r.z))
    expected = {s: p for s, rows in sessions.items() if (p := plane_by_loop(np.array(rows)))}
    got = {r.session_id: tuple(r)[1:] for r in lidar_mount_calibration(spark, data_dir).collect()}
    assert len(expected) >= at_least and set(got) == set(expected)
    for session, plane in expected.items():
        assert got[session] == pytest.approx(plane, rel=1e-6, abs=1e-8), session


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_planes_of_recorded_clips(spark, data_root, dataset):
    assert_planes(spark, os.path.join(data_root, dataset), 1)


def test_tilted_ground_short_clips_and_lines(spark, tmp_path):
    random = np.random.default_rng(2)
    x, y = random.uniform(-20, 20, (2, 401))
    tilted = np.column_stack([x, y, 0.03 * x - 0.01 * y - 1.9 + random.normal(0, 0.03, 401)])
    tilted[:60, 2] += random.uniform(-0.8, 0.3, 60)
    line = np.column_stack([x, 0.3 * x, np.full(401, -1.8)])
    clips = {1: tilted, 2: tilted[:99], 3: line, 4: np.array([[0, 0, 5.0]])}
    rows = [{"session_id": s, "seq": i, "timestamp_ns": i, "x": p[0], "y": p[1], "z": p[2]} for s, clip in clips.items() for i, p in enumerate(clip.tolist())]
    table(spark, "lidar", rows + rows[:50]).write.parquet(f"{tmp_path}/lidar.parquet")
    assert_planes(spark, str(tmp_path), 1)
    assert [r.session_id for r in lidar_mount_calibration(spark, str(tmp_path)).collect()] == [1]
