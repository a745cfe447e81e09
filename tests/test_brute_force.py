"""Jobs without a SQL statement checked against straightforward Python versions."""

import math
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from fleetlens.plans import frame_jobs, health_jobs, obd_jobs, telemetry_jobs, tick_jobs

G = 9.80665


def _read(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pandas()


def _normalized(q):
    n = math.sqrt(sum(c * c for c in q))
    return (1.0, 0.0, 0.0, 0.0) if n < 1e-6 else tuple(c / n for c in q)


def _hamilton(a, b):
    aw, ax, ay, az = a
    bw, bx, by, bz = b
    return (aw * bw - ax * bx - ay * by - az * bz, aw * bx + ax * bw + ay * bz - az * by,
            aw * by - ax * bz + ay * bw + az * bx, aw * bz + ax * by - ay * bx + az * bw)


def _sample_by_sample(imu: pd.DataFrame, alpha: float, every_tick: bool) -> pd.DataFrame:
    """The onboard recurrence stepped one sample at a time, in plain Python."""
    imu = imu.drop_duplicates(["session_id", "seq"]).copy()
    imu["tick"] = imu["timestamp_ns"] // 10_000_000
    imu = imu.sort_values(["session_id", "timestamp_ns", "seq"])
    out = []
    for session, rows in imu.groupby("session_id"):
        q = (1.0, 0.0, 0.0, 0.0)
        by_tick = dict(tuple(rows.groupby("tick")))
        lo, hi = min(by_tick), max(by_tick)
        for tick in range(lo, hi + 1):
            r = by_tick.get(tick)
            if r is None:
                if every_tick:
                    out.append((session, tick, *q))
                continue
            used = 0
            for s in r.itertuples():
                g = (float(s.gyro_x), float(s.gyro_y), float(s.gyro_z))
                if all(math.isfinite(v) for v in g):
                    q = _normalized(_hamilton(q, (1.0, g[0] * 0.0005, g[1] * 0.0005, g[2] * 0.0005)))
                    used += 1
            if alpha < 1.0:
                n = len(r)
                mx = r.accel_x.astype(float).mean()
                my = r.accel_y.astype(float).mean()
                mz = (G + r.accel_z.astype(float).sum()) / n
                norm = math.sqrt(mx * mx + my * my + mz * mz)
                if math.isfinite(norm) and norm > 0.5:
                    ax = max(-1.0, min(1.0, mx / norm))
                    pitch, roll = math.asin(-ax), math.atan2(my / norm, math.sqrt(1 - ax * ax))
                    cp, sp, cr, sr = math.cos(pitch / 2), math.sin(pitch / 2), math.cos(roll / 2), math.sin(roll / 2)
                    t = (cp * cr, cp * sr, sp * cr, -sp * sr)
                    q = _normalized(tuple(alpha * a + (1 - alpha) * b for a, b in zip(q, t)))
            if every_tick or used:
                out.append((session, tick, *q))
    return pd.DataFrame(out, columns=["session_id", "tick", "qw", "qx", "qy", "qz"])


def _compare_states(actual: pd.DataFrame, expected: pd.DataFrame):
    a = actual.sort_values(["session_id", "tick"]).reset_index(drop=True)
    e = expected.sort_values(["session_id", "tick"]).reset_index(drop=True)
    assert len(a) == len(e)
    assert (a[["session_id", "tick"]].to_numpy() == e[["session_id", "tick"]].to_numpy()).all()
    assert np.allclose(a[["qw", "qx", "qy", "qz"]].to_numpy(), e[["qw", "qx", "qy", "qz"]].to_numpy(), atol=1e-9)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_integrate_gyro_matches_per_sample_steps(spark, data_root, dataset):
    d = os.path.join(data_root, dataset)
    _compare_states(tick_jobs.integrate_gyro(spark, d).toPandas(), _sample_by_sample(_read(d, "imu"), 1.0, False))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_complementary_filter_matches_per_sample_steps(spark, data_root, dataset):
    d = os.path.join(data_root, dataset)
    _compare_states(tick_jobs.complementary_filter(spark, d).toPandas(), _sample_by_sample(_read(d, "imu"), 0.98, True))


def _rank_ok(values: np.ndarray, v: float, p: float) -> bool:
    n = len(values)
    return (values <= v).sum() >= (p - 0.01) * n and (values >= v).sum() >= (1 - p - 0.01) * n and v in set(values)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_latency_percentiles_within_rank_error(spark, data_root, dataset):
    d = os.path.join(data_root, dataset)
    log = _read(d, "metrics_log").drop_duplicates(["session_id", "seq"])
    lat = log[(log.metric == "latency_ns") & log.value.notna()]
    got = health_jobs.approx_latency_percentiles(spark, d).toPandas().set_index("session_id")
    assert set(got.index) == set(lat.session_id)
    for session, rows in lat.groupby("session_id"):
        values = rows.value.to_numpy(dtype=float)
        r = got.loc[session]
        assert r.samples == len(values)
        for p, col in ((0.5, "p50_ns"), (0.95, "p95_ns"), (0.99, "p99_ns")):
            assert _rank_ok(values, float(r[col]), p)
        assert r.p99_in_budget == (r.p99_ns <= 10_000_000)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_speed_quantiles_within_rank_error(spark, data_root, dataset):
    d = os.path.join(data_root, dataset)
    fused = _read(d, "fused").drop_duplicates(["session_id", "timestamp_ns"])
    got = telemetry_jobs.approx_speed_quantiles(spark, d).toPandas().set_index("vehicle_id")
    for vehicle, rows in fused.groupby("vehicle_id"):
        values = rows.speed_mps.to_numpy(dtype=np.float32).astype(float)
        r = got.loc[vehicle]
        assert r.samples == len(values)
        for p, col in ((0.5, "p50_mps"), (0.9, "p90_mps"), (0.99, "p99_mps")):
            assert _rank_ok(values, float(r[col]), p)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_distinct_can_ids_within_five_percent(spark, data_root, dataset):
    d = os.path.join(data_root, dataset)
    frames = _read(d, "can_frames").drop_duplicates(["session_id", "seq"])
    frames["id"] = frames.can_id & 0x1FFFFFFF
    got = obd_jobs.approx_distinct_can_ids(spark, d).toPandas().set_index("vehicle_id")
    assert set(got.index) == set(frames.vehicle_id)
    for vehicle, rows in frames.groupby("vehicle_id"):
        exact = rows.id.nunique()
        assert got.loc[vehicle].frames == len(rows)
        assert abs(got.loc[vehicle].distinct_ids - exact) <= 0.05 * exact


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_assembled_frames_hold_all_points_and_messages(spark, data_root, dataset):
    d = os.path.join(data_root, dataset)
    got = frame_jobs.assemble_frames(spark, d).toPandas()
    lidar = _read(d, "lidar").drop_duplicates(["session_id", "seq"])
    lidar["frame"] = lidar.timestamp_ns // 100_000_000
    can = _read(d, "can_frames").drop_duplicates(["session_id", "seq"])
    can["frame"] = can.timestamp_ns // 100_000_000
    near = frame_jobs.align_nearest_imu(spark, d).toPandas().set_index(["session_id", "frame"])
    assert len(got) == lidar.groupby(["session_id", "frame"]).ngroups
    for r in got.itertuples():
        pts = lidar[(lidar.session_id == r.session_id) & (lidar.frame == r.frame)].sort_values(["timestamp_ns", "seq"])
        assert [p["seq"] for p in r.points] == pts.seq.tolist()
        assert r.frame_ts == pts.timestamp_ns.min()
        msgs = can[(can.session_id == r.session_id) & (can.frame == r.frame)].sort_values(["timestamp_ns", "seq"])
        assert [m["seq"] for m in r.can_messages] == msgs.seq.tolist()
        assert all(m["can_id"] == m["can_id"] & 0x1FFFFFFF for m in r.can_messages)
        n = near.loc[(r.session_id, r.frame)]
        if n.stale:
            assert r.imu is None
        else:
            assert r.imu["seq"] == n.imu_seq


def test_read_fused_keeps_every_row(spark, sf001):
    got = telemetry_jobs.read_fused_telemetry(spark, sf001)
    assert got.count() == len(_read(sf001, "fused"))
    assert got.columns[-4:] == ["source_file", "file_name", "file_stamp", "file_seq"]


def test_upsert_is_idempotent_and_order_free(spark, sf001):
    from fleetlens.sources.telemetry_files import merge_uploads
    from fleetlens.sources.tables import read_table

    fused = read_table(spark, sf001, "fused")
    once = merge_uploads(None, fused)
    halves = fused.randomSplit([0.5, 0.5], seed=7)
    in_parts = merge_uploads(merge_uploads(None, halves[1]), halves[0])
    twice = merge_uploads(once, fused)
    assert once.exceptAll(in_parts).count() == 0 and in_parts.exceptAll(once).count() == 0
    assert once.exceptAll(twice).count() == 0 and twice.count() == once.count()
