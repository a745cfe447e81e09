"""Compaction, deviation of uploaded rows and the live status on real and hand-built rows."""

import math
import os
from collections import defaultdict

import numpy as np
import pytest

from fleetlens.operators import calibration
from fleetlens.operators.fusion import FUSED_TYPES
from fleetlens.plans import calibration_jobs, telemetry_jobs
from fleetlens.session import settings
from fleetlens.sources import telemetry_files as files
from fleetlens.sources.tables import read_table
from fleetlens.streaming.jobs import stream_vehicle_status
from tests.builders import table
from tests.compare import assert_same, duckdb_result


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_compacted_days_hold_each_row_once(spark, data_root, dataset, tmp_path):
    data_dir = os.path.join(data_root, dataset)
    path = str(tmp_path / "compacted")
    report = telemetry_jobs.compact_telemetry_files(spark, data_dir, path).toPandas()
    assert (report.files_written <= 1 + report.rows_written // files.ROWS_PER_FILE).all()
    assert_same(report.drop(columns="files_written"), duckdb_result(data_dir, telemetry_jobs.COMPACTED_DAYS_SQL))
    written = files.read_compacted(spark, path).drop("day")
    newest = files.merge_uploads(None, read_table(spark, data_dir, "fused")).select(*files.EXPORT_COLUMNS)
    assert written.exceptAll(newest).isEmpty() and newest.exceptAll(written).isEmpty()


def test_full_files_are_split(spark, tmp_path):
    ticks = [{"session_id": s, "timestamp_ns": t * 3_600_000_000_000} for s in range(4) for t in range(5)]
    # Spark would otherwise put such small files together.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        report = files.compact_by_day(table(spark, "fused", ticks), table(spark, "boot_sessions", []), str(tmp_path / "c"), rows_per_file=6)
        (day,) = report.collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert (day.rows_written, day.files_before) == (20, 1) and 1 < day.files_written <= 4


def recomputed_by_hand(imu, lidar, frames):
    """Fused values per (session, tick), stepping through every sample in order."""
    ticks = defaultdict(lambda: defaultdict(list))
    for kind, rows in (("imu", imu), ("lidar", lidar), ("can", frames)):
        for r in sorted({(r.session_id, r.seq): r for r in rows}.values(), key=lambda r: (r.timestamp_ns, r.seq)):
            if kind == "can":
                b = (bytes(r.data) + bytes(8))[:8]
                if r.can_id & 0x1FFFFFFF != 0x7E8 or r.dlc < 3 or b[1] != 0x41 or b[2] not in (0x0D, 0x0C, 0x11):
                    continue
                r = {0x0D: (0, b[3] / 3.6), 0x0C: (1, (256 * b[3] + b[4]) / 4), 0x11: (2, 100 * b[3] / 255)}[b[2]] + (r.session_id, r.timestamp_ns)
                ticks[r[2]][r[3] // 10_000_000].append(("can", r))
            else:
                ticks[r.session_id][r.timestamp_ns // 10_000_000].append((kind, r))

    def unit(q):
        return q / np.linalg.norm(q)

    out, g = {}, 9.80665
    for session, by_tick in ticks.items():
        q, held, pos = np.array([1.0, 0, 0, 0]), [0.0, 0.0, 0.0], np.zeros(3)
        for tick in range(min(by_tick), max(by_tick) + 1):
            rows = by_tick.get(tick, [])
            samples = [r for k, r in rows if k == "imu"]
            omega, linear = np.zeros(3), np.zeros(3)
            for r in samples:
                w = np.array([r.gyro_x, r.gyro_y, r.gyro_z])
                if np.isfinite(w).all():
                    (a, b, c, d), (x, y, z) = q, w / 2000
                    q = unit(np.array([a - b * x - c * y - d * z, a * x + b + c * z - d * y, a * y - b * z + c + d * x, a * z + b * y - c * x + d]))
            if samples:
                omega = np.mean([[r.gyro_x, r.gyro_y, r.gyro_z] for r in samples], axis=0)
                a = (np.sum([[r.accel_x, r.accel_y, r.accel_z] for r in samples], axis=0) + [0, 0, g]) / len(samples)
                linear, n = a - [0, 0, g], np.linalg.norm(a)
                if math.isfinite(n) and n > 0.5:
                    p, r = math.asin(-a[0] / n) / 2, math.atan2(a[1] / n, math.sqrt(1 - (a[0] / n) ** 2)) / 2
                    cp, sp, cr, sr = math.cos(p), math.sin(p), math.cos(r), math.sin(r)
                    q = unit(0.98 * q + 0.02 * np.array([cp * cr, cp * sr, sp * cr, -sp * sr]))
            for k, r in rows:
                if k == "can" and r[1] > 0:
                    held[r[0]] = r[1]
            yaw = math.atan2(2 * (q[0] * q[3] + q[1] * q[2]), 1 - 2 * (q[2] ** 2 + q[3] ** 2))
            pos = pos + 0.01 * held[0] * np.array([math.cos(yaw), math.sin(yaw), 0])
            points = [r for k, r in rows if k == "lidar"][:500]
            ahead = sum(r.x > 0 and abs(r.y) < 2 and -1 < r.z < 2 for r in points)
            out[session, tick] = [*q, *omega, *linear, *pos, *held, ahead / 12]
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_deviation_from_rows_recomputed_sample_by_sample(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    raw = [read_table(spark, data_dir, n).collect() for n in ("imu", "lidar", "can_frames")]
    again = recomputed_by_hand(*raw)
    uploaded = {(r.session_id, r.timestamp_ns): r for r in read_table(spark, data_dir, "clip_fused").collect()}
    off, rows = defaultdict(list), defaultdict(int)
    for (session, t), r in uploaded.items():
        rows[session] += 1
        if (session, t // 10_000_000 - 1) in again:
            off[session].append(np.abs(np.array([r[c] for c in FUSED_TYPES]) - again[session, t // 10_000_000 - 1]))
    got = {r.session_id: r for r in calibration_jobs.fused_vs_recomputed(spark, data_dir).collect()}
    assert got and set(got) == set(rows)
    for session, r in got.items():
        assert (r.uploaded, r.compared) == (rows[session], len(off[session]))
        for i, c in enumerate(FUSED_TYPES):
            finite = [d[i] for d in off[session] if np.isfinite(d[i])]
            assert r[c] == pytest.approx(np.mean(finite), rel=1e-6, abs=1e-9) if finite else r[c] is None, (session, c)


def test_obstacle_is_placed_by_the_next_pose(spark):
    points = [{"seq": 1, "timestamp_ns": 5, "x": 5.5, "y": -0.5}, {"seq": 2, "timestamp_ns": 11, "x": 1.0}, {"seq": 3, "timestamp_ns": 4, "x": 0.0}]
    pose = table(spark, "clip_fused", [{"timestamp_ns": 10, "pos_x": 10.0}])
    (cell,) = calibration.obstacle_map(table(spark, "lidar", points), pose).collect()
    assert tuple(cell) == (1, 15, -1, 1, 1)


def test_clock_offsets_of_a_long_drive_fit_small_broadcasts(spark, tmp_path):
    """Every pair of both signals counts, and no step sends all lags of all ticks to each task."""
    ticks, lags, rng = 20_000, {"gyro": 3, "speed": -2}, np.random.default_rng(5)
    raw = {"gyro": rng.normal(size=ticks).astype("float32"), "speed": rng.integers(1, 256, ticks)}
    fused = {s: (np.roll(raw[s], lag) + rng.random(ticks) + (s == "speed")).astype("float32") for s, lag in lags.items()}
    tables = {
        "imu": [{"seq": k, "timestamp_ns": k * 10_000_000, "gyro_z": float(v)} for k, v in enumerate(raw["gyro"])],
        "can_frames": [{"seq": k, "timestamp_ns": k * 10_000_000, "data": bytes([3, 0x41, 0x0D, v])} for k, v in enumerate(raw["speed"])],
        "clip_fused": [
            {"timestamp_ns": (k + 1) * 10_000_000, "omega_z": float(g), "speed_mps": float(v)} for k, (g, v) in enumerate(zip(*fused.values()))
        ],
    }
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    with settings(spark, {"spark.sql.maxBroadcastTableSize": "128m"}):
        got = {r.signal: r for r in calibration_jobs.sensor_clock_offsets(spark, str(tmp_path)).collect()}
    assert {s: r.lag_ticks for s, r in got.items()} == lags
    # The last speed is held after the last frame, so ticks beyond it pair too.
    pairs = {"gyro": (raw["gyro"][:-3], fused["gyro"][3:]), "speed": (np.append(raw["speed"][2:], [raw["speed"][-1]] * 2), fused["speed"])}
    for signal, (a, b) in pairs.items():
        assert got[signal].correlation == pytest.approx(np.corrcoef(a.astype(float), b.astype(float))[0, 1], rel=1e-9), signal


def test_older_rows_never_replace_a_vehicle_state(spark, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    table(spark, "boot_sessions", [{"session_id": 2, "boot_epoch_ns": 1_000_000}]).write.parquet(f"{landing}/boot_sessions.parquet")
    for batch in ([{"session_id": 2, "timestamp_ns": 2000, "speed_mps": 2.0}], [{"timestamp_ns": 9000, "speed_mps": 1.0}]):
        table(spark, "fused", batch).write.mode("append").parquet(f"{landing}/fused.parquet")
        (row,) = stream_vehicle_status(spark, landing, out).collect()
        assert (row.session_id, row.speed_mps) == (2, 2.0)
