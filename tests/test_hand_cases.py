"""Cases worked out by hand from the onboard formulas (all rows are made up for the tests)."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlens.functions.geometry import in_forward_sector
from fleetlens.functions.quaternion import GRAVITY, tilt
from fleetlens.operators import attitude, health, motion, obd, ticks
from fleetlens.operators.ingest import lidar_to_cartesian, rejected_returns
from fleetlens.sources.telemetry_files import write_telemetry
from tests.builders import table

G = GRAVITY
MS = 10_000_000


def frame(i, can_id, payload, dlc=None):
    return {"seq": i, "timestamp_ns": i * 1000, "can_id": can_id, "dlc": len(payload) if dlc is None else dlc,
            "data": bytes(payload)}


def test_obd_decode_examples(spark):
    frames = table(spark, "can_frames", [
        frame(1, 0x7E8, [0x03, 0x41, 0x0D, 0x48]),
        frame(2, 0x7E8, [0x04, 0x41, 0x0C, 0x1A, 0xF8]),
        frame(3, 0x7E8, [0x03, 0x41, 0x11, 0x33]),
        frame(4, 0x7E9, [0x03, 0x41, 0x0D, 0x48]),
        frame(5, 0x7E8, [0x03, 0x41], dlc=2),
        frame(6, 0x7E8, [0x03, 0x7F, 0x0D, 0x48]),
        frame(7, 0x7E8, [0x03, 0x41, 0x05, 0x48]),
        frame(8, 0x800007E8, [0x03, 0x41, 0x0D, 0x48, 0, 0, 0, 0]),
        frame(9, 0x7E8, [0x02, 0x41, 0x0C], dlc=3),
        frame(9, 0x7E8, [0x02, 0x41, 0x0C], dlc=3),  # a re-sent copy
    ])
    rows = {r.seq: r for r in obd.decode_obd(frames).collect()}
    assert sorted(rows) == [1, 2, 3, 8, 9]
    assert rows[1].speed_mps == pytest.approx(20.0) and rows[1].rpm == 0 and rows[1].pid == 0x0D
    assert rows[2].rpm == pytest.approx(1726.0)
    assert rows[3].throttle_pct == pytest.approx(20.0)
    assert rows[8].speed_mps == pytest.approx(20.0)
    assert rows[9].rpm == 0.0  # missing bytes read as zero


def test_obd_response_filter_and_allow_list(spark):
    frames = table(spark, "can_frames", [
        frame(1, 0x800007E8, [0x03, 0x41, 0x05, 0x48]),
        frame(2, 0x7DF, [0x02, 0x01, 0x0D]),
        frame(3, 0x7E8, [0x03, 0x7F, 0x0D]),
        frame(4, 0x18FEF100 | 0x80000000, [1, 2, 3]),
    ])
    kept = obd.filter_obd_responses(frames).collect()
    assert [(r.seq, r.can_id) for r in kept] == [(1, 0x7E8)]
    allowed = sorted((r.seq, r.can_id) for r in obd.filter_can_ids(frames, [0x7DF, 0x18FEF100]).collect())
    assert allowed == [(2, 0x7DF), (4, 0x18FEF100)]
    assert obd.filter_can_ids(frames, []).count() == 0
    big = list(range(3000, 8000)) + [0x7DF]
    assert sorted(r.seq for r in obd.filter_can_ids(frames, big).collect()) == [2]


def test_ring_zero_return_to_cartesian(spark):
    returns = table(spark, "lidar_returns", [
        {"seq": 1, "timestamp_ns": 0, "range_m": 10.0, "azimuth_rad": 0.0, "ring_id": 0},
        {"seq": 2, "timestamp_ns": 0, "range_m": 0.0, "azimuth_rad": 1.0, "ring_id": 5},
        {"seq": 3, "timestamp_ns": 0, "range_m": 5.0, "azimuth_rad": 0.0, "ring_id": 16},
    ])
    out = {r.seq: r for r in lidar_to_cartesian(returns).collect()}
    assert (out[1].x, out[1].y, out[1].z) == pytest.approx((9.659258, 0.0, -2.588190), abs=1e-6)
    assert (out[2].x, out[2].y, out[2].z) == (0.0, 0.0, 0.0) and set(out) == {1, 2}
    assert [(r.seq, r.range_m, r.reject_reason) for r in rejected_returns(returns).collect()] == [(3, 5.0, "unknown_ring")]


def test_forward_sector_bounds(spark):
    pts = [(0.0, 0.0, 0.0), (1.0, 2.0, 0.0), (1.0, 0.0, -1.0), (1.0, 0.0, 2.0), (1000.0, 0.0, 0.0), (float("nan"), 0.0, 0.0)]
    df = spark.createDataFrame(pts, "x double, y double, z double")
    got = [r[0] for r in df.select(in_forward_sector().alias("f")).collect()]
    assert got == [False, False, False, False, True, False]


def test_seeded_tick_mean_and_linear_acceleration(spark):
    rows = [{"seq": i, "timestamp_ns": i * 1_000_000} for i in range(10)]  # tick 0: 10 samples
    rows += [{"seq": 100, "timestamp_ns": 2 * MS}]  # tick 2: 1 sample
    imu = table(spark, "imu", rows)
    means = {r.tick: r for r in ticks.imu_tick_mean(imu).collect()}
    assert means[0].accel_z == pytest.approx(10.787315, abs=1e-6)
    lin = {r.tick: r.lin_accel_z for r in ticks.linear_acceleration(imu).collect()}
    assert lin == pytest.approx({0: 0.980665, 2: 9.80665})
    assert 1 not in lin


def test_forward_density_cap(spark):
    six = [{"seq": i, "timestamp_ns": i} for i in range(6)]
    many = [{"seq": 1000 + i, "timestamp_ns": MS + i} for i in range(600)]
    rear = [{"seq": 5000 + i, "timestamp_ns": 2 * MS + i, "x": -1.0} for i in range(500)]
    rear += [{"seq": 6000 + i, "timestamp_ns": 2 * MS + 500 + i} for i in range(10)]
    out = {r.tick: r for r in ticks.lidar_forward_density(table(spark, "lidar", six + many + rear)).collect()}
    assert out[0].density == pytest.approx(0.5)
    assert out[1].density == pytest.approx(41.666667) and out[1].kept == 500 and out[1].points == 600
    assert out[2].density == 0.0 and out[2].forward == 0
    capped = ticks.cap_points_per_tick(table(spark, "lidar", rear))
    assert capped.count() == 500 and capped.agg(F.max("seq")).first()[0] == 5499


def test_hold_treats_zero_as_missing(spark):
    signals = spark.createDataFrame(
        [(1, 1, 1, 1 * MS, 13, 20.0, 0.0, 0.0), (1, 1, 2, 2 * MS, 13, 0.0, 0.0, 0.0), (1, 1, 3, 3 * MS, 13, 10.0, 0.0, 0.0),
         (1, 1, 4, 0, 12, 0.0, 0.0, 0.0)],
        "session_id long, vehicle_id long, seq long, timestamp_ns long, pid int, speed_mps double, rpm double, throttle_pct double",
    )
    held = [(r.tick, r.speed_mps) for r in obd.hold_obd_signals(signals).orderBy("tick").collect()]
    assert held == [(0, 0.0), (1, 20.0), (2, 20.0), (3, 10.0)]


def test_dead_reckoning_straight_line(spark):
    fused = table(spark, "fused", [{"timestamp_ns": i * MS, "speed_mps": 20.0} for i in range(100)])
    last = motion.dead_reckon(fused).orderBy(F.col("timestamp_ns").desc()).first()
    assert (last.pos_x, last.pos_y, last.pos_z) == pytest.approx((20.0, 0.0, 0.0))


def test_quaternion_normalize_and_yaw(spark):
    fused = table(spark, "fused", [
        {"timestamp_ns": 1, "qw": 0.0},
        {"timestamp_ns": 2, "qw": 2.0},
        {"timestamp_ns": 3, "qw": math.cos(0.5), "qz": math.sin(0.5)},
    ])
    unit = {r.timestamp_ns: (r.qw, r.qx, r.qy, r.qz) for r in motion.quat_normalize(fused).collect()}
    assert unit[1] == (1.0, 0.0, 0.0, 0.0) and unit[2] == (1.0, 0.0, 0.0, 0.0)
    yaws = {r.timestamp_ns: r.yaw for r in motion.quat_yaw(fused).collect()}
    assert yaws[1] == 0.0 and yaws[3] == pytest.approx(1.0, abs=1e-6)
    off = {r.timestamp_ns for r in motion.quaternion_norm_check(fused).collect()}
    assert off == {1, 2}


def test_tilt_examples(spark):
    df = spark.createDataFrame(
        [(G * math.sin(0.035), 0.0, G * math.cos(0.035)), (0.0, G, 0.0), (0.0, 0.0, 0.5), (float("nan"), 0.0, 9.8)],
        "ax double, ay double, az double",
    )
    t = tilt(F.col("ax"), F.col("ay"), F.col("az"))
    rows = df.select(t["pitch"].alias("p"), t["roll"].alias("r")).collect()
    assert rows[0].p == pytest.approx(-0.035) and rows[0].r == pytest.approx(0.0, abs=1e-12)
    assert rows[1].r == pytest.approx(math.pi / 4)
    assert rows[2].p is None and rows[3].p is None


def test_gyro_integration_quarter_turn(spark):
    imu = table(spark, "imu", [{"seq": i, "timestamp_ns": i * 1_000_000, "gyro_z": math.pi / 2} for i in range(1000)])
    last = attitude.integrate_gyro(imu).orderBy(F.col("tick").desc()).first()
    yaw = math.atan2(2 * (last.qw * last.qz + last.qx * last.qy), 1 - 2 * (last.qy ** 2 + last.qz ** 2))
    # gyro_z is stored as float32, so the rate actually integrated is float32(pi / 2).
    stored = float(np.float32(math.pi / 2))
    assert yaw == pytest.approx(2000 * math.atan(stored / 2000), abs=1e-12)
    assert yaw == pytest.approx(1.570796004, abs=1e-7)


def test_complementary_filter_settles_heading(spark):
    rate = math.radians(5.0)
    imu = table(spark, "imu", [{"seq": i, "timestamp_ns": i * 1_000_000, "gyro_z": rate} for i in range(10_000)])
    out = attitude.complementary_filter(imu).orderBy("tick").toPandas()
    assert len(out) == 1000
    q = out.iloc[-1]
    yaw = math.degrees(math.atan2(2 * (q.qw * q.qz + q.qx * q.qy), 1 - 2 * (q.qy ** 2 + q.qz ** 2)))
    assert yaw == pytest.approx(2.45, abs=0.02)


def test_tick_spine_fills_empty_ticks(spark):
    imu = table(spark, "imu", [{"seq": 1, "timestamp_ns": 1}, {"seq": 2, "timestamp_ns": 3 * MS + 5}])
    empty_lidar = table(spark, "lidar", []).limit(0)
    empty_can = table(spark, "can_frames", []).limit(0)
    rows = ticks.align_ticks(imu, empty_lidar, empty_can).orderBy("tick").collect()
    assert [r.timestamp_ns for r in rows] == [10 * 10**6, 20 * 10**6, 30 * 10**6, 40 * 10**6]
    assert [r.imu_n for r in rows] == [1, 0, 0, 1]


def test_latency_stats_example(spark):
    log = table(spark, "metrics_log", [{"seq": i, "timestamp_ns": i, "value": v} for i, v in enumerate([100, 200, 600])])
    r = health.latency_stats(log).first()
    assert (r.samples, r.mean_us, r.max_us) == (3, pytest.approx(0.3), pytest.approx(0.6))
    none = table(spark, "metrics_log", [{"seq": 1, "timestamp_ns": 1, "metric": "depth", "value": 4}])
    r = health.latency_stats(none).first()
    assert (r.samples, r.mean_us, r.max_us) == (0, 0.0, 0.0)


def test_row_groups_of_a_thousand(spark, tmp_path):
    fused = table(spark, "fused", [{"timestamp_ns": i * MS} for i in range(3500)])
    out = str(tmp_path / "export")
    write_telemetry(fused, out)
    files = sorted((tmp_path / "export").rglob("*.parquet"))
    assert len(files) == 1 and files[0].parent.name == "period=0"
    meta = pq.ParquetFile(files[0]).metadata
    assert [meta.row_group(i).num_rows for i in range(meta.num_row_groups)] == [1000, 1000, 1000, 500]
    assert meta.row_group(0).column(0).compression == "SNAPPY"


def test_named_corrections(spark):
    df = spark.createDataFrame([(0.0, G, 0.0), (0.0, 0.0, -G)], "ax double, ay double, az double")
    exact = tilt(F.col("ax"), F.col("ay"), F.col("az"), exact_roll=True)
    rows = df.select(exact["roll"].alias("r")).collect()
    assert rows[0].r == pytest.approx(math.pi / 2) and rows[1].r == pytest.approx(math.pi)

    signals = spark.createDataFrame(
        [(1, 1, 1, 1 * MS, 13, 20.0, 0.0, 0.0), (1, 1, 2, 2 * MS, 13, 0.0, 0.0, 0.0), (1, 1, 3, 3 * MS, 13, 10.0, 0.0, 0.0),
         (1, 1, 4, 0, 12, 0.0, 0.0, 0.0)],
        "session_id long, vehicle_id long, seq long, timestamp_ns long, pid int, speed_mps double, rpm double, throttle_pct double",
    )
    held = [r.speed_mps for r in obd.hold_obd_signals(signals, zero_is_missing=False).orderBy("tick").collect()]
    assert held == [0.0, 20.0, 0.0, 10.0]

    frames = table(spark, "can_frames", [frame(1, 0x7E8, [0x03, 0x41, 0x0C, 0x1A], dlc=4), frame(2, 0x7E8, [0x03, 0x41, 0x0D, 0x48])])
    assert sorted(r.seq for r in obd.decode_obd(frames).collect()) == [1, 2]
    assert [r.seq for r in obd.decode_obd(frames, strict=True).collect()] == [2]


def test_preserved_yaw_follows_the_turn(spark):
    rate = math.radians(5.0)
    imu = table(spark, "imu", [{"seq": i, "timestamp_ns": i * 1_000_000, "gyro_z": rate} for i in range(2000)])
    q = attitude.complementary_filter(imu, preserve_yaw=True).orderBy(F.col("tick").desc()).first()
    yaw = math.degrees(math.atan2(2 * (q.qw * q.qz + q.qx * q.qy), 1 - 2 * (q.qy ** 2 + q.qz ** 2)))
    assert yaw == pytest.approx(10.0, abs=0.05)


def test_yaw_of_a_half_turn_is_plus_pi(spark):
    # qz = -0.0 with qw = 0 makes atan2 see a signed zero
    fused = table(spark, "fused", [{"timestamp_ns": 1, "qw": 0.0, "qx": 0.0, "qy": -1.0, "qz": -0.0},
                                   {"timestamp_ns": 2, "qw": 0.0, "qz": 1.0}])
    yaws = sorted(r.yaw for r in motion.quat_yaw(fused).collect())
    assert yaws == [pytest.approx(math.pi), pytest.approx(math.pi)]


def test_file_stamps_ignore_the_session_time_zone(spark):
    from fleetlens.operators.diagnostics import file_name_parts

    # made-up upload paths; 02:30 on 2026-03-08 does not exist in New York
    df = spark.createDataFrame(
        [("/up/telemetry_20260308_023000_0001.parquet",), ("/up/telemetry_20261340_120000_0002.parquet",), ("/up/x.parquet",)],
        "source_file string",
    )
    parts = file_name_parts()
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = df.select(parts["file_stamp"].cast("string").alias("s"), parts["file_seq"].alias("n")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(r.s, r.n) for r in rows] == [("2026-03-08 02:30:00", 1), (None, 2), (None, None)]
