"""Streaming jobs equal their batch counterparts across micro-batches and restarts."""

import os

import pyarrow.parquet as pq
import pytest

from fleetlens.operators.fusion import fuse, sensor_points
from fleetlens.plans import health_jobs, ingest_jobs, obd_jobs, quality_jobs, telemetry_jobs
from fleetlens.sources.tables import read_table
from fleetlens.streaming import jobs as stream_jobs
from tests.builders import table
from tests.compare import assert_same

TABLES = ("boot_sessions", "imu", "lidar", "lidar_returns", "can_frames", "fused", "metrics_log")


def _split_table(src_dir: str, dst_dir: str, name: str, parts: int) -> list[str]:
    """Cut one table into ``parts`` files; the last rows of each part are repeated
    at the start of the next, so copies of a row arrive in different batches."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        lo = max(0, bounds[i] - 5)
        part = table.slice(lo, bounds[i + 1] - lo)
        path = os.path.join(dst_dir, f"{name}_{i:03d}.parquet")
        paths.append(path)
        pq.write_table(part, path)
    return paths


@pytest.fixture()
def landing(tmp_path, sf001):
    """A landing folder that receives the first half of each table's files now
    and the rest later; the static registry lands whole."""
    staged = tmp_path / "staged"
    staged.mkdir()
    land = tmp_path / "landing"
    land.mkdir()
    files = {n: _split_table(sf001, str(staged), n, 4) for n in TABLES if n != "boot_sessions"}
    pq.write_table(pq.read_table(os.path.join(sf001, "boot_sessions.parquet")), str(land / "boot_sessions.parquet"))

    def deliver(half: int):
        for paths in files.values():
            for p in paths[:2] if half == 0 else paths[2:]:
                os.link(p, land / os.path.basename(p))

    return str(land), deliver


CASES = [
    (stream_jobs.stream_decode_obd, obd_jobs.decode_obd_signals),
    (stream_jobs.stream_ingest_imu_log, ingest_jobs.ingest_imu_log),
    (stream_jobs.export_fused_stream, telemetry_jobs.export_fused_telemetry),
    (stream_jobs.stream_speed_rpm_per_second, telemetry_jobs.speed_rpm_per_second),
    (stream_jobs.stream_metrics_report, health_jobs.metrics_report),
    (stream_jobs.stream_sudden_acceleration, telemetry_jobs.sudden_acceleration_episodes),
]


@pytest.mark.parametrize("stream_job,batch_job", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_equals_batch_after_restart(spark, sf001, tmp_path, landing, stream_job, batch_job):
    land, deliver = landing
    out = str(tmp_path / "out")
    deliver(0)
    stream_job(spark, land, out_dir=out, max_files_per_trigger=1)
    deliver(1)
    final = stream_job(spark, land, out_dir=out, max_files_per_trigger=1).toPandas()
    expected = batch_job(spark, sf001).toPandas()
    assert_same(final, expected)


def test_dropout_alerts_equal_batch_after_restart(spark, sf001, tmp_path, landing):
    land, deliver = landing
    out = str(tmp_path / "out")
    deliver(0)
    stream_jobs.stream_dropout_alerts(spark, land, out_dir=out, max_files_per_trigger=1)
    deliver(1)
    final = stream_jobs.stream_dropout_alerts(spark, land, out_dir=out, max_files_per_trigger=1).toPandas()
    batch = quality_jobs.sensor_dropouts(spark, sf001).where("stream = 'imu'").drop("stream").toPandas()
    assert_same(final, batch)


def test_exported_stream_files_have_small_row_groups(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    stream_jobs.export_fused_stream(spark, sf001, out_dir=out)
    files = [os.path.join(r, f) for r, _, fs in os.walk(os.path.join(out, "data")) for f in fs if f.endswith(".parquet")]
    assert files
    for f in files:
        meta = pq.ParquetFile(f).metadata
        assert all(meta.row_group(i).num_rows <= 1000 for i in range(meta.num_row_groups))
        assert "source_file" not in pq.read_schema(f).names


def test_stream_fusion_equals_batch_after_restart(spark, sf001, tmp_path, landing):
    land, deliver = landing
    out = str(tmp_path / "out")
    deliver(0)
    stream_jobs.stream_fuse_sensor_clips(spark, land, out_dir=out, max_files_per_trigger=1)
    deliver(1)
    final = stream_jobs.stream_fuse_sensor_clips(spark, land, out_dir=out, max_files_per_trigger=1).toPandas()
    t = {n: read_table(spark, sf001, n) for n in ("imu", "lidar", "lidar_returns", "can_frames")}
    expected = fuse(t["imu"], sensor_points(t["lidar"], t["lidar_returns"]), t["can_frames"]).toPandas()
    assert_same(final, expected)


@pytest.mark.parametrize("stream_job,batch_job", CASES, ids=[c[0].__name__ for c in CASES])
def test_streams_read_tables_stored_as_folders(spark, sf001, tmp_path, stream_job, batch_job):
    for name in ("boot_sessions", "imu", "can_frames", "fused", "metrics_log"):
        read_table(spark, sf001, name).repartition(2).write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
    found = stream_job(spark, str(tmp_path / "in"), out_dir=str(tmp_path / "out")).toPandas()
    assert len(found) and assert_same(found, batch_job(spark, sf001).toPandas()) is None


def test_alerts_exist_after_the_first_files_and_late_samples_take_them_back(spark, tmp_path):
    # Made up for the test: two sessions with gaps; a late file fills that of session 1.
    def samples(name, rows):
        full = [{"session_id": s, "seq": q, "timestamp_ns": t * 1_000_000} for s, q, t in rows]
        table(spark, "imu", full).coalesce(1).write.parquet(str(tmp_path / name))
        (source,) = (tmp_path / name).glob("part-*.parquet")
        (tmp_path / "in").mkdir(exist_ok=True)
        os.link(source, tmp_path / "in" / f"imu_{name}.parquet")

    def alerts():
        found = stream_jobs.stream_dropout_alerts(spark, str(tmp_path / "in"), out_dir=str(tmp_path / "out"))
        return sorted(r.session_id for r in found.collect())

    samples("000", [(1, 0, 0), (1, 1, 1), (1, 2, 9), (2, 0, 0), (2, 1, 30)])
    assert alerts() == [1, 2]
    samples("001", [(1, 3, 4), (1, 4, 7), (2, 1, 30)])
    assert alerts() == [2]


def _deliver(spark, folder, number, tables):
    """Lands one file of each table; ``tables`` maps names to made-up rows."""
    folder.mkdir(exist_ok=True)
    for name in ("imu", "lidar", "lidar_returns", "can_frames"):
        staged = folder.parent / f"{name}_{number}"
        table(spark, name, tables.get(name, [])).coalesce(1).write.parquet(str(staged))
        (source,) = staged.glob("part-*.parquet")
        os.link(source, folder / f"{name}_{number:03d}.parquet")


def _drive(session, start_ms, end_ms):
    """Made-up sensor rows of one session: turning, with a speed response and some points each 100 ms."""
    ms = range(start_ms, end_ms)
    speed = bytes([3, 0x41, 0x0D, 36, 0, 0, 0, 0])
    return {
        "imu": [{"session_id": session, "seq": t, "timestamp_ns": t * 1_000_000, "gyro_z": 0.5, "accel_x": 0.3} for t in ms],
        "lidar": [{"session_id": session, "seq": t, "timestamp_ns": t * 1_000_000, "x": 5.0} for t in ms if t % 100 < 3],
        "can_frames": [{"session_id": session, "seq": t, "timestamp_ns": t * 1_000_000, "data": speed} for t in ms if t % 100 == 7],
    }


def _batch_fusion(spark, drives):
    t = {n: table(spark, n, [r for d in drives for r in d.get(n, [])]) for n in ("imu", "lidar", "lidar_returns", "can_frames")}
    return fuse(t["imu"], sensor_points(t["lidar"], t["lidar_returns"]), t["can_frames"])


def test_live_fusion_finishes_each_tick_once(spark, tmp_path):
    drives = [_drive(1, 0, 900), _drive(1, 880, 1700), {**_drive(2, 0, 300)}]
    found = None
    for number, drive in enumerate(drives):
        _deliver(spark, tmp_path / "in", number, drive)
        found = stream_jobs.stream_fuse_sensor_clips(
            spark, str(tmp_path / "in"), out_dir=str(tmp_path / "out"), lateness_ns=200_000_000, idle_ms=2000
        )
    assert_same(found.toPandas(), _batch_fusion(spark, drives).toPandas())
    rows = spark.read.parquet(str(tmp_path / "out" / "data")).where("session_id = 1").collect()
    assert not any(r.is_late for r in rows)
    final = {r.timestamp_ns // 10_000_000 - 1: r.batch_id for r in rows if r.is_final}
    assert len(final) == sum(r.is_final for r in rows) == 170
    # The last 200 ms of a run stay open; the silent session is ended by its timer.
    assert [sum(b == batch for b in final.values()) for batch in range(3)] == [69, 80, 21]
    assert min(r.timestamp_ns for r in rows if r.batch_id == 1) == 700_000_000


def test_live_fusion_fuses_sessions_with_very_late_rows_again(spark, tmp_path):
    first, late = _drive(1, 0, 1500), {"imu": [{"session_id": 1, "seq": 9000, "timestamp_ns": 15_500_000, "gyro_z": -9.0}]}
    found = None
    for number, rows in enumerate([first, late]):
        _deliver(spark, tmp_path / "in", number, rows)
        found = stream_jobs.stream_fuse_sensor_clips(spark, str(tmp_path / "in"), out_dir=str(tmp_path / "out"), lateness_ns=200_000_000)
    assert_same(found.toPandas(), _batch_fusion(spark, [first, late]).toPandas())
