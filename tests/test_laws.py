"""Laws the jobs promise: round trips, invariance under copies and order, quarantine."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlens.operators import ingest, obd
from fleetlens.plans import ingest_jobs, telemetry_jobs
from fleetlens.sources.schemas import FUSED, FUSED_COLUMNS
from fleetlens.sources.tables import read_table
from fleetlens.streaming import jobs as stream_jobs
from tests.compare import assert_same, duckdb_result


def _same_rows(a, b):
    assert_same(a.toPandas(), b.select(*a.columns).toPandas())
    return True


def test_export_reads_back_the_distinct_rows(spark, odd, tmp_path):
    out = str(tmp_path / "export")
    summary = telemetry_jobs.export_fused_telemetry(spark, odd, out_dir=out).toPandas()
    written = spark.read.parquet(out)
    columns = ["session_id", "vehicle_id", *FUSED_COLUMNS]
    fused = read_table(spark, odd, "fused").select(*columns).dropDuplicates(["session_id", "timestamp_ns"])
    assert _same_rows(written.select(*columns), fused)
    assert "source_file" not in written.columns
    assert summary.rows_written.sum() == fused.count()
    assert (summary.rows_written > 0).all()
    for root, _, files in os.walk(out):
        for f in files:
            if f.endswith(".parquet"):
                meta = pq.ParquetFile(os.path.join(root, f)).metadata
                assert all(meta.row_group(i).num_rows <= 1000 for i in range(meta.num_row_groups))


def test_ingest_ignores_copies_and_order(spark, odd):
    imu = read_table(spark, odd, "imu")
    doubled = imu.unionByName(imu.sample(fraction=0.5, seed=3)).orderBy(F.rand(seed=5))
    a = ingest.imu_outcomes(imu)
    b = ingest.imu_outcomes(doubled)
    assert _same_rows(a, b)
    frames = read_table(spark, odd, "can_frames")
    assert _same_rows(obd.decode_obd(frames), obd.decode_obd(frames.unionByName(frames).orderBy(F.rand(seed=1))))


def test_quarantine_keeps_invalid_rows_with_reasons(spark, odd, tmp_path):
    out = str(tmp_path / "imu")
    clean = ingest_jobs.ingest_imu_log(spark, odd, out_dir=out)
    quarantined = ingest.read_quarantine(spark, out).toPandas()
    expected_bad = duckdb_result(
        odd,
        """SELECT count(*) AS n FROM (SELECT DISTINCT * FROM imu) WHERE NOT (timestamp_ns >= 0
           AND isfinite(accel_x) AND isfinite(accel_y) AND isfinite(accel_z)
           AND isfinite(gyro_x) AND isfinite(gyro_y) AND isfinite(gyro_z))""",
    ).n[0]
    assert len(quarantined) == expected_bad
    assert quarantined.reject_reason.notna().all()
    assert set(quarantined.reject_reason) <= {"negative_timestamp", "non_finite_accel", "non_finite_gyro"}
    assert clean.count() + len(quarantined) == read_table(spark, odd, "imu").dropDuplicates(["session_id", "seq"]).count()


def test_partial_merges_equal_one_merge(spark, sf001, tmp_path):
    from fleetlens.sources.telemetry_files import merge_uploads, read_merged, upsert_into

    fused = read_table(spark, sf001, "fused")
    first, second = fused.randomSplit([0.6, 0.4], seed=9)
    table = str(tmp_path / "table")
    upsert_into(spark, table, second)
    upsert_into(spark, table, first)
    upsert_into(spark, table, second)
    _same_rows(read_merged(spark, table), merge_uploads(None, fused))


def test_a_merged_table_keeps_its_number_of_buckets(spark, sf001, tmp_path):
    from fleetlens.sources.telemetry_files import merge_uploads, read_merged, upsert_into

    fused = read_table(spark, sf001, "fused")
    small, large = str(tmp_path / "small"), str(tmp_path / "large")
    upsert_into(spark, small, fused.limit(0), buckets=4)
    upsert_into(spark, small, fused, buckets=4)
    with pytest.raises(ValueError, match="does not have 100 buckets"):
        upsert_into(spark, small, fused.limit(5), buckets=100)
    upsert_into(spark, large, read_merged(spark, small), buckets=100)
    upsert_into(spark, large, fused.limit(5), buckets=100)
    for table in (small, large):
        _same_rows(read_merged(spark, table), merge_uploads(None, fused))


def test_written_tables_read_back_when_empty(spark, sf001, tmp_path):
    import shutil

    from fleetlens.plans import obd_jobs

    # a data folder whose CAN log has no rows at all
    empty = tmp_path / "empty"
    empty.mkdir()
    read_table(spark, sf001, "can_frames").limit(0).write.parquet(str(empty / "can_frames.parquet"))
    shutil.copy(os.path.join(sf001, "imu.parquet"), empty / "imu.parquet")
    assert obd_jobs.decode_obd_signals(spark, str(empty), out_dir=str(tmp_path / "dec")).count() == 0
    assert ingest_jobs.ingest_can_log(spark, str(empty), out_dir=str(tmp_path / "can")).count() == 0


def test_a_merge_keeps_rows_of_a_table_without_a_column(spark, sf001, tmp_path):
    from fleetlens.sources.telemetry_files import MERGE_BUCKETS, read_merged, upsert_into

    fused = read_table(spark, sf001, "fused")
    old = fused.dropDuplicates(["session_id", "timestamp_ns"]).drop("rpm")
    bucket = F.expr(f"pmod(xxhash64(session_id, timestamp_ns div 3600000000000), {MERGE_BUCKETS})")
    old = old.withColumns({"buckets": F.lit(MERGE_BUCKETS), "bucket": bucket})
    table = str(tmp_path / "table")
    old.write.partitionBy("buckets", "bucket").parquet(table)
    upsert_into(spark, table, fused.limit(50))
    assert read_merged(spark, table).count() == old.count()


def test_a_merge_fails_on_a_table_that_cannot_be_read(spark, sf001, tmp_path):
    from fleetlens.sources.telemetry_files import upsert_into

    table = tmp_path / "table"
    (table / "buckets=64" / "bucket=0").mkdir(parents=True)
    (table / "buckets=64" / "bucket=0" / "part-0.parquet").write_text("made up for the test: no Parquet file")
    with pytest.raises(Exception, match="(?i)parquet|bucket"):
        upsert_into(spark, str(table), read_table(spark, sf001, "fused"))
    assert (table / "buckets=64" / "bucket=0" / "part-0.parquet").exists()


def test_registry_takes_newer_reports(spark, sf001, tmp_path):
    from fleetlens.operators.registry import merge_session_registry
    from fleetlens.plans import telemetry_jobs

    reports = read_table(spark, sf001, "boot_sessions")
    halves = reports.randomSplit([0.5, 0.5], seed=4)
    out = str(tmp_path / "registry")
    for i, part in enumerate([halves[0], halves[1], halves[1]]):
        part.write.parquet(str(tmp_path / f"in{i}" / "boot_sessions.parquet"))
        found = telemetry_jobs.merge_session_registry(spark, str(tmp_path / f"in{i}"), out_dir=out)
    assert_same(found.toPandas(), merge_session_registry(reports).toPandas())


def test_number_of_exported_files_follows_the_rows(spark, tmp_path):
    from fleetlens.session import settings
    from fleetlens.sources import telemetry_files as files

    columns = [f"cast(0 as {FUSED[c].dataType.simpleString()}) as {c}" for c in files.EXPORT_COLUMNS if c not in ("session_id", "timestamp_ns")]
    # 500 sessions, each with 39 ticks in the first minute; only the first one drives on.
    rows = spark.range(0, 19_540, 1, 40).selectExpr(
        "if(id < 19500, id % 500, 0) as session_id", "if(id < 19500, id div 500, id - 13500) * 10000000 as timestamp_ns", *columns
    )

    def written(name):
        files.write_telemetry(rows, str(tmp_path / name))
        assert files.read_exported(spark, str(tmp_path / name)).count() == 19_540
        return [len(list((tmp_path / name / f"period={p}").glob("*.parquet"))) for p in (0, 1)]

    assert written("small") == [1, 1]
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}):
        first, second = written("large")
    assert first >= 4 and second == 1
