"""Recordings around sudden accelerations against SQL and the source tables."""

import os

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import telemetry_jobs
from fleetlens.sources.tables import read_table
from tests.compare import assert_same, duckdb_result


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_recordings_hold_all_rows_around_incidents(spark, data_root, dataset, tmp_path):
    folder, out = f"{data_root}/{dataset}", str(tmp_path / "recordings")
    found = telemetry_jobs.incident_recordings(spark, folder, out)
    keys = ["session_id", "start_ns", "end_ns", "peak", "stream", "seq", "timestamp_ns"]
    expected = duckdb_result(folder, telemetry_jobs.INCIDENT_ROWS_SQL)
    assert_same(found.select(*keys).toPandas(), expected)
    for name in ("imu", "lidar", "can_frames"):
        mine = found.where(F.col("stream") == name)
        assert mine.where(F.col(name).isNull()).count() == 0
        source = read_table(spark, folder, name)
        values = [F.col(f"{name}.{c}").alias(c) for c in found.schema[name].dataType.names]
        copied = mine.select("session_id", "seq", "timestamp_ns", *values)
        assert copied.distinct().subtract(source.select(*copied.columns)).count() == 0
    if len(expected):
        one = expected.iloc[0]
        alone = f"{out}/session_id={one.session_id}/start_ns={one.start_ns}"
        assert os.path.isdir(alone) and spark.read.parquet(alone).count() == (expected.start_ns == one.start_ns).sum()
