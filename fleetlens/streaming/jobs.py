"""Streaming jobs over arriving telemetry files.

Copies of a row can arrive in different micro-batches or after a restart.  Each
micro-batch is therefore compared with the rows already stored in the partitions
it touches, and only rows that are new are added.  No row is ever too late, and
there is no streaming state that grows: what has been seen is the table itself.

Reports are kept current with the data: every micro-batch recomputes the sessions
it has new rows of, and only those.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.functions.time import PERIOD_NS, floor_div
from fleetlens.operators import diagnostics, fusion, health, ingest, motion, obd
from fleetlens.operators.rows import with_reject_reason
from fleetlens.session import new_run_dir, settings
from fleetlens.sources import telemetry_files as files
from fleetlens.sources.bucketed import merge_into
from fleetlens.sources.schemas import CAN_FRAMES, FUSED, IMU, METRICS_LOG
from fleetlens.sources.tables import path_status, read_landed, read_table, read_table_stream
from fleetlens.streaming import live_fusion

# Partitions of stored rows and reports, by session.
SESSION_PARTS = 32
# Partitions of the vehicle status table, by vehicle.
STATUS_PARTS = 16

# Per-session state needs this store.  Without new files a run ends, rather than wait for timers.
LIVE_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

Prepare = Callable[[DataFrame], DataFrame]


def _session_part() -> Column:
    return F.pmod(F.xxhash64("session_id"), F.lit(SESSION_PARTS)).cast("int")


def add_new_rows(
    batch: DataFrame,
    batch_id: int,
    path: str,
    identity: Sequence[str],
    partitions: Sequence[str],
    options: dict[str, str] | None = None,
) -> None:
    """Adds those rows of a micro-batch that the table at ``path`` does not hold yet.

    ``partitions`` are columns that depend on ``identity`` alone: only the partitions that
    the batch touches are read.  Every batch writes folders of its own, and replaces
    them if it runs again after a failure.
    """
    spark, rows = batch.sparkSession, batch.dropDuplicates([*identity])
    if path_status(spark, path) is not None:
        stored = spark.read.schema(_with_partitions(batch, partitions)).parquet(path).where(F.col("batch_id") != batch_id)
        touched = batch.select(*partitions).distinct()
        known = stored.join(touched, [*partitions], "left_semi").select(*identity)
        rows = rows.join(known, [*identity], "left_anti").select(*batch.columns)
    rows = files.in_sorted_ranges(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), *partitions, *identity)
    writer = rows.write.mode("overwrite").options(**(options or {}))
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partitions, "batch_id").parquet(path)


def _with_partitions(batch: DataFrame, partitions: Sequence[str]) -> StructType:
    own = [f for f in batch.schema.fields if f.name not in partitions]
    return StructType([*own, *[batch.schema[p] for p in partitions]]).add("batch_id", "long")


def refresh_sessions(batch: DataFrame, rows: str, results: str, compute: Prepare) -> None:
    """Recomputes the results of all sessions in a micro-batch from their stored rows.

    Results lie in parts by session.  A part is rewritten as a whole, with the results
    of its other sessions as they were, and with an empty row, so that it is replaced
    even when its sessions have no results any more.
    """
    spark = batch.sparkSession
    sessions = batch.select("session_id").distinct().withColumn("part", _session_part())
    parts = sessions.select("part").distinct()
    source = StructType([f for f in batch.schema.fields if f.name != "part"]).add("part", "integer")
    stored = spark.read.schema(source).parquet(rows).join(sessions, ["session_id", "part"], "left_semi")
    fresh = compute(stored.drop("part", "batch_id"))
    current = fresh.withColumn("part", _session_part())
    if path_status(spark, results) is not None:
        before = spark.read.schema(current.schema).parquet(results).where("session_id is not null")
        others = before.join(parts, "part", "left_semi").join(sessions, "session_id", "left_anti")
        current = current.unionByName(others)
    current = current.unionByName(parts, allowMissingColumns=True).repartition("part")
    current.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(results)


def _start(
    spark: SparkSession,
    data_dir: str,
    name: str,
    base: str,
    identity: Sequence[str],
    prepare: Prepare = lambda rows: rows.withColumn("part", _session_part()),
    partitions: Sequence[str] = ("part",),
    report: Prepare | None = None,
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
):
    """Starts a query that stores the distinct rows of a table in ``base/data`` and keeps
    ``report`` of them current in ``base/report``, for all files that are there now."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        add_new_rows(prepare(batch), batch_id, f"{base}/data", identity, partitions, options)
        if report is not None:
            refresh_sessions(prepare(batch), f"{base}/data", f"{base}/report", report)

    stream = read_table_stream(spark, data_dir, name, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{base}/checkpoint")
    return writer.trigger(availableNow=True).start()


def _finish(*queries) -> None:
    for query in queries:
        query.awaitTermination()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored table's own columns; empty if no file has arrived yet."""
    if path_status(spark, path) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _report(
    spark: SparkSession,
    data_dir: str,
    job: str,
    name: str,
    schema: StructType,
    identity: Sequence[str],
    compute: Prepare,
    out_dir: str | None,
    max_files_per_trigger: int | None,
) -> DataFrame:
    base = out_dir or new_run_dir(spark, job)
    _finish(_start(spark, data_dir, name, base, identity, report=compute, max_files_per_trigger=max_files_per_trigger))
    result = compute(spark.createDataFrame([], schema)).schema
    return _read(spark, f"{base}/report", result).where("session_id is not null")


def stream_decode_obd(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Continuously decode OBD-II responses into the signal table."""
    base = out_dir or new_run_dir(spark, "stream_decode_obd")

    def decode(frames: DataFrame) -> DataFrame:
        return obd.decode_obd(frames, distinct=False).withColumn("part", _session_part())

    _finish(_start(spark, data_dir, "can_frames", base, ["session_id", "seq"], decode, max_files_per_trigger=max_files_per_trigger))
    return _read(spark, f"{base}/data", obd.decode_obd(spark.createDataFrame([], CAN_FRAMES), distinct=False).schema)


def stream_ingest_imu_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Continuously ingest IMU samples into the clean table, quarantining invalid ones."""
    base = out_dir or new_run_dir(spark, "stream_ingest_imu_log")

    def check(samples: DataFrame) -> DataFrame:
        checked = with_reject_reason(samples, ingest.imu_rules())
        outcome = F.when(F.col("reject_reason").isNull(), ingest.CLEAN).otherwise(ingest.QUARANTINED)
        return checked.withColumns({"outcome": outcome, "part": _session_part()})

    identity, partitions = ["session_id", "seq"], ["outcome", "part"]
    _finish(_start(spark, data_dir, "imu", base, identity, check, partitions, max_files_per_trigger=max_files_per_trigger))
    return _read(spark, f"{base}/data", StructType([*IMU.fields]).add("outcome", "string")).where(F.col("outcome") == ingest.CLEAN).drop("outcome")


def export_fused_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    rows_per_group: int = files.ROWS_PER_GROUP,
) -> DataFrame:
    """Continuously append distinct fused ticks to per-period Parquet folders."""
    base = out_dir or new_run_dir(spark, "export_fused_stream")
    options = {"compression": files.COMPRESSION, "parquet.block.row.count.limit": str(rows_per_group)}

    def by_period(rows: DataFrame) -> DataFrame:
        return rows.select(*files.EXPORT_COLUMNS).withColumn("period", floor_div("timestamp_ns", PERIOD_NS))

    identity = ["session_id", "timestamp_ns"]
    _finish(
        _start(
            spark, data_dir, "fused", base, identity, by_period, ["period"],
            max_files_per_trigger=max_files_per_trigger, options=options,
        )
    )
    return files.period_summary(files.read_exported(spark, f"{base}/data"))


def stream_speed_rpm_per_second(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One-second windows of mean speed and rpm per session, each stored once and
    replaced when a later file adds to it."""
    reports = read_table(spark, data_dir, "boot_sessions")

    def windows(ticks: DataFrame) -> DataFrame:
        return motion.speed_rpm_by_window(ticks, reports)

    return _report(
        spark, data_dir, "stream_speed_rpm_per_second", "fused", FUSED, ["session_id", "timestamp_ns"], windows, out_dir, max_files_per_trigger
    )


def stream_metrics_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Five-second metrics reports of each session, current after every micro-batch."""
    return _report(
        spark, data_dir, "stream_metrics_report", "metrics_log", METRICS_LOG, ["session_id", "seq"], health.metrics_report, out_dir, max_files_per_trigger
    )


def stream_dropout_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """IMU dropouts longer than 5 ms, current after every micro-batch: a late sample
    that fills a gap takes its alert back."""

    def gaps(samples: DataFrame) -> DataFrame:
        return diagnostics.dropouts(samples, diagnostics.MAX_GAP_NS["imu"])

    return _report(spark, data_dir, "stream_dropout_alerts", "imu", IMU, ["session_id", "seq"], gaps, out_dir, max_files_per_trigger)


def stream_sudden_acceleration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Sudden-acceleration episodes, current after every micro-batch."""
    return _report(
        spark, data_dir, "stream_sudden_acceleration", "fused", FUSED, ["session_id", "timestamp_ns"], motion.acceleration_episodes, out_dir,
        max_files_per_trigger,
    )


def stream_fuse_sensor_clips(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    lateness_ns: int = live_fusion.LATENESS_NS,
    idle_ms: int = live_fusion.IDLE_MS,
) -> DataFrame:
    """Fused rows per tick while IMU, LiDAR and CAN clips arrive.

    Each micro-batch appends the ticks that it finishes to ``data``; nothing fused before
    is fused again.  Rows that come after their tick has ended are rare.  Their
    sessions are fused anew from the landed files when the result is read, so it always
    equals the batch fusion of all files.
    """
    base = out_dir or new_run_dir(spark, "stream_fuse_sensor_clips")
    names = ("imu", "lidar", "lidar_returns", "can_frames")
    rows = live_fusion.sensor_rows(*[read_table_stream(spark, data_dir, n, max_files_per_trigger) for n in names])

    def append(batch: DataFrame, batch_id: int) -> None:
        writer = batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{base}/data")

    with settings(spark, LIVE_STATE):
        live = live_fusion.fuse_live(rows, lateness_ns, idle_ms).writeStream.outputMode("update").foreachBatch(append)
        _finish(live.option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    found = _read(spark, f"{base}/data", StructType.fromDDL(live_fusion.OUTPUT).add("batch_id", "long"))
    columns = ["session_id", "vehicle_id", "timestamp_ns", *[F.col(c).cast(t).alias(c) for c, t in fusion.FUSED_TYPES.items()]]
    current, late = live_fusion.current_ticks(found).select(*columns), found.where("is_late").select("session_id").distinct()
    if late.isEmpty():
        return current
    again = {n: read_landed(spark, data_dir, n).join(late, "session_id", "left_semi") for n in names}
    fused = fusion.fuse(again["imu"], fusion.sensor_points(again["lidar"], again["lidar_returns"]), again["can_frames"])
    return current.join(late, "session_id", "left_anti").union(fused)


def stream_vehicle_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One current row per vehicle, updated by every micro-batch of fused telemetry.

    A state is replaced only by a newer one, so late, repeated and replayed rows change nothing.
    """
    base = out_dir or new_run_dir(spark, "stream_vehicle_status")
    reports = read_table(spark, data_dir, "boot_sessions")
    schema = motion.vehicle_status(spark.createDataFrame([], FUSED), reports).schema

    def newest(stored: DataFrame | None, fresh: DataFrame) -> DataFrame:
        return fresh if stored is None else motion.newest_status(stored.unionByName(fresh))

    def update(batch: DataFrame, batch_id: int) -> None:
        merge_into(spark, f"{base}/status", schema, motion.vehicle_status(batch, reports), F.xxhash64("vehicle_id"), STATUS_PARTS, newest)

    stream = read_table_stream(spark, data_dir, "fused", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(update).option("checkpointLocation", f"{base}/checkpoint")
    _finish(writer.trigger(availableNow=True).start())
    current = _read(spark, f"{base}/status", schema)
    return current.select("vehicle_id", "session_id", F.timestamp_micros(floor_div("wall_ns", 1000)).alias("event_time"), *motion.STATUS_VALUES)
