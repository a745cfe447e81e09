"""Data-quality diagnostics across the recorded tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geometry import is_no_return
from fleetlens.functions.time import block_of, frame_of
from fleetlens.operators.rows import distinct_rows
from fleetlens.operators.scans import previous_value, running_max_before

# Longest normal spacing per stream (ns); a longer gap is a dropout.
MAX_GAP_NS = {"imu": 5_000_000, "lidar": 500_000_000, "can_frames": 100_000_000, "fused": 50_000_000}
SCAN_BLOCK_NS = 60_000_000_000
# Scan block length per stream, so a block holds a similar number of distinct
# timestamps whatever the stream's rate (LiDAR points arrive at ~300 kHz).
DROPOUT_BLOCK_NS = {"lidar": 1_000_000_000, "imu": 10_000_000_000}
SCAN_BLOCK_SEQ = 1 << 16


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _tagged(tables: dict[str, DataFrame], *columns: str) -> DataFrame:
    """The given columns of every table, stacked, with the table name as ``stream``."""
    return _union([df.select(F.lit(name).alias("stream"), *columns) for name, df in tables.items()])


def dropouts(df: DataFrame, max_gap_ns: int, block_ns: int = SCAN_BLOCK_NS) -> DataFrame:
    """Gaps longer than ``max_gap_ns`` between consecutive distinct timestamps per session."""
    gaps = stream_dropouts({"rows": df}, {"rows": max_gap_ns}, {"rows": block_ns})
    return gaps.drop("stream")


def stream_dropouts(
    tables: dict[str, DataFrame], max_gaps: dict[str, int], block_ns: dict[str, int] | None = None
) -> DataFrame:
    """Dropouts of several streams in one pass over their stacked timestamps.

    Distinct timestamps are hash-partitioned by ``(stream, session, block)``;
    the copy removal and the ordered scan inside each block share that one
    shuffle, and only one row per block travels to carry the last timestamp
    across block boundaries.
    """
    keys = ["stream", "session_id"]
    sizes = {**DROPOUT_BLOCK_NS, **(block_ns or {})}
    block = block_of("timestamp_ns", SCAN_BLOCK_NS)
    for name in tables:
        if name in sizes:
            block = F.when(F.col("stream") == name, block_of("timestamp_ns", sizes[name])).otherwise(block)
    times = _tagged(tables, "session_id", "timestamp_ns").withColumn("block", block)
    times = distinct_rows(times, (*keys, "timestamp_ns"), cluster=(*keys, "block"))
    paired = previous_value(times, keys, ["timestamp_ns"], "block", {"prev_ns": "timestamp_ns"})
    limit = F.lit(None).cast("long")
    for name in reversed(list(tables)):
        limit = F.when(F.col("stream") == name, F.lit(max_gaps[name])).otherwise(limit)
    gap = F.col("timestamp_ns") - F.col("prev_ns")
    return paired.where(gap > limit).select(
        "stream", "session_id", F.col("prev_ns").alias("gap_start_ns"), F.col("timestamp_ns").alias("gap_end_ns"), gap.alias("gap_ns")
    )


def sensor_dropouts(tables: dict[str, DataFrame], max_gaps: dict[str, int] = MAX_GAP_NS) -> DataFrame:
    """Dropouts of every stream, tagged with the stream (table) name."""
    return stream_dropouts(tables, max_gaps)


def late_row_report(tables: dict[str, DataFrame], block_seq: int = SCAN_BLOCK_SEQ) -> DataFrame:
    """Late rows per stream and session, over the stacked tables in one pass.

    Rows are scanned in receive order (``seq``); a row is late when an earlier
    received row has a later timestamp, by the greatest such difference.
    """
    keys = ["stream", "session_id"]
    rows = _tagged(tables, "session_id", "seq", "timestamp_ns").withColumn("block", block_of("seq", block_seq))
    rows = distinct_rows(rows, (*keys, "seq"), cluster=(*keys, "block"))
    scanned = running_max_before(rows, keys, ["seq"], "block", {"prev_max": "timestamp_ns"})
    lateness = F.when(F.col("prev_max") > F.col("timestamp_ns"), F.col("prev_max") - F.col("timestamp_ns"))
    return scanned.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(lateness).alias("late_rows"),
        F.coalesce(F.max(lateness), F.lit(0)).cast("long").alias("max_lateness_ns"),
    )


def duplicate_row_report(tables: dict[str, DataFrame], identities: dict[str, tuple[str, ...]]) -> DataFrame:
    """Rows, distinct identities and repeats per stream and session, in one pass.

    Each table's identity beyond the session (``seq``, or the tick time for
    fused rows) is stacked as ``ident``; copies are counted per identity with a
    map-side partial count, then summed per session.
    """
    parts = []
    for name, df in tables.items():
        rest = [c for c in identities[name] if c != "session_id"]
        parts.append(df.select(F.lit(name).alias("stream"), "session_id", F.col(rest[0]).alias("ident")))
    per_identity = _union(parts).groupBy("stream", "session_id", "ident").agg(F.count(F.lit(1)).alias("copies"))
    per_session = per_identity.groupBy("stream", "session_id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_session.withColumn("repeated", F.col("rows") - F.col("distinct_rows"))


def session_inventory(reports: DataFrame, sensors: dict[str, DataFrame], fused: DataFrame) -> DataFrame:
    """Every session in any table: vehicle, registry status, distinct rows and time span per stream."""
    count_cols = {
        "imu": "imu_rows",
        "lidar": "lidar_rows",
        "lidar_returns": "lidar_returns_rows",
        "can_frames": "can_rows",
        "fused": "fused_rows",
        "metrics_log": "log_rows",
    }
    parts = [
        df.select(F.lit(name).alias("stream"), "session_id", "vehicle_id", F.col("seq").alias("ident"), "timestamp_ns")
        for name, df in sensors.items()
    ]
    parts.append(fused.select(F.lit("fused").alias("stream"), "session_id", "vehicle_id", F.col("timestamp_ns").alias("ident"), "timestamp_ns"))
    per_row = _union(parts).groupBy("stream", "session_id", "ident").agg(
        F.min("vehicle_id").alias("vehicle_id"), F.min("timestamp_ns").alias("lo"), F.max("timestamp_ns").alias("hi")
    )
    rows = per_row.groupBy("stream", "session_id").agg(
        F.min("vehicle_id").alias("vehicle_id"), F.count(F.lit(1)).alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi")
    )
    per_session = rows.groupBy("session_id").agg(
        F.min("vehicle_id").alias("row_vehicle"),
        *[F.coalesce(F.sum(F.when(F.col("stream") == s, F.col("n"))), F.lit(0)).cast("long").alias(c) for s, c in count_cols.items()],
        F.min("lo").alias("first_ns"),
        F.max("hi").alias("last_ns"),
    )
    registry = reports.groupBy("session_id").agg(F.max_by("vehicle_id", "reported_at").alias("reg_vehicle"))
    registry = registry.withColumn("registered", F.lit(True))
    known = per_session.join(registry, "session_id", "full")
    return known.select(
        "session_id",
        F.coalesce("reg_vehicle", "row_vehicle").alias("vehicle_id"),
        F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in count_cols.values()],
        "first_ns",
        "last_ns",
    )


def lidar_ring_health(lidar: DataFrame, frame_ns: int = 100_000_000) -> DataFrame:
    """Per session and ring: points, no-returns and the share of frames the ring returned in."""
    points = distinct_rows(lidar.select("session_id", "seq", "timestamp_ns", "ring_id", "x", "y", "z"), ("session_id", "seq"))
    tagged = points.select("session_id", "ring_id", frame_of("timestamp_ns", frame_ns).alias("frame"), is_no_return().alias("nr"))
    per_frame = tagged.groupBy("session_id", "ring_id", "frame").agg(
        F.count(F.lit(1)).alias("points"), F.count_if("nr").alias("no_return")
    )
    per_ring = per_frame.groupBy("session_id", "ring_id").agg(
        F.sum("points").alias("points"),
        F.sum("no_return").alias("no_return"),
        F.count_if(F.col("points") > F.col("no_return")).alias("frames_seen"),
    )
    frames = per_frame.select("session_id", "frame").distinct().groupBy("session_id").agg(
        F.count(F.lit(1)).alias("session_frames")
    )
    return per_ring.join(frames, "session_id").select(
        "session_id",
        "ring_id",
        "points",
        "no_return",
        (F.col("no_return") / F.col("points")).alias("no_return_ratio"),
        "frames_seen",
        (F.col("frames_seen") / F.col("session_frames")).alias("frame_coverage"),
    )


# Upload file names: telemetry_YYYYMMDD_HHMMSS_NNNN.parquet (unit local time).
FILE_NAME_PATTERN = r"^telemetry_[0-9]{8}_[0-9]{6}_[0-9]{4}[.]parquet$"


def file_name_parts(source_file: str = "source_file") -> dict[str, F.Column]:
    """``file_name`` after the last '/', and the stamp and sequence it encodes.

    The stamp is the unit's local time with no zone.  Names of another form
    give nulls.  A matching name has a fixed layout, so the fields are cut out
    by position after one pattern test.
    """
    name = F.substring_index(F.col(source_file), "/", -1)
    matches = name.rlike(FILE_NAME_PATTERN)
    stamp_text = F.concat(F.substring(name, 11, 8), F.substring(name, 20, 6))

    def field(start: int, length: int) -> F.Column:
        return F.substring(stamp_text, start, length).cast("int")

    # Built from its fields with no zone, so the session time zone plays no part.
    stamp = F.try_make_timestamp_ntz(field(1, 4), field(5, 2), field(7, 2), field(9, 2), field(11, 2), field(13, 2))
    return {
        "file_name": name,
        "file_stamp": F.when(matches, stamp),
        "file_seq": F.when(matches, F.substring(name, 27, 4).cast("int")),
        "stamp_text": F.when(matches, stamp_text),
    }


def upload_file_inventory(fused: DataFrame) -> DataFrame:
    """One row per uploaded file: session, stamp, sequence, ticks, span and copy count."""
    per_tick = fused.groupBy("source_file", "timestamp_ns").agg(
        F.count(F.lit(1)).alias("n"), F.min("session_id").alias("session_id")
    )
    per_file = per_tick.groupBy("source_file").agg(
        F.min("session_id").alias("session_id"),
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("ticks"),
        F.min("timestamp_ns").alias("first_ns"),
        F.max("timestamp_ns").alias("last_ns"),
    )
    parts = file_name_parts()
    return per_file.select(
        "source_file",
        "session_id",
        parts["file_name"].alias("file_name"),
        parts["file_stamp"].alias("file_stamp"),
        parts["file_seq"].alias("file_seq"),
        "rows",
        "ticks",
        (F.col("rows") / F.col("ticks")).alias("copies"),
        "first_ns",
        "last_ns",
        (F.col("ticks") == 1).alias("one_row"),
    )
