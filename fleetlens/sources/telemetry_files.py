"""Fused telemetry files: scanning uploads, exporting by period, merging re-uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from fleetlens.functions.time import PERIOD_NS, epoch_micros, floor_div, utc_day
from fleetlens.operators.diagnostics import file_name_parts
from fleetlens.operators.registry import with_boot_epoch
from fleetlens.sources.schemas import FUSED, FUSED_COLUMNS
from fleetlens.sources.bucketed import merge_into, read_bucketed
from fleetlens.sources.tables import write_and_read

EXPORT_COLUMNS = ("session_id", "vehicle_id", *FUSED_COLUMNS)
# Row-group size and codec of exported files, as onboard.
ROWS_PER_GROUP = 1000
COMPRESSION = "snappy"


def read_fused_telemetry(spark: SparkSession, path: str) -> DataFrame:
    """Scan uploaded fused files with the declared schema and recover each row's
    file name, file stamp (local time, no zone) and file sequence number."""
    fused = spark.read.schema(FUSED).parquet(path)
    return with_file_parts(fused)


def with_file_parts(fused: DataFrame) -> DataFrame:
    parts = file_name_parts()
    return fused.select("*", *[parts[n].alias(n) for n in ("file_name", "file_stamp", "file_seq")])


def write_telemetry(
    df: DataFrame,
    path: str,
    rows_per_group: int = ROWS_PER_GROUP,
    compression: str = COMPRESSION,
    period_ns: int = PERIOD_NS,
    mode: str = "errorifexists",
) -> None:
    """Write fused rows (session, vehicle and the 18 typed columns) into one
    sub-folder per ``period`` of uptime, schema embedded, with row groups of at
    most ``rows_per_group`` rows.  Any write error fails the job."""
    out = df.select(*EXPORT_COLUMNS).withColumn("period", floor_div("timestamp_ns", period_ns))
    out = in_sorted_ranges(out, "period", "session_id", "timestamp_ns")
    (
        out.write.mode(mode)
        .option("compression", compression)
        .option("parquet.block.row.count.limit", str(rows_per_group))
        .partitionBy("period")
        .parquet(path)
    )


def in_sorted_ranges(rows: DataFrame, *columns: str) -> DataFrame:
    """Rows sorted by ``columns`` and cut into ranges of about equal size, one for each writer.

    A folder per value of the first columns so gets as many files as its rows need: small
    ones a single file, and a large one, such as the first minute of every session, many.
    """
    return rows.repartitionByRange(*columns).sortWithinPartitions(*columns)


def read_exported(spark: SparkSession, path: str) -> DataFrame:
    """An exported folder: the typed columns plus the ``period`` of each sub-folder."""
    schema = StructType([*[FUSED[c] for c in EXPORT_COLUMNS], StructField("period", LongType())])
    return spark.read.schema(schema).parquet(path)


def period_summary(written: DataFrame) -> DataFrame:
    """Per session and period of a written folder: rows, first and last tick time."""
    return written.groupBy("session_id", F.col("period").cast("long").alias("period")).agg(
        F.count_distinct("timestamp_ns").alias("rows_written"),
        F.min("timestamp_ns").alias("first_timestamp_ns"),
        F.max("timestamp_ns").alias("last_timestamp_ns"),
    )


def upload_rank() -> F.Column:
    """Order of precedence between copies of a row: file stamp, then file
    sequence, then the full path; greatest wins, names that do not parse lose.
    The stamp compares as its ``YYYYMMDDHHMMSS`` text, which orders as the time."""
    parts = file_name_parts()
    return F.struct(parts["stamp_text"].alias("stamp"), parts["file_seq"].alias("seq"), F.col("source_file"))


def merge_uploads(existing: DataFrame | None, uploads: DataFrame) -> DataFrame:
    """Upsert: one row per ``(session_id, timestamp_ns)``, newest upload wins.

    The result depends only on the union of what was merged, so merging the same
    uploads again, or in another order or grouping, gives the same table.
    """
    columns = [f.name for f in FUSED.fields]
    rows = uploads.select(*columns)
    if existing is not None:
        rows = existing.select(*columns).unionByName(rows)
    best = rows.groupBy("session_id", "timestamp_ns").agg(F.max_by(F.struct(*columns), upload_rank()).alias("r"))
    return best.select(*[F.col(f"r.{c}").alias(c) for c in columns])


# Buckets of the merged telemetry table: rows hash by session and hour of
# uptime, so one upload touches few buckets and a long session spreads out.
MERGE_BUCKETS = 64
HOUR_NS = 3_600_000_000_000


def upsert_into(spark: SparkSession, table_path: str, uploads: DataFrame, buckets: int = MERGE_BUCKETS) -> None:
    """Merge uploads into the bucketed telemetry table at ``table_path``; merging the
    same uploads again leaves it as it is (see :func:`merge_into`)."""
    hour = F.xxhash64("session_id", floor_div("timestamp_ns", HOUR_NS))
    merge_into(spark, table_path, FUSED, uploads.select(*FUSED.fieldNames()), hour, buckets, merge_uploads)


def read_merged(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged telemetry table without its bucket column."""
    return read_bucketed(spark, table_path, FUSED)


# A compacted day has at most one file more than its rows fill at this size.
ROWS_PER_FILE = 500_000


def compact_by_day(uploads: DataFrame, reports: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Writes the distinct fused rows of many small files as few large ones, in a folder
    per UTC ``day`` of a new table at ``path``, and reports per day what was done.

    Of copies that differ, the newest upload's is written.  An hour of a session stays in
    one file, in time order.  The uploads stay as they are.  The written rows are counted
    and their keys summed up against the input's; a difference fails the job.
    """
    spark, key = uploads.sparkSession, ["session_id", "timestamp_ns"]

    def dated(rows: DataFrame) -> DataFrame:
        return with_boot_epoch(rows, reports).withColumn("day", utc_day(epoch_micros("boot_epoch_ns"))).drop("boot_epoch_ns", "boot_known")

    def totals(rows: DataFrame) -> DataFrame:
        digest = F.sum(F.xxhash64(*key).cast("decimal(19,0)")).alias("digest")
        return rows.groupBy("day").agg(F.count("*").alias("rows_written"), digest)

    files_before = (
        dated(uploads.select(*key, "source_file")).select("day", "source_file").distinct().groupBy("day").agg(F.count("source_file").alias("files_before"))
    )
    expected = totals(dated(uploads.select(*key).distinct())).join(files_before, "day")
    plan = write_and_read(expected, f"{path}/days")
    file_no = F.pmod(F.xxhash64("session_id", floor_div("timestamp_ns", HOUR_NS)), F.lit(1) + F.floor(F.col("rows_written") / rows_per_file))
    rows = dated(merge_uploads(None, uploads).select(*EXPORT_COLUMNS)).join(plan.select("day", "rows_written"), "day")
    placed = rows.withColumn("file_no", file_no).drop("rows_written").repartition("day", "file_no")
    ordered = placed.sortWithinPartitions("day", "file_no", *key).drop("file_no")
    ordered.write.mode("errorifexists").partitionBy("day").parquet(f"{path}/rows")

    written = read_compacted(spark, path)
    wrong = totals(written).join(plan.withColumnsRenamed({"rows_written": "rows", "digest": "sum"}), "day", "full")
    wrong = wrong.where(~(F.col("rows_written").eqNullSafe(F.col("rows")) & F.col("digest").eqNullSafe(F.col("sum"))))
    if not wrong.isEmpty():
        raise RuntimeError(f"the compacted table at {path} does not hold exactly the uploaded rows")
    files = written.select("day", F.col("_metadata.file_path").alias("file")).distinct().groupBy("day").agg(F.count("*").alias("files_written"))
    return plan.join(files, "day").select("day", "rows_written", "files_before", "files_written")


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a compacted table with their ``day``."""
    schema = StructType([*[FUSED[c] for c in EXPORT_COLUMNS], StructField("day", DateType())])
    return spark.read.schema(schema).parquet(f"{path}/rows")
