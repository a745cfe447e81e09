"""Boot-session registry: current row per session and each session's boot clock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.time import event_time

# Buckets of the registry table, by session.
REGISTRY_BUCKETS = 16
REPORT_COLUMNS = ("vehicle_id", "firmware", "clock_source", "unit_serial")


def merge_session_registry(reports: DataFrame) -> DataFrame:
    """One current row per session from repeated, possibly corrected, reports.

    The latest report (greatest ``reported_at``) supplies the descriptive
    columns; the boot clock is the latest non-null ``boot_epoch_ns`` (greatest
    on a tie); ``reports`` counts distinct report rows.
    """
    distinct = reports.dropDuplicates()
    latest = F.max_by(F.struct(*REPORT_COLUMNS), F.col("reported_at"))
    boot = F.max_by(
        F.col("boot_epoch_ns"),
        F.when(F.col("boot_epoch_ns").isNotNull(), F.struct("reported_at", "boot_epoch_ns")),
    )
    merged = distinct.groupBy("session_id").agg(
        latest.alias("latest"),
        boot.alias("boot_epoch_ns"),
        F.max("reported_at").alias("reported_at"),
        F.count(F.lit(1)).alias("reports"),
    )
    return merged.select(
        "session_id",
        F.col("latest.vehicle_id").alias("vehicle_id"),
        "boot_epoch_ns",
        "reported_at",
        F.col("latest.firmware").alias("firmware"),
        F.col("latest.clock_source").alias("clock_source"),
        F.col("latest.unit_serial").alias("unit_serial"),
        "reports",
    )


def boot_epochs(reports: DataFrame) -> DataFrame:
    """``(session_id, boot_epoch_ns)`` for sessions whose clock is known.

    The boot clock is that of the latest report with a non-null value; a later
    report may correct an earlier one.  One row per session, so the result is as
    large as the number of sessions; joins against it are left to adaptive
    execution, which broadcasts it only when its measured size is small.
    """
    known = reports.where(F.col("boot_epoch_ns").isNotNull())
    return known.groupBy("session_id").agg(
        F.max_by("boot_epoch_ns", F.struct("reported_at", "boot_epoch_ns")).alias("boot_epoch_ns")
    )


def with_boot_epoch(df: DataFrame, reports: DataFrame, unknown_as_zero: bool = True) -> DataFrame:
    """Adds ``boot_epoch_ns`` (0 and ``boot_known = false`` when unknown, or drops
    such rows with ``unknown_as_zero=False``)."""
    epochs = boot_epochs(reports).withColumnRenamed("boot_epoch_ns", "__boot")
    if unknown_as_zero:
        joined = df.join(epochs, "session_id", "left")
        return joined.withColumns(
            {"boot_known": F.col("__boot").isNotNull(), "boot_epoch_ns": F.coalesce(F.col("__boot"), F.lit(0))}
        ).drop("__boot")
    return df.join(epochs, "session_id").withColumnRenamed("__boot", "boot_epoch_ns")


def attach_event_time(fused: DataFrame, reports: DataFrame) -> DataFrame:
    """Wall-clock ``event_time`` for each distinct fused row."""
    rows = fused.select("session_id", "timestamp_ns", "source_file").dropDuplicates()
    timed = with_boot_epoch(rows, reports)
    return timed.select(
        "session_id", "timestamp_ns", "source_file", event_time("boot_epoch_ns").alias("event_time"), "boot_known"
    )
