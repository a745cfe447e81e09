"""Ingest of recorded sensor logs: drop re-sent copies, quarantine invalid rows.

Clean and quarantined rows are written in one pass to one folder, split by an
``outcome`` sub-folder (``clean`` or ``quarantined``); quarantined rows carry a
``reject_reason``.  Readers of the clean table get partition pruning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import can
from fleetlens.functions.geometry import RING_COUNT, finite, polar_to_cartesian, ring_elevation_rad
from fleetlens.operators.rows import distinct_rows, with_reject_reason
from pyspark.sql.types import StructType

from fleetlens.sources.schemas import CAN_FRAMES, IMU, LIDAR

CLEAN = "clean"
QUARANTINED = "quarantined"


def _all_finite(*cols: str) -> Column:
    ok = F.lit(True)
    for c in cols:
        ok = ok & finite(c)
    return ok


def imu_rules() -> list[tuple[str, Column]]:
    """Validity rules of IMU samples; nulls in magnetometer and temperature are valid."""
    return [
        ("negative_timestamp", F.col("timestamp_ns") >= 0),
        ("non_finite_accel", _all_finite("accel_x", "accel_y", "accel_z")),
        ("non_finite_gyro", _all_finite("gyro_x", "gyro_y", "gyro_z")),
    ]


def lidar_rules() -> list[tuple[str, Column]]:
    """Validity rules of Cartesian points; no-return points at the origin are valid."""
    return [
        ("negative_timestamp", F.col("timestamp_ns") >= 0),
        ("non_finite_point", _all_finite("x", "y", "z")),
        ("unknown_ring", F.col("ring_id").between(0, RING_COUNT - 1)),
    ]


def return_rules() -> list[tuple[str, Column]]:
    return [
        ("unknown_ring", F.col("ring_id").between(0, RING_COUNT - 1)),
        ("non_finite_return", _all_finite("range_m", "azimuth_rad")),
    ]


def can_rules() -> list[tuple[str, Column]]:
    return [("bad_dlc", F.col("dlc").between(0, 8))]

CAN_COLUMNS = [f.name for f in CAN_FRAMES.fields]
CLEAN_CAN_COLUMNS = ["session_id", "vehicle_id", "seq", "timestamp_ns", "can_id", "is_extended", "is_remote", "is_error", "dlc", "data"]


def split_outcome(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Distinct rows with ``outcome`` and ``reject_reason`` columns."""
    checked = with_reject_reason(distinct_rows(df, ("session_id", "seq")), rules)
    return checked.withColumn("outcome", F.when(F.col("reject_reason").isNull(), CLEAN).otherwise(QUARANTINED))


def imu_outcomes(imu: DataFrame) -> DataFrame:
    return split_outcome(imu.select(*[f.name for f in IMU.fields]), imu_rules())


def lidar_outcomes(lidar: DataFrame) -> DataFrame:
    return split_outcome(lidar.select(*[f.name for f in LIDAR.fields]), lidar_rules())


def rejected_returns(returns: DataFrame) -> DataFrame:
    """Distinct polar returns that have no place among the points, with the reason."""
    rejected = with_reject_reason(returns, return_rules()).where("reject_reason is not null")
    return distinct_rows(rejected, ("session_id", "seq"))


def lidar_to_cartesian(returns: DataFrame, distinct: bool = True) -> DataFrame:
    """Polar returns as Cartesian points in the point table's layout (valid rows only).

    With ``distinct=False`` copies are kept, for callers that remove them later
    in a shuffle they need anyway.
    """
    valid = F.lit(True)
    for _, rule in return_rules():
        valid = valid & F.coalesce(rule, F.lit(False))
    rows = returns.where(valid)
    if distinct:
        rows = distinct_rows(rows, ("session_id", "seq"))
    xyz = polar_to_cartesian(F.col("range_m"), F.col("azimuth_rad"), ring_elevation_rad("ring_id"))
    return rows.select(
        "session_id", "vehicle_id", "seq", "timestamp_ns", *[v.alias(k) for k, v in xyz.items()], "intensity", "ring_id"
    )


def can_outcomes(frames: DataFrame) -> DataFrame:
    """Frames with flag bits split off the identifier; bad ``dlc`` is quarantined."""
    checked = split_outcome(frames.select(*CAN_COLUMNS), can_rules())
    return checked.select(
        "session_id",
        "vehicle_id",
        "seq",
        "timestamp_ns",
        can.base_id("can_id").alias("can_id"),
        can.has_flag("can_id", can.EXTENDED_FLAG).alias("is_extended"),
        can.has_flag("can_id", can.REMOTE_FLAG).alias("is_remote"),
        can.has_flag("can_id", can.ERROR_FLAG).alias("is_error"),
        "dlc",
        "data",
        F.col("can_id").alias("raw_can_id"),
        "reject_reason",
        "outcome",
    )


def write_outcomes(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One write of clean and quarantined rows, split into ``outcome=`` sub-folders."""
    df.write.mode(mode).partitionBy("outcome").parquet(path)


def read_clean(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The clean table of an ingest folder (the ``outcome=clean`` sub-folder),
    read with the schema the outcomes were written with."""
    rows = spark.read.schema(schema).parquet(path).where(F.col("outcome") == CLEAN)
    return rows.drop("reject_reason", "outcome")


def read_quarantine(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path).where(F.col("outcome") == QUARANTINED).drop("outcome")
