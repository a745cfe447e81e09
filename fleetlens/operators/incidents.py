"""Raw sensor rows recorded around sudden accelerations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geometry import finite
from fleetlens.functions.time import NS_PER_S, floor_div
from fleetlens.operators.motion import SUDDEN_ACCELERATION, acceleration_episodes
from fleetlens.operators.rows import distinct_rows

KEYS = ("session_id", "vehicle_id", "seq", "timestamp_ns")


def incident_recordings(
    fused: DataFrame, sensors: Mapping[str, DataFrame], threshold: float = SUDDEN_ACCELERATION, around_ns: int = NS_PER_S
) -> DataFrame:
    """Every sensor row from ``around_ns`` before to ``around_ns`` after each incident.

    An incident is an episode of horizontal acceleration above ``threshold``.  ``stream``
    names the sensor; the struct column of that name holds the row's values, the others
    are null.  Rows that two incidents share stand in both.
    """
    known = [F.when(finite(c), F.col(c)).otherwise(F.lit(float("nan"))).alias(c) for c in ("lin_accel_x", "lin_accel_y")]
    episodes = acceleration_episodes(fused.select("session_id", "timestamp_ns", *known), threshold)
    first, last = F.col("start_ns") - around_ns, F.col("end_ns") + around_ns
    # Each second of an incident meets the rows of that second alone.
    seconds = F.explode(F.sequence(floor_div(first, NS_PER_S), floor_div(last, NS_PER_S))).alias("second")
    wanted = episodes.select("session_id", "start_ns", "end_ns", "peak", seconds)
    rows = None
    for name, sensor in sensors.items():
        values = F.struct(*[c for c in sensor.columns if c not in KEYS]).alias(name)
        part = distinct_rows(sensor, ("session_id", "seq")).select("session_id", "seq", "timestamp_ns", F.lit(name).alias("stream"), values)
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    found = rows.withColumn("second", floor_div("timestamp_ns", NS_PER_S)).join(wanted, ["session_id", "second"])
    return found.where(F.col("timestamp_ns").between(first, last)).select(
        "session_id", "start_ns", "end_ns", "peak", "stream", "seq", "timestamp_ns", *sensors
    )
