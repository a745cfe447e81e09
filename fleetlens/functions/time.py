"""Tick, frame and wall-clock arithmetic on nanosecond counters.

Timestamps are nanoseconds since the unit booted (``timestamp_ns``).  Spark
timestamps hold microseconds, so the long stays authoritative and all bucketing
is done with exact integer arithmetic: ``/`` would go through a double and lose
digits on epoch nanoseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Onboard fusion period, LiDAR frame length, export rotation period and the
# five-second metrics report interval, in nanoseconds.
TICK_NS = 10_000_000
FRAME_NS = 100_000_000
PERIOD_NS = 60_000_000_000
REPORT_NS = 5_000_000_000
NS_PER_S = 1_000_000_000
MICROS_PER_DAY = 86_400_000_000


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: Column | str, n: int) -> Column:
    """Exact floor(c / n) for a long column and a positive integer n."""
    c = col(c)
    return F.call_function("div", c - F.pmod(c, F.lit(n)), F.lit(n))


def tick_of(ts: Column | str = "timestamp_ns", tick_ns: int = TICK_NS) -> Column:
    """Index of the half-open tick ``[k * tick_ns, (k + 1) * tick_ns)``."""
    return floor_div(ts, tick_ns)


def frame_of(ts: Column | str = "timestamp_ns", frame_ns: int = FRAME_NS) -> Column:
    return floor_div(ts, frame_ns)


def epoch_micros(boot_epoch_ns: Column | str, ts: Column | str = "timestamp_ns") -> Column:
    """Wall-clock microseconds since 1970: floor((boot epoch + ts) / 1000)."""
    return floor_div(col(boot_epoch_ns) + col(ts), 1000)


def event_time(boot_epoch_ns: Column | str, ts: Column | str = "timestamp_ns") -> Column:
    """Wall-clock event time (UTC timestamp) of a since-boot counter."""
    return F.timestamp_micros(epoch_micros(boot_epoch_ns, ts))


def utc_day(micros: Column) -> Column:
    """UTC calendar date of epoch microseconds, independent of the session time zone."""
    return F.date_from_unix_date(floor_div(micros, MICROS_PER_DAY).cast("int"))


def block_of(c: Column | str, n: int) -> Column:
    """Scan block of an order value: ``floor(c / n)``, never null.

    Being non-nullable, it adds no inferred null filter when a scan joins its
    per-block carry back, so both sides of that join share one shuffle.
    """
    return F.coalesce(floor_div(c, n), F.lit(0).cast("long"))
