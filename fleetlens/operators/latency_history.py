"""Fusion latency over long times: small daily summaries, and lasting shifts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.time import block_of, epoch_micros, floor_div, utc_day
from fleetlens.operators.health import LATENCY_BUDGET_NS, distinct_log
from fleetlens.operators.registry import with_boot_epoch
from fleetlens.operators.scans import running_sum

# Size of a day's quantile sketch: ranks are off by well under 1 %, merged or not.
SKETCH_K = 800
PERCENTILES = {"p50_ns": 0.5, "p95_ns": 0.95, "p99_ns": 0.99}
# Blocks of the scans over values and over wall time.
VALUE_BLOCK_NS = 1_000_000
TIME_BLOCK_NS = 600_000_000_000


def timed_latencies(log: DataFrame, reports: DataFrame) -> DataFrame:
    """Distinct latency values with their session's ``boot_epoch_ns``; sessions without a clock are left out."""
    rows = log.where((F.col("metric") == "latency_ns") & F.col("value").isNotNull())
    values = distinct_log(rows.select("session_id", "vehicle_id", "seq", "timestamp_ns", "value"))
    return with_boot_epoch(values, reports, unknown_as_zero=False)


def daily_latency(log: DataFrame, reports: DataFrame, budget_ns: int = LATENCY_BUDGET_NS) -> DataFrame:
    """One small row per UTC day: count, maximum, values over the budget and a quantile sketch."""
    timed = timed_latencies(log, reports).select(utc_day(epoch_micros("boot_epoch_ns")).alias("day"), "value")
    return timed.groupBy("day").agg(
        F.count(F.lit(1)).alias("samples"),
        F.max("value").alias("max_ns"),
        F.count_if(F.col("value") > budget_ns).alias("over_budget"),
        F.kll_sketch_agg_bigint("value", SKETCH_K).alias("sketch"),
    )


def latency_by_period(days: DataFrame) -> DataFrame:
    """Latency percentiles by day, week (from Monday) and month, from :func:`daily_latency` rows.

    A day may have several rows, one for each upload.  Percentiles are values that occur,
    within 1 % of their rank; the other figures are exact.
    """
    day = F.col("day")
    starts = {"day": day, "week": F.trunc("day", "week"), "month": F.trunc("day", "month")}
    periods = F.explode(F.array(*[F.struct(F.lit(name).alias("period"), first.alias("first_day")) for name, first in starts.items()]))
    merged = days.select(periods.alias("p"), "*").groupBy("p.period", "p.first_day").agg(
        F.sum("samples").alias("samples"),
        F.max("max_ns").alias("max_ns"),
        F.sum("over_budget").alias("over_budget"),
        F.kll_merge_agg_bigint("sketch", SKETCH_K).alias("sketch"),
    )
    quantiles = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)).alias(name) for name, p in PERCENTILES.items()]
    return merged.select("period", "first_day", "samples", *quantiles, "max_ns", "over_budget")


def latency_shift(log: DataFrame, reports: DataFrame) -> DataFrame:
    """Per vehicle, the moment that best separates lower from higher latencies.

    For each split of a vehicle's values in time, ``U`` counts the pairs across it whose
    later value is greater, minus those where it is smaller; the split with the largest
    ``|U|`` is the shift.  Single spikes hardly matter, as only ranks count.  With ranks
    from a histogram, ``U`` is a running sum, so a vehicle's values are scanned in blocks.
    """
    wall = F.col("boot_epoch_ns") + F.col("timestamp_ns")
    rows = timed_latencies(log, reports).withColumn("wall_ns", wall).withColumn("time_block", block_of("wall_ns", TIME_BLOCK_NS))
    counts = rows.groupBy("vehicle_id", "value").agg(F.count(F.lit(1)).alias("n")).withColumn("value_block", block_of("value", VALUE_BLOCK_NS))
    upto = running_sum(counts, ["vehicle_id"], ["value"], "value_block", {"upto": "n"})
    # Values above minus values below, for each value.
    totals = counts.groupBy("vehicle_id").agg(F.sum("n").alias("samples"), F.sum(F.col("n") * F.col("value")).alias("total"))
    ranked = upto.join(totals, "vehicle_id")
    higher = (F.col("samples") - F.col("upto")) - (F.col("upto") - F.col("n"))
    ranked = ranked.select("vehicle_id", "value", "samples", "total", higher.alias("higher"))
    placed = rows.join(ranked, ["vehicle_id", "value"]).withColumn("one", F.lit(1))
    order = ["wall_ns", "session_id", "seq"]
    summed = running_sum(placed, ["vehicle_id"], order, "time_block", {"before": "one", "u": "higher", "sum_before": "value"})
    best = F.max_by(F.struct("before", "u", "sum_before", "samples", "total"), F.struct(F.abs("u"), -F.col("before")))
    splits = summed.where("before < samples").groupBy("vehicle_id").agg(best.alias("b")).select("vehicle_id", "b.*")
    first_after = summed.select("vehicle_id", (F.col("before") - 1).alias("before"), "wall_ns")
    after = F.col("samples") - F.col("before")
    return splits.join(first_after, ["vehicle_id", "before"]).select(
        "vehicle_id",
        "samples",
        "before",
        F.timestamp_micros(floor_div("wall_ns", 1000)).alias("shifted_at"),
        (F.col("u") / (F.col("before") * after)).alias("strength"),
        (F.col("sum_before") / F.col("before") / 1000).alias("mean_before_us"),
        ((F.col("total") - F.col("sum_before")) / after / 1000).alias("mean_after_us"),
    )
