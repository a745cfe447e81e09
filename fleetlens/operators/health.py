"""Pipeline health from the onboard metrics log: rates, drops, latency, queue gauges.

The log is long-form: ``metric`` is ``published`` or ``dropped`` (counts over
the past second per stream), ``latency_ns`` (one per fused tick) or ``depth``
(queue gauge).  Reports are rebuilt from these rows rather than from in-process
counters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.time import REPORT_NS, block_of, epoch_micros, floor_div, utc_day
from fleetlens.operators.registry import with_boot_epoch
from fleetlens.operators.rows import distinct_rows
from fleetlens.operators.scans import running_sum, tick_spine

# Frame latency budget: the 99th percentile must stay within 10 ms.
LATENCY_BUDGET_NS = 10_000_000
RATE_STREAMS = ("lidar", "imu", "can", "fused")


def distinct_log(log: DataFrame) -> DataFrame:
    return distinct_rows(log, ("session_id", "seq"))


def _report_buckets(log: DataFrame, every_ns: int) -> tuple[DataFrame, DataFrame]:
    """Rows with ``bucket`` j = floor((ts - session start) / every): a row counts
    in report k (at start + k * every) exactly when j < k."""
    bounds = log.groupBy("session_id").agg(F.min("timestamp_ns").alias("start_ns"), F.max("timestamp_ns").alias("end_ns"))
    rows = log.join(bounds, "session_id")
    return rows.withColumn("bucket", floor_div(F.col("timestamp_ns") - F.col("start_ns"), every_ns)), bounds


def _report_spine(bounds: DataFrame, every_ns: int) -> DataFrame:
    """Reports k = 1.. while start + k * every <= the session's last row."""
    last = floor_div(F.col("end_ns") - F.col("start_ns"), every_ns)
    spine_bounds = bounds.select("session_id", F.lit(1).cast("long").alias("lo"), last.alias("hi")).where("hi >= 1")
    return tick_spine(spine_bounds).withColumnRenamed("tick", "report_no")


def metrics_report(log: DataFrame, every_ns: int = REPORT_NS) -> DataFrame:
    """The five-second onboard report per session: since-start stream rates, fused
    drops, and mean and maximum fusion latency, each over rows before the report."""
    rows, bounds = _report_buckets(distinct_log(log), every_ns)
    value = F.col("value")
    published = {s: F.sum(F.when((F.col("metric") == "published") & (F.col("stream") == s), value)) for s in RATE_STREAMS}
    latency = F.when(F.col("metric") == "latency_ns", value)
    per_bucket = rows.groupBy("session_id", "bucket").agg(
        *[c.alias(f"pub_{s}") for s, c in published.items()],
        F.sum(F.when((F.col("metric") == "dropped") & (F.col("stream") == "fused"), value)).alias("drops"),
        F.sum(latency).alias("lat_sum"),
        F.count(latency).alias("lat_n"),
        F.max(latency).alias("lat_max"),
    )
    spine = _report_spine(bounds, every_ns).withColumn("bucket", F.col("report_no") - 1)
    joined = spine.join(per_bucket, ["session_id", "bucket"], "left")
    upto = Window.partitionBy("session_id").orderBy("report_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = {c: F.sum(c).over(upto) for c in [*[f"pub_{s}" for s in RATE_STREAMS], "drops", "lat_sum", "lat_n"]}
    cum["lat_max"] = F.max("lat_max").over(upto)
    running = joined.select("session_id", "report_no", *[v.alias(k) for k, v in cum.items()])
    uptime = F.col("report_no") * (every_ns / 1e9)
    return running.select(
        "session_id",
        F.col("report_no").cast("int").alias("report_no"),
        uptime.alias("uptime_s"),
        *[(F.coalesce(F.col(f"pub_{s}"), F.lit(0)) / uptime).alias(f"{s}_rate") for s in RATE_STREAMS],
        F.coalesce(F.col("drops"), F.lit(0)).cast("long").alias("drops"),
        F.coalesce(F.col("lat_sum") / F.col("lat_n") / 1000.0, F.lit(0.0)).alias("latency_avg_us"),
        F.coalesce(F.col("lat_max") / 1000.0, F.lit(0.0)).alias("latency_max_us"),
    )


def stream_rates(log: DataFrame, every_ns: int = REPORT_NS) -> DataFrame:
    """Since-start published totals and rates per session, stream and report."""
    rows, bounds = _report_buckets(distinct_log(log), every_ns)
    published = rows.where(F.col("metric") == "published")
    per_bucket = published.groupBy("session_id", "stream", "bucket").agg(F.sum("value").alias("total"))
    streams = published.select("session_id", "stream").distinct()
    spine = _report_spine(bounds, every_ns).join(streams, "session_id").withColumn("bucket", F.col("report_no") - 1)
    joined = spine.join(per_bucket, ["session_id", "stream", "bucket"], "left")
    upto = Window.partitionBy("session_id", "stream").orderBy("report_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total = F.coalesce(F.sum("total").over(upto), F.lit(0)).cast("long")
    return joined.select(
        "session_id", "stream", F.col("report_no").cast("int").alias("report_no"), total.alias("published_total")
    ).withColumn("rate_per_s", F.col("published_total") / (F.col("report_no") * (every_ns / 1e9)))


def latency_stats(log: DataFrame) -> DataFrame:
    """Count, mean and max fusion latency per session in µs; zeros when none."""
    latency = F.when(F.col("metric") == "latency_ns", F.col("value"))
    per_session = distinct_log(log.select("session_id", "seq", "metric", "value")).groupBy("session_id").agg(
        F.count(latency).alias("samples"), F.avg(latency).alias("mean"), F.max(latency).alias("max")
    )
    return per_session.select(
        "session_id",
        "samples",
        F.coalesce(F.col("mean") / 1000.0, F.lit(0.0)).alias("mean_us"),
        F.coalesce(F.col("max") / 1000.0, F.lit(0.0)).alias("max_us"),
    )


def latest_gauges(log: DataFrame) -> DataFrame:
    """Last reported queue depth per session and queue."""
    depths = log.where((F.col("metric") == "depth") & F.col("value").isNotNull())
    depths = distinct_log(depths.select("session_id", "seq", "timestamp_ns", "stream", "value"))
    latest = depths.groupBy("session_id", "stream").agg(
        F.max_by(F.struct("value", "timestamp_ns"), F.struct("timestamp_ns", "seq")).alias("last")
    )
    return latest.select("session_id", "stream", F.col("last.value").alias("depth"), F.col("last.timestamp_ns").alias("as_of_ns"))


def queue_depth_report(log: DataFrame) -> DataFrame:
    """Per session and queue: gauge samples, mean and maximum depth, last depth."""
    depths = log.where((F.col("metric") == "depth") & F.col("value").isNotNull())
    depths = distinct_log(depths.select("session_id", "seq", "timestamp_ns", "stream", "value"))
    return depths.groupBy("session_id", "stream").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("value").alias("mean_depth"),
        F.max("value").alias("max_depth"),
        F.max_by("value", F.struct("timestamp_ns", "seq")).alias("last_depth"),
    )


def latency_values(log: DataFrame) -> DataFrame:
    rows = log.where((F.col("metric") == "latency_ns") & F.col("value").isNotNull())
    return distinct_log(rows.select("session_id", "seq", "value"))


def latency_percentiles(
    log: DataFrame, budget_ns: int = LATENCY_BUDGET_NS, block_ns: int = 1_000_000
) -> DataFrame:
    """Exact min, p50, p95, p99 (interpolated) and max latency per session.

    The values are first reduced to a histogram of distinct values per session,
    and each value's cumulative count is found by a blocked running sum over
    value ranges; no session's values are ever gathered in one place.
    """
    values = latency_values(log)
    hist = values.groupBy("session_id", "value").agg(F.count(F.lit(1)).alias("cnt"))
    hist = hist.withColumn("block", block_of("value", block_ns))
    cum = running_sum(hist, ["session_id"], ["value"], "block", {"upto": "cnt"})
    stats = hist.groupBy("session_id").agg(
        F.sum("cnt").alias("samples"), F.min("value").alias("min_ns"), F.max("value").alias("max_ns")
    )
    levels = (0.5, 0.95, 0.99)
    h = {p: F.lit(p) * (F.col("samples") - 1) for p in levels}
    lo = {p: F.floor(h[p]).cast("long") for p in levels}
    hi = {p: F.ceil(h[p]).cast("long") for p in levels}
    # Each histogram row covers 0-based ranks [upto - cnt, upto); it meets its
    # session's single stats row and keeps the wanted ranks inside that range,
    # so every wanted rank is found exactly once and nothing is paired up.
    wanted = stats.select(
        "session_id", F.array_distinct(F.array(*[r[p] for p in levels for r in (lo, hi)])).alias("ranks")
    )
    located = (
        cum.join(wanted, "session_id")
        .select(
            "session_id",
            "value",
            F.filter("ranks", lambda r: (r >= F.col("upto") - F.col("cnt")) & (r < F.col("upto"))).alias("hits"),
        )
        .where(F.size("hits") > 0)
        .select("session_id", F.explode(F.transform("hits", lambda r: F.struct(r.alias("rank"), F.col("value").alias("value")))).alias("at"))
        .groupBy("session_id")
        .agg(F.map_from_entries(F.collect_list("at")).alias("at"))
    )
    out = stats.join(located, "session_id")
    cols = []
    for p in levels:
        v_lo = F.element_at(F.col("at"), lo[p]).cast("double")
        v_hi = F.element_at(F.col("at"), hi[p]).cast("double")
        cols.append((v_lo + (v_hi - v_lo) * (h[p] - lo[p])).alias(f"p{int(p * 100)}_ns"))
    result = out.select("session_id", "samples", "min_ns", *cols, "max_ns")
    return result.withColumn("p99_in_budget", F.col("p99_ns") <= budget_ns)


def approx_latency_percentiles(log: DataFrame, budget_ns: int = LATENCY_BUDGET_NS, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based p50, p95 and p99 per session (rank error about 1 / accuracy)."""
    values = latency_values(log)
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    agg = values.groupBy("session_id").agg(F.count(F.lit(1)).alias("samples"), q.alias("q"))
    return agg.select(
        "session_id",
        "samples",
        F.col("q")[0].alias("p50_ns"),
        F.col("q")[1].alias("p95_ns"),
        F.col("q")[2].alias("p99_ns"),
    ).withColumn("p99_in_budget", F.col("p99_ns") <= budget_ns)


def delivery_summary(log: DataFrame, fused: DataFrame) -> DataFrame:
    """Per-session totals at shutdown: published and dropped by stream, files and rows delivered."""
    value = F.col("value")

    def total(stream: str, metric: str):
        return F.coalesce(
            F.sum(F.when((F.col("stream") == stream) & (F.col("metric") == metric), value)), F.lit(0)
        ).cast("long")

    counters = distinct_log(log.select("session_id", "seq", "stream", "metric", "value")).groupBy("session_id").agg(
        total("lidar", "published").alias("lidar_published"),
        total("lidar", "dropped").alias("lidar_dropped"),
        total("imu", "published").alias("imu_published"),
        total("imu", "dropped").alias("imu_dropped"),
        total("fused", "published").alias("fused_published"),
    )
    per_file = (
        fused.select("session_id", "source_file", "timestamp_ns")
        .dropDuplicates()
        .groupBy("session_id", "source_file")
        .agg(F.count(F.lit(1)).alias("ticks"))
    )
    files = per_file.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("files_written"), F.count_if(F.col("ticks") == 1).alias("one_row_files")
    )
    rows = fused.select("session_id", "timestamp_ns").dropDuplicates().groupBy("session_id").agg(
        F.count(F.lit(1)).alias("rows_written")
    )
    delivered = files.join(rows, "session_id")
    joined = counters.join(delivered, "session_id", "full")
    zero = F.lit(0).cast("long")
    return joined.select(
        "session_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("lidar_published", "lidar_dropped", "imu_published", "imu_dropped", "fused_published")],
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("files_written", "rows_written", "one_row_files")],
    )


def fleet_drop_rate_daily(log: DataFrame, reports: DataFrame) -> DataFrame:
    """Published and dropped totals and drop ratio per vehicle, UTC day and stream."""
    counts = log.where(F.col("metric").isin("published", "dropped") & F.col("value").isNotNull())
    counts = distinct_log(counts.select("session_id", "vehicle_id", "seq", "timestamp_ns", "stream", "metric", "value"))
    timed = with_boot_epoch(counts, reports, unknown_as_zero=False)
    daily = timed.withColumn("day", utc_day(epoch_micros("boot_epoch_ns")))
    agg = daily.groupBy("vehicle_id", "day", "stream").agg(
        F.coalesce(F.sum(F.when(F.col("metric") == "published", F.col("value"))), F.lit(0)).cast("long").alias("published"),
        F.coalesce(F.sum(F.when(F.col("metric") == "dropped", F.col("value"))), F.lit(0)).cast("long").alias("dropped"),
    )
    both = F.col("published") + F.col("dropped")
    return agg.withColumn("drop_ratio", F.when(both != 0, F.col("dropped") / both))


def firmware_version(firmware: str = "firmware") -> Column:
    """Release name without build suffix, outer spaces and upper case."""
    return F.lower(F.trim(F.substring_index(firmware, "+", 1)))


def firmware_health_report(log: DataFrame, reports: DataFrame, budget_ns: int = LATENCY_BUDGET_NS) -> DataFrame:
    """Fusion latency and dropped fused rows by the firmware version that sessions ran.

    A session's version is that of its latest report that names one, else ``unknown``.
    The log is reduced to one row per session before it meets the reports.
    """
    value = F.col("value")
    latency = F.when(F.col("metric") == "latency_ns", value)

    def fused_total(metric: str) -> Column:
        return F.coalesce(F.sum(F.when((F.col("stream") == "fused") & (F.col("metric") == metric), value)), F.lit(0))

    per_session = distinct_log(log.select("session_id", "seq", "stream", "metric", "value")).groupBy("session_id").agg(
        F.count(latency).alias("latency_samples"),
        F.sum(latency).alias("latency_ns"),
        F.max(latency).alias("max_ns"),
        F.count_if(latency > budget_ns).alias("over_budget"),
        fused_total("published").alias("published"),
        fused_total("dropped").alias("dropped"),
    )
    named = reports.where("firmware is not null").select("session_id", "reported_at", firmware_version().alias("version"))
    versions = named.groupBy("session_id").agg(F.max_by("version", F.struct("reported_at", "version")).alias("version"))
    known = per_session.join(versions, "session_id", "left").withColumn("version", F.coalesce("version", F.lit("unknown")))
    totals = known.groupBy("version").agg(
        F.count("*").alias("sessions"),
        F.sum("latency_samples").alias("latency_samples"),
        (F.sum(F.col("latency_ns").cast("double")) / F.nullif(F.sum("latency_samples"), F.lit(0)) / 1000).alias("mean_latency_us"),
        (F.max("max_ns") / 1000).alias("max_latency_us"),
        *[F.sum(c).alias(c) for c in ("over_budget", "published", "dropped")],
    )
    both = F.col("published") + F.col("dropped")
    return totals.withColumn("drop_ratio", F.when(both != 0, F.col("dropped") / both))
