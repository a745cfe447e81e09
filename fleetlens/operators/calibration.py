"""Reading sensors against each other: gyro bias at standstill, unknown CAN signals,
obstacle maps, and uploaded fused rows against recomputed ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import can
from fleetlens.functions.geometry import SECTOR_Z_MAX, SECTOR_Z_MIN, finite, is_no_return
from fleetlens.functions.quaternion import yaw
from fleetlens.functions.time import NS_PER_S, TICK_NS, block_of, floor_div, tick_of
from fleetlens.operators.fusion import FUSED_TYPES, fused_values
from fleetlens.operators.obd import decode_obd
from fleetlens.operators.rows import distinct_rows
from fleetlens.operators.scans import fill_forward, previous_value, tick_spine
from fleetlens.operators.ticks import ticked_distinct

# Blocks of the ordered scans within a session: a minute, or a second for LiDAR.
SCAN_BLOCK_NS = 60 * NS_PER_S
# Identifiers reserved for diagnostic requests and responses.
DIAGNOSTIC_IDS = (0x7DF, 0x7EF)
# Clock offsets: the largest lag looked at, the pairs that it needs, how close correlations
# tie, and the ticks of a block in which speeds are held and values paired.
MOST_LAG_TICKS = 20
LEAST_PAIRS = 20
TIED = 1e-6
BLOCK_TICKS = 6000


def _is_speed_response() -> Column:
    """Needs ``mode`` and ``pid`` (see ``can.obd_fields``)."""
    return can.is_positive_response() & (F.col("pid") == can.PID_SPEED)


def samples_at_rest(imu: DataFrame, frames: DataFrame, block_ns: int = SCAN_BLOCK_NS) -> DataFrame:
    """Distinct IMU samples of finite rotation rate, and whether the vehicle stood ``still``.

    It did when the speed responses around a sample, the last one at or before its time and
    the first one after it, both read zero; ``still`` is null before the first response.
    """
    speeds = can.obd_fields(frames).where(_is_speed_response()).select(
        "session_id", "seq", "timestamp_ns", F.col("a").alias("speed")
    )
    backward = distinct_rows(speeds, ("session_id", "seq")).select(
        "*", (-F.col("timestamp_ns")).alias("before_ns"), (-F.col("seq")).alias("before_seq"), block_of(-F.col("timestamp_ns"), block_ns).alias("block")
    )
    paired = previous_value(backward, ["session_id"], ["before_ns", "before_seq"], "block", {"next_speed": "speed"})
    still = (F.col("speed") == 0) & F.coalesce(F.col("next_speed") == 0, F.lit(False))
    marks = paired.select("session_id", "timestamp_ns", F.lit(0).alias("kind"), "seq", still.alias("still"))
    rates = [f"gyro_{a}" for a in "xyz"]
    usable = imu.where(finite("gyro_x") & finite("gyro_y") & finite("gyro_z"))
    samples = distinct_rows(usable.select("session_id", "vehicle_id", "seq", "timestamp_ns", *rates), ("session_id", "seq"))
    stacked = marks.unionByName(samples.withColumn("kind", F.lit(1)), allowMissingColumns=True)
    stacked = stacked.withColumn("block", block_of("timestamp_ns", block_ns))
    known = fill_forward(stacked, ["session_id"], ["timestamp_ns", "kind", "seq"], "block", {"still": "still"})
    return known.where("kind = 1").select("session_id", "vehicle_id", "seq", "timestamp_ns", "block", *rates, "still")


def gyro_bias(imu: DataFrame, frames: DataFrame, block_ns: int = SCAN_BLOCK_NS) -> DataFrame:
    """Mean rotation rate per vehicle over samples taken while it stood still.

    Samples without a speed response on either side and samples with a non-finite rate
    are left out.
    """
    rates = [f"gyro_{a}" for a in "xyz"]
    per_session = samples_at_rest(imu, frames, block_ns).where("still").groupBy("vehicle_id", "session_id").agg(
        F.count("*").alias("samples"), *[F.sum(F.col(c).cast("double")).alias(c) for c in rates]
    )
    return per_session.groupBy("vehicle_id").agg(
        F.count("*").alias("sessions"),
        F.sum("samples").alias("samples"),
        *[(F.sum(f"gyro_{a}") / F.sum("samples")).alias(f"bias_{a}") for a in "xyz"],
    )


def can_signal_search(frames: DataFrame, block_ns: int = SCAN_BLOCK_NS) -> DataFrame:
    """Correlation of every payload byte of every broadcast identifier with the speed.

    Each frame is held against its session's last speed response.  Sums are exact
    integers, so the result does not depend on the order of rows, and a constant byte
    or speed has no correlation (null) instead of a rounding error.
    """
    fields = can.obd_fields(frames.select("session_id", "vehicle_id", "seq", "timestamp_ns", "can_id", "dlc", "data"))
    flagged = can.has_flag("can_id", can.REMOTE_FLAG) | can.has_flag("can_id", can.ERROR_FLAG)
    broadcast = ~flagged & ~can.base_id("can_id").between(*DIAGNOSTIC_IDS)
    kept = fields.withColumn("speed", F.when(_is_speed_response(), F.col("a"))).where(broadcast | F.col("speed").isNotNull())
    rows = distinct_rows(kept.drop("mode", "pid", "a", "b"), ("session_id", "seq")).withColumn("block", block_of("timestamp_ns", block_ns))
    held = fill_forward(rows, ["session_id"], ["timestamp_ns", "seq"], "block", {"held": "speed"})
    last = F.least(F.col("dlc"), F.length("data")) - 1
    candidates = held.where(F.col("speed").isNull() & F.col("held").isNotNull() & (last >= 0))
    payload = candidates.select(
        "vehicle_id", can.base_id("can_id").alias("can_id"), "data", F.col("held").cast("long").alias("y"),
        F.explode(F.sequence(F.lit(0), last)).alias("byte_no"),
    )
    value = F.conv(F.hex(F.expr("substring(data, byte_no + 1, 1)")), 16, 10).cast("long")
    bytes_ = payload.select("vehicle_id", "can_id", F.col("byte_no").cast("int").alias("byte_no"), value.alias("x"), "y")
    x, y = F.col("x"), F.col("y")
    products = {"sx": x, "sy": y, "sxx": x * x, "syy": y * y, "sxy": x * y}
    sums = bytes_.groupBy("vehicle_id", "can_id", "byte_no").agg(
        F.count("*").alias("frames"), *[F.sum(v).cast("decimal(19,0)").alias(k) for k, v in products.items()]
    )

    def spread(both: str, a: str, b: str) -> Column:
        return (F.col("frames").cast("decimal(19,0)") * F.col(both) - F.col(a) * F.col(b)).cast("double")

    vx, vy = spread("sxx", "sx", "sx"), spread("syy", "sy", "sy")
    correlation = F.when((vx > 0) & (vy > 0), spread("sxy", "sx", "sy") / F.sqrt(vx) / F.sqrt(vy))
    return sums.select("vehicle_id", "can_id", "byte_no", "frames", correlation.alias("correlation"))


def obstacle_map(lidar: DataFrame, fused: DataFrame, block_ns: int = NS_PER_S) -> DataFrame:
    """Obstacle points per one-metre cell of each session's ground plane.

    A point is placed by the first fused pose at or after its time; points after the
    last pose are left out, as are points whose pose is not finite.
    """
    x, y, z = F.col("x"), F.col("y"), F.col("z")
    obstacle = finite("x") & finite("y") & (z > SECTOR_Z_MIN) & (z < SECTOR_Z_MAX) & ~is_no_return()
    points = distinct_rows(lidar.where(obstacle).select("session_id", "seq", "timestamp_ns", "x", "y"), ("session_id", "seq"))
    heading = yaw(*[F.col(f"q{c}").cast("double") for c in "wxyz"])
    pose = F.struct(F.col("timestamp_ns").alias("at"), "pos_x", "pos_y", F.cos(heading).alias("c"), F.sin(heading).alias("s"))
    rows = distinct_rows(fused.select("session_id", "timestamp_ns", "qw", "qx", "qy", "qz", "pos_x", "pos_y"), ("session_id", "timestamp_ns"))
    poses = rows.select("session_id", "timestamp_ns", F.lit(1).alias("kind"), pose.alias("pose"))
    stacked = points.drop("seq").withColumn("kind", F.lit(0)).unionByName(poses, allowMissingColumns=True)
    stacked = stacked.withColumn("block", block_of("timestamp_ns", block_ns))
    placed = fill_forward(stacked, ["session_id"], ["timestamp_ns", "kind"], "block", {"pose": "pose"}, descending=True)
    cells = placed.where("kind = 0 and pose is not null").select(
        "session_id",
        F.col("pose.at").alias("at"),
        (F.col("pose.pos_x") + x * F.col("pose.c") - y * F.col("pose.s")).alias("map_x"),
        (F.col("pose.pos_y") + x * F.col("pose.s") + y * F.col("pose.c")).alias("map_y"),
    ).where(finite("map_x") & finite("map_y"))
    cell = [F.floor("map_x").alias("cell_x"), F.floor("map_y").alias("cell_y")]
    per_pose = cells.groupBy("session_id", *cell, "at").agg(F.count("*").alias("points"))
    return per_pose.groupBy("session_id", "cell_x", "cell_y").agg(F.sum("points").alias("points"), F.count("*").alias("poses"))


def fused_deviation(uploaded: DataFrame, imu: DataFrame, lidar: DataFrame, frames: DataFrame, tick_ns: int = TICK_NS) -> DataFrame:
    """Per session, the mean absolute difference of every fused column between uploaded
    rows and rows recomputed from the raw clips.

    A row belongs to the tick that ends at or just before its time.  Differences that
    are not finite are ignored; a column without any other is null.
    """
    own = distinct_rows(uploaded.select("session_id", "timestamp_ns", *FUSED_TYPES), ("session_id", "timestamp_ns"))
    own = own.withColumn("tick_end", floor_div("timestamp_ns", tick_ns) * tick_ns)
    again = fused_values(imu, lidar, frames, tick_ns=tick_ns).select(
        "session_id", F.col("timestamp_ns").alias("tick_end"), F.lit(True).alias("found"), *[F.col(c).alias(f"re_{c}") for c in FUSED_TYPES]
    )
    both = own.join(again, ["session_id", "tick_end"], "left")
    off = {c: F.abs(F.col(c).cast("double") - F.col(f"re_{c}")) for c in FUSED_TYPES}
    return both.groupBy("session_id").agg(
        F.count("*").alias("uploaded"), F.count("found").alias("compared"), *[F.avg(F.when(finite(d), d)).alias(c) for c, d in off.items()]
    )


def clock_offsets(imu: DataFrame, frames: DataFrame, fused: DataFrame, most: int = MOST_LAG_TICKS, tick_ns: int = TICK_NS) -> DataFrame:
    """By how many ticks fused rotation rate and speed lag behind the raw sensors.

    For every lag within ``most`` ticks either way, raw values are correlated with the fused
    ones that many ticks later; the lag of the greatest correlation wins (on ties the
    nearest to 0, then the negative one).  Lags with fewer than 20 pairs or a constant
    side do not count.
    """
    keys = ["session_id", "tick"]
    rows = distinct_rows(fused.select("session_id", "timestamp_ns", "omega_z", "speed_mps"), ("session_id", "timestamp_ns"))
    means = rows.groupBy("session_id", (tick_of("timestamp_ns", tick_ns) - 1).alias("tick")).agg(
        F.avg(F.col("omega_z").cast("double")).alias("gyro"),
        F.avg(F.when(F.col("speed_mps") > 0, F.col("speed_mps").cast("double"))).alias("speed"),
    )
    samples = ticked_distinct(imu, ["session_id", "seq", "timestamp_ns", "gyro_z"], tick_ns).where(finite("gyro_z"))
    gyro = samples.groupBy(*keys).agg(F.avg(F.col("gyro_z").cast("double")).alias("raw")).withColumn("signal", F.lit("gyro"))
    speeds = decode_obd(frames).where(F.col("speed_mps") > 0).withColumn("tick", tick_of("timestamp_ns", tick_ns))
    heard = speeds.groupBy(*keys).agg(F.max_by("speed_mps", F.struct("timestamp_ns", "seq")).alias("heard"))
    bounds = means.groupBy("session_id").agg((F.min("tick") - most).alias("lo"), (F.max("tick") + most).alias("hi"))
    every = tick_spine(bounds).unionByName(heard, allowMissingColumns=True).groupBy(*keys).agg(F.max("heard").alias("heard"))
    held = fill_forward(every.withColumn("block", block_of("tick", BLOCK_TICKS)), ["session_id"], ["tick"], "block", {"raw": "heard"})
    raw = gyro.unionByName(held.where("raw is not null").select(*keys, "raw", F.lit("speed").alias("signal")))
    values = F.explode(F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).alias("value")) for s in ("gyro", "speed")]))
    later = means.select(*keys, values.alias("v")).where("v.value is not null").select(*keys, "v.*")
    # Raw values near the border of a block of ticks go to each block whose fused values they meet.
    reached = F.explode(F.sequence(*[block_of(F.col("tick") + far, BLOCK_TICKS) for far in (-most, most)]))
    both = later.withColumn("block", block_of("tick", BLOCK_TICKS)).unionByName(raw.withColumn("block", reached), allowMissingColumns=True)
    around = Window.partitionBy("session_id", "signal", "block").orderBy("tick").rangeBetween(-most, most)
    near = F.collect_list(F.when(F.col("raw").isNotNull(), F.struct("tick", "raw"))).over(around)
    met = both.where("session_id is not null and tick is not null").withColumn("near", near).where("value is not null")
    pairs = met.select("session_id", "signal", "tick", "value", F.explode("near").alias("r")).select(
        "session_id", "signal", "value", "r.raw", (F.col("tick") - F.col("r.tick")).cast("int").alias("lag")
    )
    by_lag = pairs.groupBy("session_id", "signal", "lag").agg(
        F.covar_pop("raw", "value").alias("common"),
        (F.stddev_pop("raw") * F.stddev_pop("value")).alias("spread"),
        F.count(F.lit(1)).alias("n"),
        ((F.min("raw") < F.max("raw")) & (F.min("value") < F.max("value"))).alias("varies"),
    )
    by_lag = by_lag.where((F.col("n") >= LEAST_PAIRS) & F.col("varies")).withColumn("r", F.try_divide("common", "spread"))
    found = by_lag.groupBy("session_id", "signal").agg(
        F.max("r").alias("top"), F.collect_list(F.struct(F.abs("lag").alias("far"), "lag", "r")).alias("lags")
    )
    best = F.array_min(F.filter("lags", lambda x: x["r"] >= F.col("top") - TIED))
    return found.select("session_id", "signal", best["lag"].cast("int").alias("lag_ticks"), best["r"].alias("correlation"))
