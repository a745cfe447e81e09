"""Gyro noise over averaging times (Allan deviation) while a vehicle stands still."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.time import NS_PER_S
from fleetlens.operators.calibration import samples_at_rest
from fleetlens.operators.scans import previous_value, running_sum
from fleetlens.sources.tables import write_and_read

# Samples of a run follow each other within this time.
LONGEST_GAP_NS = 10_000_000
# Windows of up to 2 x 2^SHORT_LEVELS samples are found in blocks of this many samples,
# to which the start of the next block is added; longer ones are found by strides.
SHORT_LEVELS = 10
BLOCK_SAMPLES = 65_536

SUMS = ("sx", "sy", "sz")


def runs_at_rest(samples: DataFrame) -> DataFrame:
    """Samples at standstill with their ``run``, place ``k`` among all of them in the
    session, ``gap_ns`` to the one before in the run, and running sums of the rates.

    The place and sums before the first sample of a run are an extra row without a gap.
    """
    marked = samples.withColumn("still", F.coalesce("still", F.lit(False)))
    before = previous_value(marked, ["session_id"], ["timestamp_ns", "seq"], "block", {"after_still": "still", "last_ns": "timestamp_ns"})
    gap = F.col("timestamp_ns") - F.col("last_ns")
    still = before.where("still").withColumn("gap_ns", F.when(F.col("after_still") & (gap <= LONGEST_GAP_NS), gap))
    still = still.withColumns({"starts": F.col("gap_ns").isNull().cast("long"), "one": F.lit(1).cast("long")})
    still = still.withColumns({f"rate_{a}": F.col(f"gyro_{a}").cast("double") for a in "xyz"})
    placed = running_sum(still, ["session_id"], ["timestamp_ns", "seq"], "block", {"run": "starts", "k": "one", **{f"s{a}": f"rate_{a}" for a in "xyz"}})
    own = F.struct("k", "gap_ns", *SUMS)
    start = F.struct((F.col("k") - 1).alias("k"), F.lit(None).cast("long").alias("gap_ns"), *[(F.col(f"s{a}") - F.col(f"rate_{a}")).alias(f"s{a}") for a in "xyz"])
    rows = F.explode(F.when(F.col("gap_ns").isNull(), F.array(start, own)).otherwise(F.array(own)))
    return placed.select("session_id", "run", rows.alias("r")).select("session_id", "run", "r.*")


def _squares(level: Column, ahead: int, further: int, window: Window) -> Column:
    """Squared difference of the means of two neighbouring stretches of ``level`` samples,
    the second starting ``ahead`` rows on; null where the run ends before."""
    diffs = [(F.lead(s, further).over(window) - 2 * F.lead(s, ahead).over(window) + F.col(s)) / level for s in SUMS]
    return F.struct(level.cast("long").alias("m"), *[(d * d).alias(s) for s, d in zip(SUMS, diffs)])


def allan_deviation(imu: DataFrame, frames: DataFrame, work_dir: str, short_levels: int = SHORT_LEVELS, block: int = BLOCK_SAMPLES) -> DataFrame:
    """Allan deviation of each session's rotation rates over m = 1, 2, 4, ... samples.

    Counts every pair of neighbouring stretches of m samples inside a run at standstill,
    overlaps included.  Means come from running sums: short stretches look ahead within
    blocks of a run; for a long one, only every m-th sum matters, so the sums are dealt by
    their place modulo m.  No task so needs a whole run, however long a vehicle stood.
    The running sums are written to ``work_dir``, as they are read four times.
    """
    longest_short = 1 << short_levels
    if 2 * longest_short > block:
        raise ValueError("a block must hold the longest of the short windows")
    sums = write_and_read(runs_at_rest(samples_at_rest(imu, frames)), f"{work_dir}/sums")
    own = F.floor(F.col("k") / block)
    reaches_back = (F.col("k") % block < 2 * longest_short) & (F.col("k") >= block)
    parts = F.when(reaches_back, F.array(own, own - 1)).otherwise(F.array(own))
    blocks = sums.withColumn("own", own).withColumn("part", F.explode(parts))
    along = Window.partitionBy("session_id", "run", "part").orderBy("k")
    short = blocks.select(
        "session_id", (F.col("part") == F.col("own")).alias("inside"),
        F.array(*[_squares(F.lit(1 << e), 1 << e, 2 << e, along) for e in range(short_levels + 1)]).alias("levels"),
    )
    short = short.where("inside").select("session_id", F.explode("levels").alias("d"))

    lengths = sums.groupBy("session_id", "run").agg(F.min("k").alias("lo"), F.max("k").alias("hi")).where(F.col("hi") - F.col("lo") >= 4 * longest_short)
    # One row per block of a long run, so that the join splits a run as the windows do.
    spans = lengths.select("session_id", "run", (F.col("hi") - F.col("lo")).alias("n"), F.explode(F.sequence(F.floor(F.col("lo") / block), F.floor(F.col("hi") / block))).alias("own"))
    # The last level has the greatest power of two up to half the run's length.
    levels = F.transform(F.sequence(F.lit(short_levels + 1), F.length(F.bin("n")) - 2), lambda e: F.pow(F.lit(2), e).cast("long"))
    strided = sums.withColumn("own", own).join(spans, ["session_id", "run", "own"]).withColumn("m", F.explode(levels))
    across = Window.partitionBy("session_id", "run", "m", F.col("k") % F.col("m")).orderBy("k")
    long = strided.select("session_id", _squares(F.col("m"), 1, 2, across).alias("d"))

    by_level = short.unionByName(long).where("d.sx is not null").groupBy("session_id", F.col("d.m").alias("m")).agg(
        F.count("*").alias("windows"), *[F.sqrt(F.avg(f"d.s{a}") / 2).alias(f"adev_{a}") for a in "xyz"]
    )
    spacing = sums.groupBy("session_id").agg((F.avg("gap_ns") / NS_PER_S).alias("spacing_s"))
    return by_level.join(spacing, "session_id").select(
        "session_id", "m", "windows", (F.col("m") * F.col("spacing_s")).alias("tau_s"), "adev_x", "adev_y", "adev_z"
    )
