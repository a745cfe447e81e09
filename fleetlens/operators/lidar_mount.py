"""Mounting height and tilt of a LiDAR from the ground plane in its points."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.geometry import SECTOR_Z_MIN, finite
from fleetlens.operators.rows import distinct_rows
from fleetlens.sources.tables import write_and_read

# Points this far above or below the plane, in metres, belong to it.
NEAR_PLANE_M = 0.2
LEAST_POINTS = 100
MOST_FITS = 20
# Points stand on one line when their correlation is within this of 1 (or one axis is constant).
ON_A_LINE = 1e-12
# Heights are sorted in slices this thin; all below the last one share a slice.
SLICES_PER_M = 10_000
LOWEST_M = -100


def median_height(points: DataFrame) -> DataFrame:
    """Median ``z`` per session: the mean of the middle two for an even number.

    Counts per slice of height tell in which slices the middle points lie, so only those
    slices are sorted.
    """
    sliced = points.select("session_id", "z", F.floor(F.greatest("z", F.lit(LOWEST_M)) * SLICES_PER_M).alias("slice"))
    counts = sliced.groupBy("session_id", "slice").agg(F.count("*").alias("n"))
    session = Window.partitionBy("session_id")
    upto = F.sum("n").over(session.orderBy("slice"))
    ranked = counts.withColumns({"before": upto - F.col("n"), "total": F.sum("n").over(session)})
    middle = F.array_distinct(F.array(*[F.floor((F.col("total") + i) / 2) for i in (1, 2)]))
    wanted = F.filter(middle, lambda r: (r > F.col("before")) & (r <= F.col("before") + F.col("n")))
    ranked = ranked.withColumn("wanted", wanted).where(F.size("wanted") > 0).drop("n", "total")
    inside = sliced.join(ranked, ["session_id", "slice"])
    rank = F.row_number().over(Window.partitionBy("session_id", "slice").orderBy("z")) + F.col("before")
    return inside.withColumn("rank", rank).where(F.array_contains("wanted", F.col("rank"))).groupBy("session_id").agg(F.avg("z").alias("c"))


def _near(plane: str) -> Column:
    off = F.col("z") - (F.col(f"{plane}.a") * F.col("x") + F.col(f"{plane}.b") * F.col("y") + F.col(f"{plane}.c"))
    return F.abs(off) <= NEAR_PLANE_M


def fit_again(points: DataFrame, planes: DataFrame) -> DataFrame:
    """One least-squares fit of z = a x + b y + c per session to the points near its ``plane``.

    ``same`` tells that these are the points near the plane before (``earlier``).  Sessions
    with too few points, or with points on one line, are left out.
    """
    near = F.col("near")
    x, y, z = [F.when(near, F.col(c)) for c in "xyz"]
    seen = points.join(planes.select("session_id", "plane", "earlier"), "session_id")
    seen = seen.withColumn("near", _near("plane")).withColumn("changed", F.coalesce(near != _near("earlier"), F.lit(True)))
    sums = seen.where("near or changed").groupBy("session_id").agg(
        F.count_if(near).alias("points"),
        (F.count_if("changed") == 0).alias("same"),
        F.first("plane").alias("earlier"),
        *[F.avg(v).alias(f"m{n}") for n, v in zip("xyz", (x, y, z))],
        *[F.var_pop(v).alias(f"v{n}") for n, v in zip("xyz", (x, y, z))],
        *[F.covar_pop(u, v).alias(n) for n, u, v in (("xy", x, y), ("xz", x, z), ("yz", y, z))],
    )
    spread = F.col("vx") * F.col("vy")
    det = spread - F.col("xy") * F.col("xy")
    a = (F.col("xz") * F.col("vy") - F.col("yz") * F.col("xy")) / det
    b = (F.col("yz") * F.col("vx") - F.col("xz") * F.col("xy")) / det
    fitted = sums.where((F.col("points") >= LEAST_POINTS) & (det > ON_A_LINE * spread)).withColumns({"a": a, "b": b})
    rest = F.col("vz") - F.col("a") * F.col("xz") - F.col("b") * F.col("yz")
    plane = F.struct("a", "b", (F.col("mz") - F.col("a") * F.col("mx") - F.col("b") * F.col("my")).alias("c"))
    return fitted.select("session_id", "points", "same", "earlier", plane.alias("plane"), F.sqrt(F.greatest(rest, F.lit(0.0))).alias("rms_m"))


def ground_planes(lidar: DataFrame, work_dir: str) -> DataFrame:
    """Ground plane below each session's LiDAR, as mounting height and slopes.

    Starts with the level plane at the median height of the points below the onboard
    height range.  Fits a plane to the points near the last one until these stay the same,
    or 20 times.  The points are written to ``work_dir`` once, and so is each round's small
    table of planes; a round only reads sessions that have not settled.
    """
    low = lidar.where(finite("x") & finite("y") & finite("z") & (F.col("z") < SECTOR_Z_MIN)).select("session_id", "seq", "x", "y", "z")
    points = write_and_read(distinct_rows(low, ("session_id", "seq")).drop("seq"), f"{work_dir}/points")
    level = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("b"), "c")
    planes = median_height(points).select("session_id", level.alias("plane"), F.lit(None).cast("struct<a:double,b:double,c:double>").alias("earlier"))
    settled = []
    for fit in range(1, MOST_FITS + 1):
        fits = write_and_read(fit_again(points, planes), f"{work_dir}/fit_{fit}")
        settled.append(fits if fit == MOST_FITS else fits.where("same"))
        planes = fits.where("not same")
        if planes.isEmpty():
            break
    return reduce(DataFrame.unionByName, settled).select(
        "session_id", "points", (-F.col("plane.c")).alias("height_m"),
        F.col("plane.a").alias("slope_x"), F.col("plane.b").alias("slope_y"), "rms_m",
    )
