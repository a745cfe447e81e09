"""Drives that took the same route, by the discrete Fréchet distance of their tracks."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geometry import finite
from fleetlens.operators.rows import distinct_rows
from fleetlens.session import settings
from fleetlens.sources.tables import write_and_read

# Drives this close, in metres, took the same route.
SAME_ROUTE_M = 50.0
# Added to the bounds of the candidate search, so that rounding loses no pair.
SLACK_M = 1e-3
# Pairs of drives that are sent to Python at once; each carries two whole tracks.
PAIRS_PER_BATCH = 256

MEASURES = ("start_x", "start_y", "end_x", "end_y", "least_x", "least_y", "most_x", "most_y")


def frechet_within(a: Sequence[tuple[float, float]], b: Sequence[tuple[float, float]], most: float) -> float | None:
    """Discrete Fréchet distance of two tracks, or None if it is above ``most``.

    Goes through ``a`` and keeps, for each position of ``b`` that can be reached at that
    moment, the smallest distance needed.  Only positions within ``most`` can be reached,
    so time and memory follow the neighbours along the way, not the product of the lengths.
    """
    far = math.inf
    reached, first = [0.0], -1  # before the first step, both drives stand before their start
    for x, y in a:
        now, left, j = [], far, max(first, 0)
        start, end = j, first + len(reached)
        while j < len(b):
            k = j - first
            best = min(left, reached[k] if k < len(reached) else far, reached[k - 1] if 0 < k <= len(reached) else far)
            if best == far and j > end:
                break
            d = math.hypot(x - b[j][0], y - b[j][1])
            left = max(best, d) if d <= most else far
            now.append(left)
            j += 1
        while now and now[-1] == far:
            now.pop()
        skip = next((i for i, d in enumerate(now) if d < far), len(now))
        reached, first = now[skip:], start + skip
        if not reached:
            return None
    return reached[-1] if first + len(reached) == len(b) else None


def whole_tracks(positions: DataFrame) -> DataFrame:
    """One row per drive: its finite positions in time order and their extent."""
    rows = distinct_rows(positions.where(finite("pos_x") & finite("pos_y")), ("session_id", "seq"))
    ordered = F.sort_array(F.collect_list(F.struct("timestamp_ns", "seq", "pos_x", "pos_y")))
    drives = rows.groupBy("depot_id", "session_id").agg(
        ordered.alias("track"),
        *[f(f"pos_{c}").alias(f"{n}_{c}") for c in "xy" for n, f in (("least", F.min), ("most", F.max))],
        F.max(F.hypot("pos_x", "pos_y")).alias("reach"),
    )
    ends = {f"{n}_{c}": F.element_at("track", i)[f"pos_{c}"] for c in "xy" for n, i in (("start", 1), ("end", -1))}
    return drives.withColumns({**ends, "x": F.col("track.pos_x"), "y": F.col("track.pos_y")}).select("depot_id", "session_id", "x", "y", "reach", *MEASURES)


def _cells(value: str, most: float) -> Column:
    """The two cells, twice ``most`` wide, that values within ``most`` can lie in."""
    return F.array(*[F.floor((F.col(value) + side) / (2 * most)) for side in (-most, most)])


def route_candidates(drives: DataFrame, most: float) -> DataFrame:
    """Pairs of drives of one depot whose starts, ends and extents are close enough.

    In two drives within ``most`` of each other, the first and the last positions, the
    outermost ones on each axis and the greatest distances from the origin differ by at most
    ``most``.  One drive of a pair stands in one cell of end and reach, the other in
    all cells around its own, so each pair meets once and only drives in reach of each other do.
    """
    most = most + SLACK_M
    keys = ("end_x", "end_y", "reach")
    own = drives.select(
        "depot_id", F.col("session_id").alias("session_b"), *[F.floor(F.col(k) / (2 * most)).alias(f"cell_{k}") for k in keys],
        F.struct("reach", *MEASURES).alias("b"),
    )
    around = drives.select("depot_id", F.col("session_id").alias("session_a"), F.struct("reach", *MEASURES).alias("a"))
    for k in keys:
        around = around.withColumn(f"cell_{k}", F.explode(F.array_distinct(_cells(f"a.{k}", most))))
    pairs = around.join(own, ["depot_id", *[f"cell_{k}" for k in keys]]).where("session_a < session_b")
    for m in ("reach", *MEASURES):
        pairs = pairs.where(F.abs(F.col(f"a.{m}") - F.col(f"b.{m}")) <= most)
    return pairs.select("depot_id", "session_a", "session_b")


def same_route_drives(positions: DataFrame, work_dir: str, most: float = SAME_ROUTE_M) -> DataFrame:
    """All pairs of drives from one depot whose discrete Fréchet distance is at most ``most``.

    Whole tracks and the resulting pairs are written to ``work_dir``; candidates are found by their extents
    alone, and only candidates fetch the tracks.  Positions that are not finite are
    ignored, and a drive without any other is in no pair.
    """
    drives = write_and_read(whole_tracks(positions), f"{work_dir}/tracks")
    pairs = route_candidates(drives, most)
    for side in ("a", "b"):
        track = drives.select(F.col("session_id").alias(f"session_{side}"), F.col("x").alias(f"{side}_x"), F.col("y").alias(f"{side}_y"))
        pairs = pairs.join(track, f"session_{side}")

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tracks = ([list(zip(x.tolist(), y.tolist())) for x, y in ((r.a_x, r.a_y), (r.b_x, r.b_y))] for r in batch.itertuples())
            found = pd.Series([frechet_within(a, b, most) for a, b in tracks], index=batch.index, dtype="float64")
            yield batch[["depot_id", "session_a", "session_b"]].assign(distance_m=found).dropna()

    result = pairs.mapInPandas(compared, "depot_id long, session_a long, session_b long, distance_m double")
    with settings(positions.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(PAIRS_PER_BATCH)}):
        return write_and_read(result, f"{work_dir}/pairs")
