"""Drive tracks stored by place and time, so that a search for both reads few row groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geometry import finite
from fleetlens.operators.rows import distinct_rows
from fleetlens.sources.schemas import DRIVE_TRACKS
from fleetlens.sources.tables import write_and_read

# Width of a place in metres.  An axis has 2^16 places; the outermost hold all beyond.
PLACE_M = 100.0
HALF_AXIS = 1 << 15
# Rows of a row group, the unit that a search reads or skips.
ROWS_PER_GROUP = 50_000


def _spread_bits(c: Column) -> Column:
    """The low 16 bits of ``c`` with a free bit after each."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        c = c.bitwiseOR(F.shiftleft(c, shift)).bitwiseAND(F.lit(mask).cast("long"))
    return c


def place_on_curve(x: str = "pos_x", y: str = "pos_y") -> Column:
    """Number of a position's place along a Z-shaped curve, which mostly keeps near places
    near each other; null if the position is not finite."""
    across, up = [F.greatest(F.least(F.floor(F.col(c) / PLACE_M), F.lit(HALF_AXIS - 1)), F.lit(-HALF_AXIS)) + HALF_AXIS for c in (x, y)]
    return F.when(finite(x) & finite(y), _spread_bits(across).bitwiseOR(F.shiftleft(_spread_bits(up), 1)))


def write_by_place(positions: DataFrame, path: str, rows_per_group: int = ROWS_PER_GROUP) -> DataFrame:
    """Writes the distinct rows of drive tracks to a new table at ``path`` and returns it.

    Rows are sorted by depot, place and time over all files, so the value ranges that
    Parquet keeps for each row group rule out most of them for a search by ``depot_id``,
    ``pos_x``, ``pos_y`` and ``recorded_at``.  Rows without a finite position come last,
    since a NaN would void the ranges of its group.  The written rows are counted and summed
    up against the input's; a difference fails the job.
    """
    rows = distinct_rows(positions.select(*DRIVE_TRACKS.fieldNames()), ("session_id", "seq"))
    layout = ["nowhere", "depot_id", "place", "recorded_at", "session_id", "seq"]
    placed = rows.withColumn("place", place_on_curve()).withColumn("nowhere", F.col("place").isNull())
    ordered = placed.repartitionByRange(*layout).sortWithinPartitions(*layout).select(*DRIVE_TRACKS.fieldNames())
    written = write_and_read(ordered, path, **{"parquet.block.row.count.limit": str(rows_per_group)})

    def total(df: DataFrame) -> DataFrame:
        return df.select(F.count("*"), F.sum(F.xxhash64(*DRIVE_TRACKS.fieldNames()).cast("decimal(19,0)")))

    if total(rows).first() != total(written).first():
        raise RuntimeError(f"the table of tracks at {path} does not hold exactly the given rows")
    return written
