"""Ordered scans per key that stay parallel when one key is huge.

A running sum, forward fill or lag over a whole session would put the session
into one task.  Instead each session is cut into blocks of consecutive order
values (``block`` column, e.g. ``timestamp_ns div 60 s``): the scan runs inside
each ``(keys, block)`` partition, and a small per-block summary, scanned per
session, carries the state across block boundaries.  Results are exact.

``tick_spine`` likewise expands each key's range of ticks block by block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(order: Sequence[str], descending: bool) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c in order]


def _block_order(block: str, descending: bool) -> Column:
    return F.col(block).desc() if descending else F.col(block).asc()


def running_sum(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], block: str, sums: dict[str, str]
) -> DataFrame:
    """Adds ``out = sum(value)`` over all rows of the key up to and including this one.

    ``sums`` maps output column to input column.  Nulls are skipped, as by
    ``sum``; the result is null only while every value so far is null.
    """
    keys = list(keys)
    inside = Window.partitionBy(*keys, block).orderBy(*_order(order, False))
    whole_block = Window.partitionBy(*keys, block)
    tmp = {f"__blk_{o}": F.sum(v).over(whole_block) for o, v in sums.items()}
    run = {o: F.sum(v).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)) for o, v in sums.items()}
    scanned = df.withColumns({**run, **tmp})
    before = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        scanned.select(*keys, block, *tmp.keys())
        .dropDuplicates([*keys, block])
        .select(*keys, block, *[F.sum(t).over(before).alias(f"__carry_{o}") for o, t in zip(sums, tmp)])
    )
    out = scanned.drop(*tmp.keys()).join(carry, [*keys, block])

    def total(o: str) -> Column:
        run, carried = F.col(o), F.col(f"__carry_{o}")
        both_null = run.isNull() & carried.isNull()
        return F.when(~both_null, F.coalesce(run, F.lit(0)) + F.coalesce(carried, F.lit(0)))

    return out.withColumns({o: total(o) for o in sums}).drop(*[f"__carry_{o}" for o in sums])


def fill_forward(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: str,
    fills: dict[str, str],
    descending: bool = False,
) -> DataFrame:
    """Adds ``out`` = the last non-null ``value`` at or before this row in the order.

    With ``descending=True`` it is the first non-null value at or after the row
    (a backward fill).  Values may be structs.
    """
    keys = list(keys)
    inside = Window.partitionBy(*keys, block).orderBy(*_order(order, descending))
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tmp = {f"__blk_{o}": F.last(v, ignorenulls=True).over(whole) for o, v in fills.items()}
    run = {o: F.last(v, ignorenulls=True).over(upto) for o, v in fills.items()}
    scanned = df.withColumns({**run, **tmp})
    before = Window.partitionBy(*keys).orderBy(_block_order(block, descending)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = (
        scanned.select(*keys, block, *tmp.keys())
        .dropDuplicates([*keys, block])
        .select(
            *keys,
            block,
            *[F.last(t, ignorenulls=True).over(before).alias(f"__carry_{o}") for o, t in zip(fills, tmp)],
        )
    )
    out = scanned.drop(*tmp.keys()).join(carry, [*keys, block])
    return out.withColumns({o: F.coalesce(F.col(o), F.col(f"__carry_{o}")) for o in fills}).drop(
        *[f"__carry_{o}" for o in fills]
    )


def previous_value(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], block: str, lags: dict[str, str]
) -> DataFrame:
    """Adds ``out`` = ``value`` of the previous row of the key in the order (null for the first)."""
    keys = list(keys)
    inside = Window.partitionBy(*keys, block).orderBy(*_order(order, False))
    whole = inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tmp = {f"__blk_{o}": F.last(v).over(whole) for o, v in lags.items()}
    scanned = df.withColumns(
        {"__first": F.row_number().over(inside) == 1, **{o: F.lag(v).over(inside) for o, v in lags.items()}, **tmp}
    )
    blocks = Window.partitionBy(*keys).orderBy(block)
    carry = (
        scanned.select(*keys, block, *tmp.keys())
        .dropDuplicates([*keys, block])
        .select(*keys, block, *[F.lag(t).over(blocks).alias(f"__carry_{o}") for o, t in zip(lags, tmp)])
    )
    out = scanned.drop(*tmp.keys()).join(carry, [*keys, block])
    return out.withColumns(
        {o: F.when(F.col("__first"), F.col(f"__carry_{o}")).otherwise(F.col(o)) for o in lags}
    ).drop("__first", *[f"__carry_{o}" for o in lags])


def running_max_before(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], block: str, maxes: dict[str, str]
) -> DataFrame:
    """Adds ``out`` = max of ``value`` over the rows strictly before this one (null for the first)."""
    keys = list(keys)
    inside = Window.partitionBy(*keys, block).orderBy(*_order(order, False))
    whole_block = Window.partitionBy(*keys, block)
    tmp = {f"__blk_{o}": F.max(v).over(whole_block) for o, v in maxes.items()}
    run = {o: F.max(v).over(inside.rowsBetween(Window.unboundedPreceding, -1)) for o, v in maxes.items()}
    scanned = df.withColumns({**run, **tmp})
    before = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        scanned.select(*keys, block, *tmp.keys())
        .dropDuplicates([*keys, block])
        .select(*keys, block, *[F.max(t).over(before).alias(f"__carry_{o}") for o, t in zip(maxes, tmp)])
    )
    out = scanned.drop(*tmp.keys()).join(carry, [*keys, block])
    return out.withColumns({o: F.greatest(F.col(o), F.col(f"__carry_{o}")) for o in maxes}).drop(
        *[f"__carry_{o}" for o in maxes]
    )


def tick_spine(bounds: DataFrame, block_ticks: int = 4096) -> DataFrame:
    """Every tick from ``lo`` to ``hi`` per session, generated in bounded blocks.

    Block starts are exploded first and repartitioned, so a very long session is
    expanded by many tasks rather than one.
    """
    starts = bounds.select(
        "session_id",
        F.explode(F.sequence(F.col("lo"), F.col("hi"), F.lit(block_ticks).cast("long"))).alias("start"),
        "hi",
    ).repartition("session_id", "start")
    return starts.select(
        "session_id",
        F.explode(F.sequence(F.col("start"), F.least(F.col("start") + (block_ticks - 1), F.col("hi")))).alias("tick"),
    )
