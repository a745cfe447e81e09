"""Placing records into weighted shards by rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import stored, uniform

# Rows that one task numbers in a row when slots are given out.
ROWS_PER_RUN = 1_000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that ``key`` belongs to.

    Every shard draws a score for the key, ``weight / -ln(u)`` with ``u`` hashed
    from key and shard number, and the highest score wins.  A shard so gets keys
    in proportion to its weight, and since no score depends on the other shards,
    a shard added at the end takes keys only into itself.  Shards of weight 0 get
    nothing.  A null key is a key like any other.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("shards need weights of at least 0, one of them above 0")
    draws = [
        F.struct((F.lit(float(w)) / -F.ln(uniform(key, F.lit(i)))).alias("score"), F.lit(i).alias("shard"))
        for i, w in enumerate(weights)
        if w > 0
    ]
    return F.array_max(F.array(*draws))["shard"]


def number_within(df: DataFrame, shard: str, order: Sequence[str], rows: int, shards: int, name: str = "slot") -> DataFrame:
    """Adds ``name``: a gapless number from 0 within each ``shard``.

    A shard of any size is numbered in parallel: its rows are dealt by hash into
    runs of about ``ROWS_PER_RUN``, numbered inside their run in the order of
    ``order``, and moved up by the sizes of the runs before.  ``rows`` and
    ``shards`` count the table's rows and shards.  Rows that are equal in ``order`` are numbered in any order.
    """
    runs = 1 + rows // (shards * ROWS_PER_RUN)
    placed = df.withColumn("_run", F.pmod(F.xxhash64(*order), F.lit(runs)))
    sizes = placed.groupBy(shard, "_run").agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.partitionBy(shard).orderBy("_run")) - F.col("_size")
    starts = stored(sizes.select(shard, "_run", before.alias("_start")), "shard_runs")
    inside = F.row_number().over(Window.partitionBy(shard, "_run").orderBy(*order)) - 1
    numbered = placed.withColumn("_inside", inside).join(starts, [shard, "_run"])
    return numbered.withColumn(name, F.col("_start") + F.col("_inside")).drop("_run", "_inside", "_start")
