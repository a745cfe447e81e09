"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import stored, uniform

# A Poisson draw is inverted from a table of this many cumulative
# probabilities; larger rates are sums of draws of at most MAX_RATE each, for
# which the mass beyond the table is below 1e-18.
TABLE_STEPS = 80
MAX_RATE = 16.0


def replication_rates(
    docs: DataFrame, weights: Mapping[str, float] | None = None, size: int | None = None, source: str = "source"
) -> DataFrame:
    """Per source, the mean number of copies of each of its documents that gives
    the sources shares of the mixture in proportion to ``weights``.

    Sources without an entry have weight 1; so without ``weights`` all sources
    get equal shares.  Null is a source of its own, named null.  ``size`` is the
    expected number of rows of the mixture, by default that of ``docs``.
    """
    counts = docs.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("documents"))
    weight = F.lit(1.0)
    for name, value in (weights or {}).items():
        if value < 0:
            raise ValueError(f"weight of source {name} is negative")
        weight = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(value))).otherwise(weight)
    weighted = stored(counts.withColumn("weight", weight), "source_counts")
    weights_sum, documents = weighted.agg(F.sum("weight"), F.sum("documents")).first()
    wanted = float(documents or 0) if size is None else float(size)
    rate = F.col("weight") / F.lit(weights_sum or 1.0) * F.lit(wanted) / F.col("documents")
    return weighted.select("source", "documents", "weight", rate.alias("rate"))


def poisson_table(rate: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... events at ``rate``."""
    first = F.exp(-rate)
    start = F.struct(first.alias("p"), first.alias("total"), F.array(first).alias("steps"))

    def add(acc: Column, k: Column) -> Column:
        p = acc["p"] * rate / k
        total = acc["total"] + p
        return F.struct(p.alias("p"), total.alias("total"), F.concat(acc["steps"], F.array(total)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(TABLE_STEPS - 1)), start, add, lambda acc: acc["steps"])


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    size: int | None = None,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    number: str = "copy",
) -> DataFrame:
    """Repeats each document as often as a Poisson draw says and shuffles all copies.

    The draw's mean is its source's rate (see :func:`replication_rates`) and its
    randomness a hash of ``key`` and ``seed``: a rerun gives the same mixture, and
    documents can be drawn anywhere, without a look at others.  Returns the
    columns of ``docs`` and the copy's ``number`` (from 1; replaces a column of that name).
    Rows with equal keys are repeated equally often.  An empty table stays empty.
    """
    draws = F.greatest(F.ceil(F.col("rate") / MAX_RATE), F.lit(1)).cast("int")
    rates = replication_rates(docs, weights, size, source).select(
        F.col("source").alias("_source"), draws.alias("_draws"), poisson_table(F.col("rate") / draws).alias("_table")
    )
    rates = stored(rates, "replication_rates")
    columns = [F.col(f"_row.{c}").alias(c) for c in docs.columns if c != number]
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"), docs[source].alias("_of"))

    def copies_of(total: Column, draw: Column) -> Column:
        u = uniform(F.col(f"_row.{key}"), F.lit(seed), draw)
        return total + F.size(F.filter("_table", lambda p: p <= u))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("_draws")), F.lit(0), copies_of)
    counted = rows.join(rates, rows["_of"].eqNullSafe(rates["_source"])).select("_row", copies.alias("_copies"))
    repeated = counted.where("_copies > 0").select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    place = F.xxhash64(F.col(f"_row.{key}"), F.col("_copy"), F.lit(seed + 1))
    shuffled = repeated.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place")
    return shuffled.select(*columns, F.col("_copy").alias(number))
