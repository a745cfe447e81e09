"""Row hygiene: dropping re-sent copies and splitting off invalid rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, identity: Sequence[str], cluster: Sequence[str] | None = None) -> DataFrame:
    """One row per identity; copies of a row are exact, so any copy is kept.

    With ``cluster`` the rows are hash-partitioned on those columns first (they
    must be functions of the row, e.g. its tick).  A later aggregation or window
    on ``cluster`` then reuses that partitioning instead of shuffling again, and
    hashing on a fine key such as ``(session, tick)`` spreads a hot session over
    all tasks.
    """
    keys = list(dict.fromkeys([*identity, *(cluster or [])]))
    if cluster:
        df = df.repartition(*cluster)
    return df.dropDuplicates(keys)


def with_reject_reason(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Adds ``reject_reason``: the name of the first rule whose test fails, else null.

    Each rule is ``(reason, valid_condition)``; a null condition counts as a failure.
    """
    reason = F.lit(None).cast("string")
    for name, valid in reversed(list(rules)):
        reason = F.when(F.coalesce(valid, F.lit(False)), reason).otherwise(F.lit(name))
    return df.withColumn("reject_reason", reason)
