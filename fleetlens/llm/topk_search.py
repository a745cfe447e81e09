"""Exact search for the vectors with the largest inner products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import stored

# Vectors under one ball tree, queries searched together, vectors in a leaf.
SHARD_ROWS = 8192
QUERY_ROWS = 4096
LEAF_ROWS = 64
NO_BOUND = -(2**63)


def ball_tree(vectors: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Leaves (row numbers), their centres and radii: rows are split at the median of
    the direction between two rows that lie far apart, until LEAF_ROWS are left."""
    leaves, waiting = [], [np.arange(len(vectors))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= LEAF_ROWS:
            leaves.append(rows)
            continue
        own = vectors[rows]
        one = own[((own - own[0]) ** 2).sum(axis=1).argmax()]
        other = own[((own - one) ** 2).sum(axis=1).argmax()]
        order = np.argsort(own @ (other - one), kind="stable")
        waiting += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    centres = np.stack([vectors[rows].mean(axis=0) for rows in leaves])
    radii = np.array([np.sqrt(((vectors[r] - c) ** 2).sum(axis=1).max()) for r, c in zip(leaves, centres, strict=True)])
    return leaves, centres, radii


def search_tree(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query id, id, score) of each query's ``k`` best rows that reach its bound.

    Leaves are visited from the highest upper bound, ``query * centre + |query| *
    radius``, down; the search ends at the first that lies below the kth best score so
    far.  All values are whole numbers whose products floats hold exactly.
    """
    leaves, centres, radii = ball_tree(vectors)
    upper = queries @ centres.T + np.sqrt((queries**2).sum(axis=1))[:, None] * radii[None, :]
    upper += 1e-6 * (1 + np.abs(upper))
    found = []
    for own, query, highest, bound in zip(query_ids, queries, upper, bounds, strict=True):
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        for leaf in np.argsort(-highest):
            if highest[leaf] < bound:
                break
            rows = leaves[leaf][ids[leaves[leaf]] != own]
            scores = vectors[rows] @ query
            near = scores >= bound
            best_ids, best = np.concatenate([best_ids, ids[rows[near]]]), np.concatenate([best, scores[near]])
            order = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[order], best[order]
            if len(best) == k:
                bound = max(bound, best[-1])
        found += [(int(own), int(i), int(s)) for i, s in zip(best_ids, best, strict=True)]
    return found


def whole_vectors(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id`` and ``v``: components as ``floor(scale * x)``.  Leaves out rows without a
    key or vector and vectors with null, infinite or undefined components."""
    usable = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    v = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return vectors.where(F.col(key).isNotNull() & F.coalesce(usable, F.lit(False))).select(F.col(key).cast("long").alias("id"), v.alias("v"))


def _search(candidates: DataFrame, queries: DataFrame, shards: int, query_blocks: int, k: int) -> DataFrame:
    """Best rows of every shard for every block of queries: each pair is one task."""

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if len(left) and len(right):
            sizes, asked = [np.array([len(v) for v in t.column("v")]) for t in (left, right)]
            for size in np.intersect1d(sizes, asked):  # vectors of other lengths have no product
                a, b = left.filter(pa.array(sizes == size)), right.filter(pa.array(asked == size))
                x, q = [np.array(t.column("v").to_pylist(), np.float64).reshape(len(t), size) for t in (a, b)]
                found += search_tree(a.column("id").to_numpy(), x, b.column("id").to_numpy(), q, b.column("bound").to_numpy().astype(float), k)
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.table({n: pa.array(list(c), pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns, strict=True)})

    left = candidates.select("shard", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("block"), "id", "v")
    right = queries.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "block", "id", "v", "bound")
    keys = ("shard", "block")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")


def top_products(
    vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Each query's ``k`` rows of ``vectors`` with the largest inner product: ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, ties to the smaller id, never the query's own row.

    Vectors are dealt by hash to shards with a ball tree each.  The first shard is
    searched alone; its kth best score of each query is the bound from which all other
    shards start.  Queries are taken in blocks, so no task holds more than a shard and
    a block.  Vectors are only compared with those of their own length.
    """
    rows = stored(whole_vectors(vectors, key, vector, scale), "whole_vectors")
    asked = stored(whole_vectors(queries, key, vector, scale), "whole_queries")
    shards, blocks = 1 + rows.count() // SHARD_ROWS, 1 + asked.count() // QUERY_ROWS
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    found = stored(_search(rows.where("shard = 0"), asked.withColumn("bound", F.lit(NO_BOUND)), 1, blocks, k), "first_shard")
    if shards > 1:
        bounds = found.groupBy(F.col("query_id").alias("id")).agg(F.count("*").alias("n"), F.min("score").alias("least"))
        bounds = bounds.where(F.col("n") >= k).select("id", "least")
        bounded = asked.join(bounds, "id", "left").select("*", F.coalesce("least", F.lit(NO_BOUND)).alias("bound"))
        found = found.union(_search(rows.where("shard > 0"), bounded.drop("least"), shards, blocks, k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.cast("int").alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
