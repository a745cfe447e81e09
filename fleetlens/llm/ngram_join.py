"""Joining documents whose sets of word n-grams are nearly equal."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from fleetlens.llm.batches import text_bytes, with_computed
from fleetlens.llm.components import connected_components
from fleetlens.llm.tables import filtered_joins, stored

WORDS = 5
SIMILARITY = 0.8

# Sizes of the matrix product: documents in a block of rows, n-grams in a block of columns.
ROW_BLOCK = 512
COLUMN_BLOCK = 4096
# Rows of the product are brought together by min-hashes; at most this many are
# computed, and a pair at the similarity bound is missed with a chance below MISS.
MIN_HASHES = 400
MISS = 1e-8
# Bytes whose words are hashed at once.
CHUNK_BYTES = 1 << 20

_rng = np.random.default_rng(20240607)
_BYTE = _rng.integers(0, 2**64, 256, np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z as a-z
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BYTE[_SPACE] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.full(n, _STEP)]).cumprod(dtype=np.uint64)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Per text, the sorted 64-bit hashes of its distinct runs of ``words`` words.

    Words lie between ASCII white space, A-Z in lower case.  A text with fewer
    words is one run; one without words has none.
    """
    data, at = text_bytes(texts)
    powers = _powers(256)
    first = 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + CHUNK_BYTES, "right")) - 1)
        part, ends = data[at[first] : at[last]], at[first : last + 1] - at[first]
        inside = ~_SPACE[part]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = ends[:-1][ends[:-1] < len(part)]
        begins[heads] = inside[heads]
        starts = np.flatnonzero(begins)
        if len(starts):
            lengths = np.diff(starts, append=len(part))
            if lengths.max() > len(powers):
                powers = _powers(int(lengths.max()))
            place = np.arange(len(part)) - np.repeat(np.concatenate([[0], starts]), np.concatenate([[starts[0]], lengths]))
            place[: starts[0]] = 0
            hashed = _mix(np.add.reduceat(_BYTE[part] * powers[place], starts))
        else:
            hashed = np.zeros(0, np.uint64)
        cuts = np.searchsorted(starts, ends)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            run = min(words, b - a)
            if not run:
                yield hashed[:0]
                continue
            shingles = np.zeros(b - a - run + 1, np.uint64)
            for j in range(run):
                shingles = _mix(shingles * _STEP + hashed[a + j : b - run + 1 + j] + np.uint64(j + 1))
            yield np.unique(shingles)
        first = last


def _name(shingles: np.ndarray) -> tuple[int, int]:
    """Two longs that tell a set from all others."""
    a, b = _mix(shingles).sum(dtype=np.uint64), _mix(shingles ^ _STEP).sum(dtype=np.uint64)
    return int(a.view(np.int64)), int(b.view(np.int64))


def bands_for(similarity: float) -> tuple[int, int]:
    """Bands and min-hashes in a band: the longest bands that keep to MISS and MIN_HASHES."""
    for rows in range(20, 0, -1):
        chance = similarity**rows
        bands = 1 if chance >= 1 else math.ceil(math.log(MISS) / math.log1p(-chance))
        if bands * rows <= MIN_HASHES:
            return bands, rows
    raise ValueError(f"{MIN_HASHES} min-hashes cannot find pairs of similarity {similarity}")


def _band_hashes(shingles: np.ndarray, bands: int, rows: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(a), 2**32 - 1, np.uint32)
    for i in range(0, len(x), 1024):
        np.minimum(least, (a[:, None] * x[None, i : i + 1024] + b[:, None]).min(axis=1), out=least)
    band = np.arange(1, bands + 1, dtype=np.uint64)
    for column in least.reshape(bands, rows).T.astype(np.uint64):
        band = _mix(band * _STEP + column)
    return band.view(np.int64)


def sketch_sets(docs: DataFrame, key: str, text: str, words: int, similarity: float) -> DataFrame:
    """Per row: ``id``, ``n_shingles``, two longs that name its set, and its ``bands``."""
    bands, rows = bands_for(similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(7)
        a, b = rng.integers(0, 2**31, (2, bands * rows), np.uint32)
        a = a * np.uint32(2) + np.uint32(1)
        for batch in batches:
            sizes, names, found = [], [[], []], []
            for s in shingle_sets(batch.column(1), words):
                sizes.append(len(s))
                for column, part in zip(names, _name(s), strict=True):
                    column.append(part)
                found.append(_band_hashes(s, bands, rows, a, b) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *[pa.array(n, pa.int64()) for n in names], pa.array(found, pa.list_(pa.int64()))],
                names=["id", "n_shingles", "set_a", "set_b", "bands"],
            )

    schema = "id long, n_shingles long, set_a long, set_b long, bands array<long>"
    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(run, schema)


def linked_rows(sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Pairs that connect all rows whose sets' Jaccard similarity reaches the bound.

    Multiplies the incidence matrix of rows by n-grams with its transpose, one block
    of columns after the other.  Pairs drop out as soon as their overlap so far and
    the n-grams that are left cannot reach ``similarity / (1 + similarity)`` times
    the sum of their sizes.
    """
    n = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), n)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    rows, column = rows[shared], np.cumsum(count > 1)[column[shared]] - 1
    left = np.bincount(rows, minlength=len(sets))
    per_cent = round(similarity * 100)
    need = -(-per_cent * (n[:, None] + n[None, :]) // (100 + per_cent))
    alive = np.triu(np.minimum(left[:, None], left[None, :]) >= need, 1)
    overlap = np.zeros(alive.shape, np.int64)
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMN_BLOCK):
        if not alive.any():
            break
        a, b = np.searchsorted(column, [start, start + COLUMN_BLOCK])
        block = np.zeros((len(sets), int(column[b - 1]) - start + 1), np.float32)
        block[rows[a:b], column[a:b] - start] = 1
        overlap += (block @ block.T).astype(np.int64)
        left = left - np.bincount(rows[a:b], minlength=len(sets))
        alive &= overlap + np.minimum(left[:, None], left[None, :]) >= need
    return _forest(np.argwhere(alive & (overlap >= need)), len(sets))


def _forest(pairs: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Those pairs that connect what earlier ones did not."""
    top = list(range(size))

    def root(i: int) -> int:
        while top[i] != i:
            top[i] = i = top[top[i]]
        return i

    kept = []
    for a, b in pairs.tolist():
        x, y = root(a), root(b)
        if x != y:
            top[max(x, y)] = min(x, y)
            kept.append((a, b))
    return kept


def link_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Per row of ``docs``: ``id`` (its key), ``n_shingles`` and ``component_id``, the
    smallest key that links lead to.

    Two documents are linked when the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``similarity`` (a whole number of per cent).  Null and empty
    texts have an empty set and are linked with nothing.

    Equal sets count as one from the start, so copies cost nothing.  Sets that share a
    band of min-hashes are gathered into groups, and each group is checked by a blocked
    matrix product (see :func:`linked_rows`), in parallel for every pair of row blocks
    whose set sizes allow a link.
    The pairs of a group are never written out, only links that connect it.

    Rows may repeat a key.  Each is linked by its own text, so a key with several texts
    can be in several groups, and be the smallest key of more than one.
    """
    return _linked(docs, key, text, words, similarity).select("id", "n_shingles", "component_id")


def _linked(docs: DataFrame, key: str, text: str, words: int, similarity: float) -> DataFrame:
    """The rows of :func:`link_near_duplicates` with the names of their sets and
    ``stays``: whether key and set are those that stand for the group."""
    sketches = stored(sketch_sets(docs, key, text, words, similarity), "shingle_sketches")
    sets = sketches.where("n_shingles > 0 and id is not null").groupBy("set_a", "set_b").agg(
        F.min("id").alias("first"), F.any_value("n_shingles").alias("n_shingles")
    )
    sets = stored(sets.withColumn("node", F.monotonically_increasing_id()), "shingle_sets")
    nodes = sketches.join(sets.drop("n_shingles"), ["set_a", "set_b"]).where("id = first").dropDuplicates(["node"])
    banded = nodes.select("node", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("node").alias("head"), F.count("*").alias("n")).where("n > 1")
    near = banded.join(heads, "band").where("node <> head").select(F.col("node").alias("a"), F.col("head").alias("b"))
    members = _dealt_by_size(connected_components(near).join(sets, "node"), similarity)
    with filtered_joins(docs.sparkSession):
        links = connected_components(_checked(docs, members, key, text, words, similarity))
    ends = stored(sets.drop("n_shingles").join(links, "node", "left").withColumn("component", F.coalesce("component", "node")), "shingle_components")
    heads = ends.groupBy("component").agg(F.min(F.struct("first", "node")).alias("head"))
    ends = ends.join(heads, "component").select(
        "set_a", "set_b", F.col("head.first").alias("component_id"), (F.col("node") == F.col("head.node")).alias("is_head")
    )
    own = F.coalesce("component_id", "id")
    stays = F.coalesce(F.col("is_head") & (F.col("id") == F.col("component_id")), F.lit(True))
    found = sketches.drop("bands").join(ends, ["set_a", "set_b"], "left")
    return found.select("id", "n_shingles", "set_a", "set_b", own.alias("component_id"), stays.alias("stays"))


def _dealt_by_size(groups: DataFrame, similarity: float) -> DataFrame:
    """Adds what a set of a large group needs to meet those that it can be linked with.

    Two sets reach the similarity only if their sizes do, so sets are dealt to layers
    whose sizes grow by that ratio, and meet those of their own ``layer`` and of the
    two next to it.  ``below``, ``blocks`` and ``above`` are the row blocks of the three.
    A group that fits into one block is a single layer.
    """
    step = max(-math.log(similarity) * (1 + 1e-9), 1e-6)
    layer = F.floor(F.log("n_shingles") / step).cast("int")
    groups = groups.withColumn("layer", layer)
    whole, order = Window.partitionBy("component"), Window.partitionBy("component").orderBy("layer")
    counts = groups.groupBy("component", "layer").agg(F.count("*").alias("n")).withColumn("total", F.sum("n").over(whole))
    for name, back in (("below", 1), ("above", -1)):
        near = F.struct(F.lag("layer", back).over(order).alias("layer"), F.lag("n", back).over(order).alias("n"))
        counts = counts.withColumn(name, near)

    def blocks(n: Column) -> Column:
        return F.ceil(n / ROW_BLOCK).cast("int")

    def neighbour(name: str, layer: Column) -> Column:
        return blocks(F.when(F.col(name)["layer"] == layer, F.col(name)["n"]).otherwise(0)).alias(name)

    own = F.col("layer")
    counts = counts.select("component", "layer", "total", blocks(F.col("n")).alias("blocks"), neighbour("below", own - 1), neighbour("above", own + 1))
    small = F.col("total") <= ROW_BLOCK
    dealt = groups.join(counts, ["component", "layer"])
    alone = {"layer": 0, "below": 0, "blocks": 1, "above": 0}
    sizes = [F.when(small, value).otherwise(F.col(c)).alias(c) for c, value in alone.items()]
    return stored(dealt.select("component", "node", "first", "set_a", "set_b", *sizes), "shingle_groups")


def _checked(docs: DataFrame, members: DataFrame, key: str, text: str, words: int, similarity: float) -> DataFrame:
    """Links (``a``, ``b``) that the matrix product finds inside the groups of ``members``.

    Only texts of members are shuffled: a Bloom filter of their keys stops most others.
    """
    dealt = ["component", "node", "layer", "below", "blocks", "above"]

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            nodes, names = batch.column("node").to_pylist(), zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist(), strict=True)
            rows, packed = [], []
            for i, (node, name, s) in enumerate(zip(nodes, names, shingle_sets(batch.column("text"), words), strict=True)):
                # Other texts and further copies under the same key are left out.
                if node not in seen and _name(s) == name:
                    seen.add(node)
                    rows.append(i)
                    packed.append(s.tobytes())
            kept = [batch.column(c).take(pa.array(rows, pa.int64())) for c in dealt]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(packed, pa.binary())], names=[*dealt, "set"])

    def product(table: pa.Table) -> pa.Table:
        ids, rows = np.unique(table.column("node").to_numpy(), return_index=True)
        sets = [np.frombuffer(table.column("set")[i].as_py(), np.uint64) for i in rows.tolist()]
        pairs = np.array(linked_rows(sets, similarity), np.int64).reshape(-1, 2)
        return pa.table({"a": pa.array(ids[pairs[:, 0]], pa.int64()), "b": pa.array(ids[pairs[:, 1]], pa.int64())})

    texts = docs.select(F.col(key).cast("long").alias("first"), F.col(text).alias("text"))
    found = texts.join(members.where("blocks > 0"), "first").select(*dealt, "set_a", "set_b", "text")
    found = found.mapInArrow(to_sets, "component long, node long, layer int, below int, blocks int, above int, set binary")
    mine = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")

    # One task for each pair of blocks, of the same layer or of neighbouring ones.
    met = F.expr("""concat(
        transform(sequence(0, blocks - 1), b -> struct(layer as low, least(mine, b) as i, layer as high, greatest(mine, b) as j)),
        if(above > 0, transform(sequence(0, above - 1), b -> struct(layer as low, mine as i, layer + 1 as high, b as j)), array()),
        if(below > 0, transform(sequence(0, below - 1), b -> struct(layer - 1 as low, b as i, layer as high, mine as j)), array())
    )""")
    tasks = found.withColumn("mine", mine).select("component", "node", "set", F.explode(met).alias("task"))
    return tasks.select("component", "task.*", "node", "set").groupBy("component", "low", "i", "high", "j").applyInArrow(product, "a long, b long")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without near duplicates: of each group of linked documents one row with
    the smallest key stays.  Documents without words stay too, one row for each key.

    Keys that several rows have are looked at text by text: each of their texts stays
    or goes with its own group.  Rows without a key stay.
    """
    rows = stored(_linked(docs, key, text, words, similarity), "near_duplicates")
    keys = rows.groupBy(F.col("id").alias(key)).agg(F.count("*").alias("_n"), F.max("stays").alias("_stays"))
    keys = stored(keys.where("_n > 1 or not _stays"), "near_duplicate_keys")
    alone = docs.join(keys, key, "left_anti")

    def names(texts: list[str]) -> list[list[int]]:
        found = [_name(s) for s in shingle_sets(pa.array(texts, pa.string()), words)]
        return [[a for a, _ in found], [b for _, b in found]]

    repeated = keys.where("_n > 1 and _stays").select(key)
    wanted = rows.where("stays").select(F.col("id").alias(key), F.col("set_a").alias("_set_a"), F.col("set_b").alias("_set_b"))
    wanted = wanted.join(repeated, key, "left_semi").distinct()
    named = with_computed(docs.join(repeated, key, "left_semi"), text, {"_set_a": LongType(), "_set_b": LongType()}, lambda: names)
    by = [key, "_set_a", "_set_b"]
    one = named.join(wanted, by, "left_semi").groupBy(*by).agg(F.min_by(F.struct(*docs.columns), F.coalesce(text, F.lit(""))).alias("_row"))
    return alone.select(*docs.columns).union(one.select("_row.*"))
