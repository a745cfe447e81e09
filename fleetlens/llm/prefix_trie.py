"""The trie of all conversations: which of them share their first turns, and what that saves."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlens.llm.tables import stored

# Bytes that stand for one turn in a key.
TURN = 16
# Conversations are merged in memory up to so many turns at once, but always this many conversations.
TURNS_AT_ONCE = 100_000
LEAST_AT_ONCE = 16
# A list of members is written in parts of conv_ids that are equal beyond these bits.
ID_BITS = 12

NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, name binary, parent binary"
)
PATHS = (
    "key binary, sizes array<long>, "
    "hung array<struct<depth:bigint,n:bigint,first:bigint,children:bigint,leaves:bigint,saved:bigint,ends:string>>"
)
NO_ENDS = hashlib.sha256(b"").hexdigest()

# What hangs on a node: members, the smallest of them, children, leaves, saved tokens, digest of the members that end there.
Hung = list
# Turn digests, sizes of the texts, and what hangs on the nodes of the path by depth.
Path = tuple[bytes, list[int], dict[int, Hung]]


def _join(a: Hung, b: Hung) -> Hung:
    firsts = [x for x in (a[1], b[1]) if x is not None]
    return [a[0] + b[0], min(firsts, default=None), a[2] + b[2], a[3] + b[3], a[4] + b[4], a[5] or b[5]]


def shared_turns(a: bytes, b: bytes) -> int:
    depth, end = 0, min(len(a), len(b))
    while depth < end and a[depth : depth + TURN] == b[depth : depth + TURN]:
        depth += TURN
    return depth // TURN


def _name(key: bytes, depth: int) -> bytes:
    return hashlib.blake2b(key[: depth * TURN], digest_size=16).digest()


def merge_paths(paths: list[Path], whole: bool, named: bool) -> tuple[list[list], list[Path]]:
    """Finished nodes of the trie over sorted ``paths``, and the paths left open.

    Neighbours are linked by the number of turns they share.  The links are taken from
    the deepest up; each joins two components of a union-find, whose subtrees meet in
    a branching node there.  Between branchings a component climbs node by node.

    Unless the paths are the ``whole`` trie, nodes on the first and last one may go on
    in the neighbouring parts.  These stay open: their paths are returned, with all
    finished subtrees contracted to what hangs on each node.  A finished node names its
    parent if that is still open; ``named`` gives the finished nodes names as well.
    """
    top = list(range(len(paths)))
    depth = [len(sizes) for _, sizes, _ in paths]
    hung = [dict(h) for _, _, h in paths]
    none: Hung = [0, None, 0, 0, 0, None]
    node = [h.pop(d, none) for h, d in zip(hung, depth, strict=True)]
    waiting: list[list[list]] = [[] for _ in paths]
    border: list[dict[int, Hung] | None] = [None] * len(paths)
    if not whole:
        border[0], border[-1] = {}, {}
    left_open = [(p, b) for p, b in zip(paths, border, strict=True) if b is not None]
    finished: list[list] = []

    def root(i: int) -> int:
        while top[i] != i:
            top[i] = i = top[top[i]]
        return i

    def close(c: int) -> list | None:
        """Ends the component's present node; None if it stays open."""
        key, sizes, _ = paths[c]
        d, (n, first, children, leaves, saved, ends) = depth[c], node[c]
        opened = border[c]
        if opened is not None:
            if node[c] is not none:
                opened[d] = node[c]
            parent = _name(key, d) if waiting[c] else None
            for child in waiting[c]:
                child[9] = parent
        else:
            for child in waiting[c]:
                child[2] = first
        finished.extend(waiting[c])
        waiting[c] = []
        if opened is not None:
            return None
        saved += (n - 1) * sizes[d - 1] if d else 0
        return [first, d, None, n, children, leaves if children else 1, saved, ends or NO_ENDS, _name(key, d) if named else None, None]

    def climb(c: int, to: int) -> None:
        while depth[c] > to:
            child = close(c)
            depth[c] -= 1
            node[c] = hung[c].pop(depth[c], none)
            if child:
                node[c] = _join(node[c], [child[3], child[0], 1, child[5], child[6], None])
                waiting[c].append(child)

    shared = [0] + [shared_turns(a[0], b[0]) for a, b in zip(paths, paths[1:], strict=False)]
    for i in sorted(range(1, len(paths)), key=lambda i: -shared[i]):
        a, b = root(i - 1), root(i)
        climb(a, shared[i])
        climb(b, shared[i])
        if len(waiting[a]) + len(hung[a]) < len(waiting[b]) + len(hung[b]):
            keep, gone = b, a
        else:
            keep, gone = a, b
        node[keep] = _join(node[a], node[b])
        waiting[keep] += waiting[gone]
        for d, h in hung[gone].items():
            hung[keep][d] = _join(hung[keep][d], h) if d in hung[keep] else h
        border[keep] = border[a] if border[a] is not None else border[b]
        top[gone] = keep
        waiting[gone], hung[gone] = [], {}
    c = root(0)
    climb(c, 0)
    last = close(c)
    if last:
        finished.append(last)
    return finished, [(key, sizes, opened) for (key, sizes, _), opened in left_open]


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Path]:
    """A path for each distinct conversation; the parts of its member list follow each other."""
    key = None
    for row in (r for batch in batches for r in batch.to_pylist()):
        if key is None or row["key"] != key:
            if key is not None:
                yield key, sizes, {len(sizes): [n, first, 0, 0, 0, ends.hexdigest()]}
            key, sizes, n, first, ends = row["key"], row["sizes"], 0, row["first"], hashlib.sha256()
        ends.update((("," if n else "") + row["members"]).encode())
        n, first = n + row["n"], min(first, row["first"])
    if key is not None:
        yield key, sizes, {len(sizes): [n, first, 0, 0, 0, ends.hexdigest()]}


def _open_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[Path]:
    for row in (r for batch in batches for r in batch.to_pylist()):
        yield row["key"], row["sizes"], {h["depth"]: list(h.values())[1:] for h in row["hung"]}


def _merge_sorted(rows: DataFrame, first_pass: bool, whole: bool) -> DataFrame:
    """Applies :func:`merge_paths` to each partition of sorted paths, part by part."""

    schema = to_arrow_schema(StructType.fromDDL(f"{NODES}, {PATHS}"))
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows_of(paths: list[Path]) -> Iterator[pa.RecordBatch]:
            nodes, opened = merge_paths(paths, whole, named=not first_pass)
            out = [dict(zip(names, node, strict=False)) for node in nodes]
            fields = ("depth", "n", "first", "children", "leaves", "saved", "ends")
            for key, sizes, hung in opened:
                out.append({"key": key, "sizes": sizes, "hung": [dict(zip(fields, (d, *h), strict=True)) for d, h in hung.items()]})
            for i in range(0, len(out), 20_000):
                yield pa.RecordBatch.from_pylist(out[i : i + 20_000], schema)

        part, turns = [], 0
        for path in (_conversations if first_pass else _open_paths)(batches):
            part.append(path)
            turns += len(path[1]) + 1
            if not whole and turns >= TURNS_AT_ONCE and len(part) >= LEAST_AT_ONCE:
                yield from rows_of(part)
                part, turns = [], 0
        if part:
            yield from rows_of(part)

    return stored(rows.mapInArrow(run, f"{NODES}, {PATHS}"), "prefix_trie")


def distinct_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``key`` (turn digests in order), ``sizes`` and members of each distinct conversation,
    in parts of neighbouring conv_ids."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256), 1, 2 * TURN)
    turn = F.struct(F.col("turn"), digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select("conv_id", turn.alias("turn"))
    rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True).where("conv_id is not null")
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    whole = whole.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("key"), F.col("turns.size").alias("sizes"))
    members = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    return whole.groupBy("key", F.shiftright("conv_id", ID_BITS).alias("part")).agg(
        F.any_value("sizes").alias("sizes"), F.count("*").alias("n"), F.min("conv_id").alias("first"), members.alias("members")
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of a conversation, from the root (no turns) on.

    ``turns`` has conv_id, turn, role and text; a conversation's turns are ordered by
    ``turn`` (null first; equal ones by a digest of role and text).  ``conversations``
    lists every conv_id, so that those without turns count as well.  Null roles and
    texts are empty; rows without a conv_id are left out; other columns are ignored.

    - ``conv_id``, ``depth``: the smallest member and the number of turns; members are
      the ``n_convs`` conversations that start like this
    - ``parent_conv_id``: ``conv_id`` of the beginning that is one turn shorter
    - ``n_children``, ``n_leaves``: distinct next turns, and beginnings below this one
      (itself included) that no conversation continues
    - ``saved_tokens``: bytes of text that need no second pass below and at this node if
      all members share what they have in common
    - ``ends_sha256``: digest of the comma-joined conv_ids that end here

    Distinct conversations are sorted by their turns over all partitions.  Each part of
    the order becomes a forest of its own, see :func:`merge_paths`; only its first and
    last path go on to the next pass, until one task can hold them all.  A conversation's
    turn digests and text sizes have to fit into a task, its texts do not.
    """
    parts = stored(distinct_conversations(turns, conversations), "conversations")
    passes = [_merge_sorted(parts.repartitionByRange("key").sortWithinPartitions("key", "part"), True, False)]
    while True:
        opened = passes[-1].where("key is not null").select("key", "sizes", "hung")
        size = opened.agg(F.coalesce(F.sum(F.size("sizes") + 1), F.lit(0)), F.count("*")).first()
        whole = size[0] <= TURNS_AT_ONCE or size[1] <= LEAST_AT_ONCE
        tasks = 1 if whole else math.ceil(size[0] / TURNS_AT_ONCE)
        passes.append(_merge_sorted(opened.repartitionByRange(tasks, "key").sortWithinPartitions("key"), False, whole))
        if whole:
            break
    nodes = [p.where("depth is not null").drop("key", "sizes", "hung") for p in passes]
    later = nodes[1]
    for more in nodes[2:]:
        later = later.union(more)
    every = nodes[0].union(later)
    names = later.select(F.col("name").alias("parent"), F.col("conv_id").alias("above"))
    below = every.where("parent is not null").join(names, "parent").withColumn("parent_conv_id", F.col("above"))
    columns = [c for c in every.columns if c not in ("name", "parent")]
    return every.where("parent is null").select(*columns).union(below.select(*columns))
