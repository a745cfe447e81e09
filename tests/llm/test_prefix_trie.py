"""The conversation trie against a dictionary of all beginnings, on made-up turns."""

import hashlib
import random
from collections import defaultdict

import pytest

from fleetlens.llm import prefix_trie


def _trie(conversations):
    """Expected rows from conv_id -> list of (role, text)."""
    members, children = defaultdict(set), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[b] for b in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[b] for b in below)
        ends = ",".join(map(str, sorted(c for c in members[node] if len(conversations[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(members[node]), len(node), parent, len(members[node]), len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: (r[1], r[0]))


def _made_up(n, seed):
    rng = random.Random(seed)
    found = {0: [], 1: []}
    for c in range(2, n):
        old = found[rng.choice(list(found))]
        turns = old[: rng.randint(0, len(old))] if rng.random() < 0.8 else []
        turns = turns + [(rng.choice(["user", "assistant", ""]), rng.choice(["", "né", "x", "yy"])) for _ in range(rng.choice([0, 0, 1, 2, 5]))]
        found[c * (1 if c % 3 else 9000)] = turns
    return found


@pytest.mark.parametrize(("at_once", "least"), [(100_000, 16), (40, 3)])
def test_nodes_are_those_of_all_beginnings(spark, monkeypatch, at_once, least):
    monkeypatch.setattr(prefix_trie, "TURNS_AT_ONCE", at_once)
    monkeypatch.setattr(prefix_trie, "LEAST_AT_ONCE", least)
    conversations = _made_up(400, at_once)
    rows = [(c, i or None, r or None, t or None, 1) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "x", 1)], "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in [*conversations, *conversations, None]], "conv_id long")
    found = sorted(map(tuple, prefix_trie.conversation_trie(turns, ids).collect()), key=lambda r: (r[1], r[0]))
    assert found == _trie(conversations)


def test_parts_merge_like_the_whole():
    """Any cut of the sorted paths gives the same nodes as one merge."""
    for seed in range(60):
        conversations = _made_up(random.Random(seed).choice([2, 3, 9, 60]), seed)
        by_key = defaultdict(list)
        for c, turns in conversations.items():
            by_key[b"".join(hashlib.md5(repr(t).encode()).digest() for t in turns)].append(c)
        paths = []
        for key, members in sorted(by_key.items()):
            sizes = [len(t[1]) for t in conversations[members[0]]]
            paths.append((key, sizes, {len(sizes): [len(members), min(members), 0, 0, 0, str(members)]}))
        whole, left = prefix_trie.merge_paths(paths, whole=True, named=False)
        assert not left
        step, nodes, opened = random.Random(seed).randint(1, 9), [], []
        for i in range(0, len(paths), step):
            done, paths_left = prefix_trie.merge_paths(paths[i : i + step], whole=False, named=False)
            nodes += done
            opened += paths_left
        done, _ = prefix_trie.merge_paths(opened, whole=True, named=True)
        above = {n[8]: n[0] for n in done}
        found = [[*n[:2], above[n[9]] if n[9] else n[2], *n[3:8]] for n in nodes + done]
        assert sorted(found, key=str) == sorted((n[:8] for n in whole), key=str)


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.conversation_trie(turns, turns).count() == 0
