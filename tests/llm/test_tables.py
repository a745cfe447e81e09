"""Operators over whole tables against brute force on small, made-up rows."""

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import components, fingerprints, lattice_scores, mixing, ngram_join, queries, sharding, topk_search

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def _shingles(text, n):
    words = [w for w in SPACE.split(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def _components(links, nodes):
    top = {i: i for i in nodes}

    def root(i):
        while top[i] != i:
            i = top[i]
        return i

    for a, b in links:
        x, y = sorted((root(a), root(b)))
        top[y] = x
    return {i: root(i) for i in nodes}


def _edited(rng, words, share):
    return " ".join(w if rng.random() > share else f"new{rng.random()}" for w in words)


@pytest.fixture(scope="module")
def near_copies():
    """Texts around the similarity bound, made up for the test: families of edited copies, exact copies, odd rows."""
    rng = random.Random(11)
    rows = [None, "", " \n", "one", "ONE", "one two", "One\ttwo", "a b c d e f g", "a b c d e f g h"]
    shared = " ".join(f"p{i}" for i in range(60))
    for family in range(12):
        words = [f"w{rng.randint(0, 400)}" for _ in range(rng.randint(8, 300))]
        rows += [_edited(rng, words, rng.choice([0, 0.005, 0.01, 0.02, 0.05])) for _ in range(rng.randint(2, 25))]
        rows.append(f"{shared} {_edited(rng, words, 0.9)}")
    rows += [" ".join(["x"] * 5000)] * 3
    return list(enumerate(rows, start=5))


@pytest.mark.parametrize(("words", "per_cent"), [(3, 90), (5, 80)])
def test_links_are_those_of_all_pairs(spark, near_copies, words, per_cent):
    sets = {i: _shingles(t, words) for i, t in near_copies}
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= per_cent * len(sets[a] | sets[b])
    ]
    expected = _components(links, sets)
    docs = spark.createDataFrame(near_copies, "doc_id long, text string")
    found = ngram_join.link_near_duplicates(docs, words=words, similarity=per_cent / 100).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), expected[i]) for i in sets}
    kept = ngram_join.keep_one_of_each(docs, words=words, similarity=per_cent / 100)
    assert {r.doc_id for r in kept.collect()} == set(expected.values())
    assert ngram_join.link_near_duplicates(docs.limit(0)).count() == 0


def test_large_groups_meet_by_size(spark, monkeypatch):
    """A made-up chain of texts, each half like the next, between families of copies of
    growing size; with blocks of 8 sets and without broadcasts."""
    monkeypatch.setattr(ngram_join, "ROW_BLOCK", 8)
    rng, texts = random.Random(8), []
    for step in range(40):
        words = [f"w{i}" for i in range(60 * step, 60 * step + 120 + 10 * step)]
        texts += [_edited(rng, words, rng.choice([0.002, 0.01, 0.03])) for _ in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [_shingles(t, 3) for t in texts]
    links = [(a, b) for b in range(len(sets)) for a in range(b) if 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b])]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = ngram_join.link_near_duplicates(docs, words=3, similarity=0.8).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {r.id: r.component_id for r in found} == _components(links, range(len(texts)))


def test_repeated_keys_keep_one_row_of_each_text(spark):
    """Rows made up for the test: key 2 has three texts, keys 1, 4 and 7 repeat a row."""
    rng = random.Random(4)
    a, b, c, d = ([f"{name}{i}" for i in range(200)] for name in "abcd")
    near = {name: " ".join([*words[:-1], "other"]) for name, words in (("a", a), ("b", b), ("c", c))}
    a, b, c, d = map(" ".join, (a, b, c, d))
    rows = [(1, a), (1, a), (2, near["a"]), (2, b), (2, c), (3, near["b"]), (4, near["c"]), (4, near["c"]), (5, d), (6, ""), (7, None), (7, None)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter((r.id, r.component_id) for r in ngram_join.link_near_duplicates(docs).collect())
    assert found == {(1, 1): 2, (2, 1): 1, (2, 2): 2, (3, 2): 1, (4, 2): 2, (5, 5): 1, (6, 6): 1, (7, 7): 2}
    kept = Counter((r.doc_id, r.text) for r in ngram_join.keep_one_of_each(docs).collect())
    assert kept == Counter([(1, a), (2, b), (2, c), (5, d), (6, ""), (7, None)])


def test_large_groups_are_checked_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "ROW_BLOCK", 8)
    monkeypatch.setattr(ngram_join, "COLUMN_BLOCK", 50)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(150)]
    rows = [(i, _edited(rng, words, 0.012)) for i in range(90)]
    sets = {i: _shingles(t, 3) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and 10 * len(sets[a] & sets[b]) >= 9 * len(sets[a] | sets[b])]
    found = ngram_join.link_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=3, similarity=0.9)
    assert {r.id: r.component_id for r in found.collect()} == _components(links, sets)


def test_components_of_paths_and_stars(spark):
    rng = random.Random(4)
    nodes = list(range(300))
    rng.shuffle(nodes)
    links = [*zip(nodes[:100], nodes[1:101], strict=True), *[(nodes[150], n) for n in nodes[151:200]], (7, 7)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    expected = _components(links, nodes)
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.component for r in found.collect()} == {n: expected[n] for n in linked}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprints_follow_weighted_jaccard(spark):
    rng = random.Random(8)
    rows, expected = [], []
    for i in range(150):
        a = [f"w{i}.{rng.randint(0, 150)}" for _ in range(400)]
        b = a[: rng.randint(0, 400)] + [f"v{i}.{rng.randint(0, 150)}" for _ in range(200)]
        x, y = Counter(a), Counter(b)
        rows.append((i, " ".join(a), " ".join(b)))
        expected.append(sum((x & y).values()) / sum((x | y).values()))
    rows += [(150, None, ""), (151, "a b", "a  b"), (152, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, one string, two string")
    found = fingerprints.fingerprint_texts(docs, ["one", "two"])
    near = {r.doc_id: r.near for r in found.select("doc_id", fingerprints.likeness(F.col("one"), F.col("two")).alias("near")).collect()}
    errors = np.array([near[i] - e for i, e in enumerate(expected)])
    assert abs(errors.mean()) < 0.02 and errors.std() < 0.09
    assert (near[150], near[151], near[152]) == (1, 1, 0)
    assert fingerprints.fingerprint_texts(docs.limit(0), ["one", "two"]).count() == 0


def test_fingerprints_weigh_a_frequent_word(spark, monkeypatch):
    shared = " ".join(f"w{i}" for i in range(40))
    rows = [(i, f"{shared} a{i}", f"{shared} a{i}" + f" often{i}" * 5000) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, one string, two string")
    found = fingerprints.fingerprint_texts(docs, ["one", "two"])
    near = found.agg(F.avg(fingerprints.likeness(F.col("one"), F.col("two")))).first()[0]
    assert abs(near - 41 / 5041) < 0.02
    kept = sorted(found.collect())
    monkeypatch.setattr(fingerprints, "FARTHEST", 1e30)
    assert kept == sorted(fingerprints.fingerprint_texts(docs, ["one", "two"]).collect())


def test_edited_texts_use_the_next_document(spark, odd):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    order = sorted(texts, reverse=True)
    after = dict(zip(order, [*order[1:], order[0]], strict=True))
    rows = queries.document_fingerprints(spark, odd).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        text, cut = texts[r.doc_id], len(texts[r.doc_id]) // 3
        edited = text[: len(text) - cut] + texts[after[r.doc_id]][:cut]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_next <= 1 and (r.fingerprint == r.edited_fingerprint) <= (r.near_edited == 1)


def test_neighbours_of_scattered_ids(spark):
    rng = random.Random(6)
    ids = sorted({rng.randint(-(2**62), 2**62) >> rng.choice([0, 20, 50, 58]) for _ in range(700)}, reverse=True)
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    found = {r.doc_id: (r.next_id, r.next_text) for r in fingerprints.with_next_text(docs).collect()}
    assert found == {i: (n, f"t{n}") for i, n in zip(ids, [*ids[1:], ids[0]], strict=True)}


def test_shards_keep_their_laws(spark, sf001):
    rows = queries.document_shards(spark, sf001).collect()
    assert all(r.grown_shard in (r.shard, 24) for r in rows) and len({r.shard for r in rows}) == 24
    for shard in range(24):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    keys = spark.range(40_000).select("id", sharding.rendezvous_shard(F.col("id"), [1, 0, 3]).alias("shard"))
    counts = {r.shard: r["count"] for r in keys.groupBy("shard").count().collect()}
    assert set(counts) == {0, 2} and abs(counts[2] / 40_000 - 0.75) < 0.01


def test_mixture_meets_its_weights(spark):
    sizes = {"a": 6000, "b": 500, "c": 20, None: 1000}
    rows = [(i, s, "text") for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, copy string")
    mixed = mixing.mix_sources(docs, {"a": 2, "c": 4, "b": 0}, size=14_000)
    counts = Counter(r.source for r in mixed.collect())
    assert counts["b"] == 0
    for source, wanted in (("a", 4000), ("c", 8000), (None, 2000)):
        assert abs(counts[source] - wanted) < 5 * math.sqrt(wanted)
    again = mixing.mix_sources(docs.repartition(5), {"a": 2, "c": 4, "b": 0}, size=14_000)
    assert Counter(mixed.collect()) == Counter(again.collect())
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_poisson_counts(spark):
    table = spark.range(1).select(mixing.poisson_table(F.lit(2.5)).alias("t")).first().t
    chance, total = math.exp(-2.5), 0.0
    for k, found in enumerate(table):
        total += chance
        assert abs(found - total) < 1e-12
        chance *= 2.5 / (k + 1)


def test_top_products_are_exact(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "SHARD_ROWS", 300)
    monkeypatch.setattr(topk_search, "QUERY_ROWS", 7)
    rng = np.random.default_rng(3)
    data = [(i, [float(np.float32(x)) for x in rng.normal(size=8) * rng.choice([0.1, 1])]) for i in range(1500)]
    data += [(1500 + i, data[i % 3][1]) for i in range(60)]
    odd = [(2000, None), (2100, [1.0, None] * 4), (2200, [float("nan")] * 8), (2300, [float("inf")] * 8), (2400, [1.0, 2.0]), (2401, [3.0, 1.0]), (2500, [])]
    table = spark.createDataFrame(data + odd, "vec_id long, embedding array<float>")
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in [*data, odd[4], odd[5], odd[6]]}
    found = {}
    for r in topk_search.top_products(table, table.where("vec_id % 100 = 0")).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    for q in [i for i in whole if i % 100 == 0]:
        scores = sorted((-sum(map(int.__mul__, whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        assert sorted(found.get(q, [])) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores[:10])]
    assert topk_search.top_products(table.limit(0), table.limit(0)).count() == 0


def _all_segmentations(word, first, inner, unknown):
    total = 0.0
    for cuts in range(2 ** (len(word) - 1)):
        parts, at = [], 0
        for i in range(1, len(word) + 1):
            if i == len(word) or cuts >> (i - 1) & 1:
                parts.append(word[at:i])
                at = i
        chance = lattice_scores.WORD_ENDS
        for n, part in enumerate(parts):
            known = (inner if n else first).get(part, unknown if len(part) == 1 else None)
            chance *= 0.0 if known is None else math.exp(known) * (1 - lattice_scores.WORD_ENDS if n else 1)
        total += chance * (1 - lattice_scores.TEXT_ENDS)
    return math.log(total)


def test_lattice_sums_over_all_segmentations():
    scores = {"▁a": -1.0, "▁ab": -2.0, "b": -3.0, "c": -4.0, "bc": -5.0, "abc": -6.0, "▁abc": -9.0, "▁Ab": -10.0}
    score = lattice_scores.word_scorer(scores)
    chances = lattice_scores.piece_chances(scores)
    for word in ("a", "ab", "abc", "abcabc", "xbcé"):
        assert abs(score(word) - _all_segmentations(word, *chances)) < 1e-9


def test_chances_of_all_tokens_sum_to_one(monkeypatch):
    monkeypatch.setattr(lattice_scores, "UNKNOWN", 1e-9)  # next to nothing for words with other letters
    score = lattice_scores.word_scorer({"▁a": -1.0, "▁ab": -2.0, "▁b": -7.0, "a": -3.0, "b": -4.0, "ba": -5.0})
    words = ["".join(w) for n in range(1, 14) for w in itertools.product("ab", repeat=n)]
    assert abs(sum(math.exp(score(w)) for w in ["", *words]) - 1) < 3e-3


def test_text_scores(spark, monkeypatch):
    monkeypatch.setattr(lattice_scores, "FREQUENT_WORDS", 3)
    rows = [(0, "the cat The dog"), (1, "the bird"), (2, None), (3, "zebra the cat"), (4, ""), (5, "y" * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in lattice_scores.score_texts(docs, F.col("doc_id") < 3, {"▁the": -1.0, "e": -2.0}).collect()}
    lists = {i: [*(t or "").lower().split(), ""] for i, t in rows}
    counts = Counter(w for i in range(3) for w in lists[i])
    n, v = sum(counts.values()), len(counts)
    for i, words in lists.items():
        base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words)
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert abs(r.base_score - base) < 1e-9 and r.score < 0
