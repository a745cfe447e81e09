"""Periodic runs against a search over all periods, on made-up texts."""

import random

import pytest

from fleetlens.llm import periodic_runs


def _runs(words):
    """Every run by its definition: period by period, smallest first."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, p, n) for (s, n), p in found.items())


def _collapsed(words, runs):
    gone = {i for s, p, n in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that repeat themselves in many ways, among them odd ones."""
    rng = random.Random(5)
    rows = [None, "", " \n ", "a", "a a a a a", "a a a a a a", " a a a a a a a", "A a A a A a A a", "x " * 3000, "a\tb\x1ca\x0bb " * 9]
    for _ in range(150):
        words = []
        while len(words) < rng.choice([8, 40, 300]):
            part = [rng.choice("abc") for _ in range(rng.choice([1, 2, 3, 5, 8, 17, 40]))]
            part = (part * rng.choice([1, 1, 4, 5, 9]))[: rng.randint(1, 400)]
            words += part
        rows.append(" ".join(words))
    block = [f"w{rng.randint(0, 50)}" for _ in range(700)]
    rows.append(" ".join(["start", *(block * 5)[:3100], "end", *(["u", "v", "u", "w"] * 60)]))
    return [*rows, *rows[-3:], *rows[:6]]


def test_runs_are_those_of_the_definition(spark, texts):
    docs = spark.createDataFrame([(i, t, i % 3) for i, t in enumerate(texts)], "doc_id long, text string, text_id int")
    found = periodic_runs.find_periodic_runs(docs)
    assert found.columns == ["doc_id", "text", "text_id", "runs"]
    rows = {r.doc_id: r for r in periodic_runs.collapse_runs(found).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        expected = _runs(words)
        assert [(r.start, r.period, r.length) for r in rows[i].runs] == expected, text
        assert rows[i].text == _collapsed([w.decode() for w in words], expected)
        assert rows[i].text_id == i % 3


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, runs string")
    assert periodic_runs.collapse_runs(periodic_runs.find_periodic_runs(docs)).count() == 0
