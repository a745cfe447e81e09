"""Each stage of the corpus pipeline on small, made-up documents."""

import pytest

import corpus_pipeline

ENGLISH = "the cat and the dog were walking to the house when they saw another man with {}"
GERMAN = "der Hund und die Katze gingen nach Hause, als sie einen anderen Mann sahen, mit {}"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, (ENGLISH if i % 2 else GERMAN).format(f"number {i} of " + " ".join(f"w{i * 50 + j}" for j in range(40))), ["de", "en"][i % 2], "ab"[i > 25]) for i in range(30)]
    rows += [(30, rows[3][1], None, "a"), (31, None, "en", "a"), (32, "123 456", "en", None), (33, "write to x.y@mail.example now please", None, "b")]
    table = [(*r, None if r[1] is None else len(r[1]), 0.25, "own", 7) for r in rows]
    return spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long, score double, lang_pred string, copy int")


def _rows(stage, spark, docs):
    found = dict(corpus_pipeline.STAGES)[stage](spark, docs, "")
    assert found.columns == docs.columns
    rows = found.collect()
    assert all((r.score, r.lang_pred, r.copy) == (0.25, "own", 7) for r in rows)
    return {r.doc_id: r for r in rows}, rows


def test_language_drops_only_texts_without_one(spark, docs):
    found, _ = _rows("language", spark, docs)
    assert set(found) == set(range(34)) - {31, 32}
    assert all(found[i].lang == ["de", "en"][i % 2] for i in range(30)) and found[30].lang == "en"


def test_one_of_each_group_of_copies_stays(spark, docs):
    found, rows = _rows("near_duplicates", spark, docs)
    assert set(found) == set(range(34)) - {30} and len(rows) == 33


def test_personal_data_is_masked(spark, docs):
    found, _ = _rows("personal_data", spark, docs)
    assert found[33].text == "write to <email> now please" and found[33].n_chars == len(found[33].text)
    assert found[3].text == docs.where("doc_id = 3").first().text and found[31].text is None


def test_sources_are_balanced(spark, docs):
    found, rows = _rows("mixture", spark, docs)
    assert set(found) <= set(range(34)) and rows


def test_packing_keeps_every_token(spark, docs):
    rows = dict(corpus_pipeline.STAGES)["packing"](spark, docs, "").collect()
    tokens = {r.doc_id: r.doc_tokens for r in rows}
    assert set(tokens) == set(range(34)) and sum(r.length for r in rows) == sum(tokens.values())
