"""Stages of the corpus pipeline on small made-up documents with odd rows."""

import random

import pytest

import corpus_pipeline as pipeline

rng = random.Random(8)
LETTERS = {"a1": "abcdeilnorst", "b2": "кларисонптеу"}


def prose(lang, n):
    return " ".join("".join(rng.choices(LETTERS[lang], k=rng.randint(2, 9))) for _ in range(n))


GOOD = {i: (lang, prose(lang, 150)) for i, lang in enumerate(["a1", "b2"] * 20)}
SHARED = prose("a1", 70)
ROWS = [(i, text, lang, len(text), "own", f"row {i}") for i, (lang, text) in GOOD.items()] + [
    (100, None, "a1", 0, "own", None), (101, "", None, 0, "own", None), (102, "12 -- 34", "a1", 8, "own", None),
    (103, GOOD[0][1], "a1", 1, "own", "copy of 0"), (3, GOOD[3][1], "b2", 1, "own", "row 3 again"),
    (5, prose("a1", 160), "a1", 1, "own", "other text of 5"), (None, prose("a1", 170), "a1", 1, "own", "no id"),
    (104, "and again " * 200, "a1", 1, "own", "repeats"), (105, f"{prose('a1', 90)} {SHARED}", "a1", 1, "own", None),
    (106, f"{SHARED} {prose('a1', 95)}", "a1", 1, "own", None)]
# ``score``, ``kept`` and ``document`` are also names that stages use.
SCHEMA = "doc_id long, text string, lang string, n_chars long, score string, `kept` string, document string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "own") for r in ROWS], SCHEMA).repartition(3)


def run_stages(spark, docs):
    results = {}
    for name, stage in pipeline.STAGES:
        docs = stage(spark, docs, "").persist()
        results[name] = docs
    return results


def test_stages_keep_clean_documents_and_their_columns(spark, docs):
    made = run_stages(spark, docs)
    for name in ("language", "quality", "near duplicates", "repeated passages"):
        assert made[name].columns == docs.columns
        assert all((r.score, r.document) == ("own", "own") for r in made[name].collect())
    ids = {name: [r.doc_id for r in rows.select("doc_id").collect()] for name, rows in made.items()}
    for name in ids:
        assert set(GOOD) <= set(ids[name])  # clean documents stay
    assert not {100, 101, 102} & set(ids["language"]) and 104 not in ids["quality"]
    last = made["near duplicates"].collect()
    assert sorted(r.doc_id for r in last if r.doc_id is not None) == sorted([*GOOD, 5, 105, 106])
    assert sum(r.kept == "no id" for r in last) == 1 and sum(r.doc_id == 5 for r in last) == 2
    cut = {(r.doc_id, r.kept): r for r in made["repeated passages"].collect()}
    assert all(r.n_chars == len(r.text) for r in cut.values())
    assert SHARED not in cut[105, None].text + cut[106, None].text
    assert cut[0, "row 0"].text == GOOD[0][1]


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_stages_on_an_empty_table_and_on_empty_texts(spark, docs, name, stage):
    assert stage(spark, docs.where("false"), "").count() == 0
    odd = docs.where("text IS NULL OR text = ''")
    assert stage(spark, odd, "").count() == (0 if name in ("language", "quality") else 2)
