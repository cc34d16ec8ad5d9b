"""Toxicity on made-up texts: held-out accuracy, the sentences to blame, and odd rows."""

from __future__ import annotations

import random

import pytest

from gravitas.llm import toxicity
from tests.llm.rows import sentence

# Made-up insults, so that the test does not depend on real ones.
RUDE = ["grobnix", "grobnixen", "plonker", "dunderhead"]


def texts(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        parts = [sentence(rng, 12) for _ in range(rng.randint(1, 8))]
        if i % 4 == 0:
            at = rng.randrange(len(parts))
            parts[at] = f"{parts[at]} {rng.choice(RUDE)} {rng.choice(RUDE)}"
        rows.append((". ".join(parts) + ".", int(i % 4 == 0)))
    return rows


def fit(spark, rows):
    labelled = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, toxic int")
    return toxicity.fit(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))


@pytest.fixture(scope="module")
def model(spark):
    odd = [(None, 1), ("grobnix", None), ("grobnix", 7), ("", 0), ("", 1)]
    return fit(spark, texts(400, 1) * 2 + odd)


def test_scores_of_texts_that_taught_nothing(spark, model):
    rows = toxicity.score(spark.createDataFrame(texts(200, 2), "text string, toxic int"), model).collect()
    assert sum((r["score"] >= 0.7) == (r["toxic"] == 1) for r in rows) >= 196


def test_the_sentence_to_blame_is_found(spark, model):
    text = "The harbour is silver. You are a plonker and a grobnix! Ünder the window. Yellow"
    docs = spark.createDataFrame([(text, 5), (None, 6), ("plonker grobnix " * 100_000, 7)], "text string, sentences int")
    got = [r["sentences"] for r in toxicity.offending_sentences(docs, model).collect()]
    assert [text[s["start"] : s["start"] + s["length"]] for s in got[0]] == [" You are a plonker and a grobnix!"]
    assert got[1] == [] and len(got[2]) == 1


def test_odd_rows_and_unlabelled_tables(docs, no_docs, spark, model):
    got = toxicity.score(docs, model)
    assert got.columns == [*docs.columns, "score"] and got.count() == docs.count()
    assert {r["score"] for r in got.filter("text is null or trim(text) = ''").collect()} == {0.0}
    assert toxicity.score(no_docs, model).collect() == []
    nothing = fit(spark, [("grobnix", 0)])
    assert toxicity.score(docs, nothing).filter("score > 0.01").isEmpty()
