"""Toxicity scores: held-out accuracy, located sentences and odd texts."""

from __future__ import annotations

import numpy as np
import pytest

from cdrscope.llm import toxicity
from cdrscope.llm.queries import toxicity_scores
from cdrscope.sources.tables import read_table

#: A made-up insult and made-up harmless words.
INSULT, WORDS = "grobnik", ["river", "stone", "cloud", "garden", "window", "paper", "silver", "morning"]


@pytest.fixture(scope="module")
def invented(spark):
    """Made-up texts of six sentences; every fourth holds the insult in one of them."""
    draw, rows = np.random.default_rng(5), []
    for doc_id in range(400):
        sentences = [" ".join(draw.choice(WORDS, 6)) for _ in range(6)]
        if doc_id % 4 == 0:
            sentences[draw.integers(6)] += f" {INSULT}"
        rows.append((doc_id, ". ".join(sentences) + ".", int(doc_id % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_offending_sentence_is_found(spark, invented):
    model = toxicity.learn_toxicity(invented.drop("toxic"), invented.select("doc_id", "toxic"))
    texts = {r["doc_id"]: r["text"] for r in invented.collect()}
    for row in toxicity.score_toxicity(invented, model).collect():
        assert (row["score"] >= 0.5) == (row["doc_id"] % 4 == 0)
        if row["doc_id"] % 4 == 0:
            worst = max(row["sentences"], key=lambda s: s["score"])
            part = texts[row["doc_id"]][worst["start"]:worst["end"]]
            assert INSULT in part and part.count(".") == 1


def test_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = toxicity_scores(spark, folder).where("held_out").join(read_table(spark, folder, "labels"), "doc_id").collect()
    caught = [r["predicted"] for r in rows if r["toxic"] == 1]
    alarms = [r["predicted"] for r in rows if r["toxic"] == 0]
    assert np.mean(caught) >= 0.85 and np.mean(alarms) <= 0.01


def test_grams_and_sentences_of_a_text():
    text = "Ab, cd!  İx ef.\nGh"
    grams, owner, starts = toxicity.sentence_grams(text)
    plain = toxicity.sentence_grams("ab cd İx ef gh")[0]
    assert grams.tolist() == plain.tolist() and len(set(grams.tolist())) == len(" ab cd ix ef gh ") - 1
    assert [text[s] for s in starts] == ["A", "İ", "G"]
    assert np.bincount(owner).tolist() == [6, 6, 3]
    long = toxicity.sentence_grams("word " * 100)
    assert long[2].tolist() == [0, 200, 400]


def test_odd_texts_and_labels(spark, invented, odd_documents, no_documents):
    labels = invented.select("doc_id", "toxic")
    model = toxicity.learn_toxicity(invented, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(odd_documents, model).collect()}
    assert len(scores) == odd_documents.count() and scores[0] == scores[1] == scores[2] == 0
    assert all(0 <= s <= 1 for s in scores.values())
    assert toxicity.score_toxicity(no_documents, model).count() == 0
    for chosen, expected in (("toxic = 1", 1.0), ("toxic = 0", 0.0), ("toxic = 9", 0.0)):
        single = toxicity.learn_toxicity(invented, labels.where(chosen))
        found = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(odd_documents, single).collect()}
        assert found[0] == 0 and found[4] == expected
