"""Language identification on documents it never saw, and on odd ones."""

from __future__ import annotations

from cdrscope.llm import language
from cdrscope.llm.queries import languages
from cdrscope.sources.tables import read_table


def test_held_out_accuracy(spark, corpus):
    labels = {r["doc_id"]: r["lang"] for r in read_table(spark, corpus, "documents").collect()}
    rows = [r for r in languages(spark, corpus).collect() if r["held_out"] and labels[r["doc_id"]]]
    assert len(rows) > 250
    assert sum(r["lang_pred"] == labels[r["doc_id"]] for r in rows) / len(rows) > 0.97


def test_odd_texts(spark, odd_documents, no_documents):
    examples = spark.createDataFrame(
        [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), ("lost", None), (None, "fr")],
        "text string, lang string")
    prototypes = language.learn_prototypes(examples)
    assert list(prototypes) == ["de", "en"]
    rows = {r["doc_id"]: r for r in language.identify_languages(odd_documents, prototypes).collect()}
    assert all(rows[i]["lang_pred"] == "und" and rows[i]["score"] == 0 for i in (0, 1, 2))
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    assert language.identify_languages(no_documents, prototypes).count() == 0
    nothing = language.identify_languages(odd_documents, language.learn_prototypes(no_documents))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}
