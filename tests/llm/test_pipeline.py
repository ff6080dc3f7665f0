"""The corpus pipeline from end to end."""

from __future__ import annotations

import corpus_pipeline
from cdrscope.sources.tables import read_table


def test_stages_keep_columns_and_take_effect(spark, corpus):
    docs = read_table(spark, corpus, "documents")
    names = ["doc_id", "text", "lang", "source", "n_chars"]
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus)
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        assert docs.columns == names
        counts.append(docs.count())
    assert counts[1] > counts[2] > counts[3] == counts[4]


def test_odd_and_empty_documents(spark, corpus, odd_documents, no_documents):
    for docs in (odd_documents, no_documents):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, corpus)
            docs.count()


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark, corpus):
    """Made-up texts: document 5 has a text of its own and a copy of document 3; 7 comes twice."""
    text = lambda word: " ".join(f"{word}{i}" for i in range(40))
    leak = read_table(spark, corpus, "benchmark").first()["text"]
    rows = [(3, text("a")), (5, text("b")), (5, text("a")), (7, text("c")), (7, text("c")), (None, text("d")),
            (None, text("e")), (None, text("a")), (9, text("f")), (9, f"{text('g')} {leak}")]
    docs = spark.createDataFrame([(i, t, "en", "made-up", 1) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    once = corpus_pipeline.one_of_each_group(spark, docs, corpus)
    assert once.columns == docs.columns
    assert sorted(r["text"] for r in once.collect()) == sorted({t for _, t in rows})
    clean = corpus_pipeline.without_benchmark(spark, once, corpus).collect()
    assert sorted(r["text"][:2] for r in clean) == ["a0", "b0", "c0", "d0", "e0", "f0"]
