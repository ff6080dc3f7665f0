"""Fixtures of the corpus tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def corpus(data_dir) -> str:
    """A folder with the corpus tables."""
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def make_documents(spark):
    """A documents table from texts, numbered from 0, with columns that clash with results."""
    def make(texts):
        rows = [(i, text, None, "made-up", 1, "x") for i, text in enumerate(texts)]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, n_chars long, component_id string")
    return make


#: Made-up odd texts: missing, blank, control characters, one huge word, accents apart from their letter.
ODD_TEXTS = [None, "", " \n\t ", "a", "word " * 5, "word " * 5, "x" * 70_000, "Ünï e\u0301 \x1c\u00a0 <|endoftext|> 'll",
             "one two three four five six " * 4000, "\u2028 \u3000 \u2029 東京 \U0001f600"]


@pytest.fixture(scope="session")
def odd_documents(make_documents):
    return make_documents(ODD_TEXTS)


@pytest.fixture(scope="session")
def no_documents(make_documents):
    return make_documents([])
