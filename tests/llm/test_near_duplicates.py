"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from cdrscope.llm import near_duplicates as near_duplicates_module
from cdrscope.llm.near_duplicates import near_duplicates
from cdrscope.sources.tables import read_table


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    n = min(5, len(words))
    return frozenset(zip(*(words[i:] for i in range(n))))


def brute_force(texts: dict, similarity: int) -> dict:
    """doc_id to (set size, smallest id in its group), by comparing every pair that shares a shingle."""
    sets, holders = {i: shingles(t) for i, t in texts.items()}, defaultdict(list)
    group = {i: i for i in texts}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in sorted(sets):
        shared = defaultdict(int)
        for s in sets[i]:
            for j in holders[s]:
                shared[j] += 1
            holders[s].append(i)
        for j, both in shared.items():
            if 100 * both >= similarity * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return {i: (len(sets[i]), root(i)) for i in texts}


def found(documents, **options) -> dict:
    rows = near_duplicates(documents, **options).collect()
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}


@pytest.mark.parametrize("similarity", [80, 85])
def test_groups_match_all_pairs(spark, corpus, similarity):
    documents = read_table(spark, corpus, "documents")
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    assert found(documents, similarity=similarity) == brute_force(texts, similarity)


def test_copies_linked_only_through_their_original(make_documents):
    """Copies with different edits are alike only to the original and to a few neighbours."""
    rng, words = random.Random(3), [f"w{i}" for i in range(400)]
    texts = [" ".join(words)]
    for copy in range(60):
        edited = list(words)
        for place in rng.sample(range(400), 6):
            edited[place] = f"edit{copy}x{place}"
        texts.append(" ".join(edited))
    chain = [f"c{i}" for i in range(300)]
    texts += [" ".join(chain[3 * step:200 + 3 * step]) for step in range(30)]
    rng.shuffle(texts)
    expected = brute_force(dict(enumerate(texts)), 85)
    for cell_shingles in (2_000, 200_000):
        assert found(make_documents(texts), similarity=85, cell_shingles=cell_shingles) == expected


@pytest.mark.parametrize("listed_pairs", [10_000, 0])
def test_pages_of_one_template(make_documents, monkeypatch, listed_pairs):
    """Pages that share most of their words, some of them copied with edits, in more blocks than are compared pairwise."""
    monkeypatch.setattr(near_duplicates_module, "LISTED_PAIRS", listed_pairs)
    rng, frame = random.Random(11), [f"frame{i}" for i in range(150)]
    texts = []
    for page in range(500):
        own = [f"p{page}w{i}" for i in range(rng.choice([15, 25, 40, 70]))]
        words = frame + own
        texts.append(" ".join(words))
        for copy in range(page % 3):
            edited = list(words)
            for place in rng.sample(range(len(words)), 2 + copy):
                edited[place] = f"edit{rng.random()}"
            texts.append(" ".join(edited[:len(words) - 5 * copy]))
    rng.shuffle(texts)
    for similarity in (80, 90):
        assert found(make_documents(texts), similarity=similarity, cell_shingles=5_000) == brute_force(
            dict(enumerate(texts)), similarity)


def test_odd_texts(odd_documents, no_documents):
    texts = {r["doc_id"]: r["text"] for r in odd_documents.collect()}
    assert found(odd_documents) == brute_force(texts, 80)
    assert found(no_documents) == {}
