"""Benchmark leaks: copies, edited copies and clean documents."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np

from cdrscope.llm.decontaminate import Seeds, align, find_leaks
from cdrscope.llm.queries import benchmark_leaks
from cdrscope.llm.words import hash_words
from cdrscope.sources.tables import read_table


def test_alignment_matches_the_textbook_recurrence():
    rng = random.Random(2)
    for _ in range(50):
        a, b = ([rng.choice(b"abcd") for _ in range(rng.randint(1, 15))] for _ in range(2))
        table, best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)], 0
        for i, x in enumerate(a, 1):
            for j, y in enumerate(b, 1):
                table[i][j] = max(0, table[i - 1][j - 1] + (2 if x == y else -1),
                                  table[i - 1][j] - 2, table[i][j - 1] - 2)
                best = max(best, table[i][j])
        as_words = lambda s: hash_words([bytes([c]) for c in s])
        assert align(as_words(a), as_words(b))[0] == best


def test_every_full_copy_in_the_corpus_is_found(spark, corpus):
    flat = lambda text: f" {' '.join((text or '').lower().split())} "
    items = {r["item_id"]: flat(r["text"]) for r in read_table(spark, corpus, "benchmark").collect()}
    documents = {r["doc_id"]: flat(r["text"]) for r in read_table(spark, corpus, "documents").collect()}
    copies = {(d, i) for d, text in documents.items() for i, item in items.items() if item in text}
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in benchmark_leaks(spark, corpus).collect()}
    assert copies and copies == {pair for pair, score in found.items() if score == 1}


def test_edited_copies_and_clean_documents(spark, make_documents, odd_documents, no_documents):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(900)]
    items = [" ".join(rng.sample(words, 40)) for _ in range(20)]
    filler = lambda: " ".join(rng.choices(words, k=200))

    def edited(text, share):
        return " ".join("edit" if rng.random() < share else w for w in text.split())

    texts = [f"{filler()} {edited(item, 0.12)} {filler()}" for item in items] + [filler() for _ in range(50)]
    benchmark = spark.createDataFrame(
        [(f"q{i}", t) for i, t in enumerate(items)] + [("null", None), ("blank", " "), (None, items[0])],
        "item_id string, text string")
    found = find_leaks(make_documents(texts), benchmark, block_items=6).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, f"q{i}") for i in range(20)} | {(0, None)}
    assert all(abs(r["first_word"] - 200) < 5 and abs(r["n_words"] - 40) < 5 for r in found)
    assert find_leaks(no_documents, benchmark).count() == 0
    assert find_leaks(odd_documents, benchmark).count() == 0
    assert find_leaks(odd_documents, benchmark.where("false")).count() == 0


def test_no_edited_copy_above_the_score_is_lost(spark, make_documents):
    """Made-up items of 2 to 40 words, copied with 20 and 25 % of their words replaced, next to full copies."""
    rng = random.Random(6)
    items = [[f"w{rng.randrange(5000)}" for _ in range(length)] for length in [*range(2, 17), 16, 16, 24, 40] * 4]
    filler = lambda: [f"f{rng.randrange(5000)}" for _ in range(30)]
    texts, expected = [], set()
    for number, item in enumerate(items):
        spread = [*item]
        spread[5::8] = ["edit"] * len(spread[5::8])
        copies = [item, spread]
        for share in (0.2, 0.25):
            copy = [*item]
            for place in rng.sample(range(len(item)), int(share * len(item))):
                copy[place] = "edit"
            copies.append(copy)
        for copy in copies:
            if align(hash_words(item), hash_words(copy))[0] >= 0.6 * 2 * len(item):
                expected.add((len(texts), number))
            texts.append(" ".join(filler() + copy + filler()))
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(make_documents(texts), benchmark).collect()}
    assert len(expected) > 250 and expected <= found


def test_memory_stays_bounded_on_a_repeated_word(spark):
    """A made-up text of 10 MB that repeats one word, against an item of 60 such words."""
    words = hash_words(["word"] * 2_000_000)
    seeds = Seeds({0: words[:60]}, 3)
    tracemalloc.start()
    (number, starts), = seeds.find(words, np.array([30]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert number == 0 and starts.tolist() == list(range(-57, len(words) - 2))
    assert peak < 300_000_000


def test_seeds_equal_a_plain_scan():
    draw = np.random.default_rng(2)
    items = {i: draw.integers(0, 6, n).astype(np.uint64) for i, n in enumerate((9, 5, 14))}
    words = draw.integers(0, 6, 400).astype(np.uint64)
    grams = lambda x: [tuple(x[i:i + 3].tolist()) for i in range(len(x) - 2)]
    expected = {}
    for number, item in items.items():
        known = {g for g in grams(item) if g in grams(words)}
        if sum(g in known for g in grams(item)) >= 2:
            expected[number] = sorted({i - j for i, a in enumerate(grams(words))
                                       for j, b in enumerate(grams(item)) if a == b})
    assert expected and expected == {
        number: starts.tolist() for number, starts in Seeds(items, 3).find(words, np.array([2, 2, 2]))}
