"""The trie of conversations against one built from plain dictionaries."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from cdrscope.llm.queries import conversation_prefixes

TURNS = "conv_id long, turn int, role string, text string, node string, depth int"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, ids in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(ids) - 1) * len(path[-1][1]) if path else 0
    rows = set()
    for path, ids in members.items():
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(path))
        rows.add((ids[0], len(path), members[path[:-1]][0] if path else None, len(ids), children[path],
                  leaves[path], saved[path], sha256(ends.encode()).hexdigest()))
    return rows


def table(spark, conversations):
    rows = [(i, n, *turn, "x", 1) for i, turns in conversations.items() for n, turn in enumerate(turns)]
    return (spark.createDataFrame(rows, TURNS).repartition(3),
            spark.createDataFrame([(i,) for i in conversations], "conv_id long"))


@pytest.mark.parametrize("limits", [{}, {"block_turns": 5, "block_ids": 3}])
def test_trie_equals_a_plain_one(spark, monkeypatch, limits):
    # Made-up turns from a small set, so that openings repeat; one conversation is longer than a block.
    draw, words = np.random.default_rng(3), ["", "a", "bb", "\U0001f600\U0001f600\U0001f600"]
    conversations = {
        i: [(("user", "assistant")[n % 2], words[draw.integers(4)]) for n in range(draw.integers(0, 6))]
        for i in range(-5, 120)}
    conversations[7] = [("user", "a")] * 23
    conversations[8] = [("user", "a")] * 15
    from cdrscope.llm import prefix_trie
    build = prefix_trie.build_trie
    monkeypatch.setattr(prefix_trie, "build_trie", lambda *tables: build(*tables, **limits))
    found = conversation_prefixes(*table(spark, conversations)).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain_trie(conversations)


def test_odd_turns(spark):
    # Made-up turns: a null turn comes first, null role and text are empty, a repeated row is a turn.
    rows = [(1, 0, "user", "b"), (1, None, None, None), (2, 5, "", ""), (2, 6, "user", "b"), (2, 6, "user", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = conversation_prefixes(turns, turns.select("conv_id").distinct()).collect()
    assert set(map(tuple, found)) == plain_trie({
        1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b"), ("user", "b")]})


def test_no_conversations(spark):
    assert conversation_prefixes(*table(spark, {})).count() == 0
