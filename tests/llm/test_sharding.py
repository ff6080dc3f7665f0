"""Shards: equal texts together, near equal bytes, slots without gaps."""

from __future__ import annotations

import zlib
from collections import defaultdict

from cdrscope.llm.sharding import shard_documents
from cdrscope.sources.tables import read_table


def check(documents, **options) -> list[int]:
    texts = {r["doc_id"]: r["text"] or "" for r in documents.collect()}
    rows = shard_documents(documents, **options).collect()
    assert {r["doc_id"] for r in rows} == texts.keys() and len(rows) == len(texts)
    shards, homes, slots = [0] * options.get("shards", 8), {}, defaultdict(list)
    for r in rows:
        data = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        assert homes.setdefault(data, r["shard"]) == r["shard"]
        shards[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return shards


def test_corpus(spark, corpus):
    sizes = check(read_table(spark, corpus, "documents"))
    assert max(sizes) - min(sizes) < 0.01 * sum(sizes) / 8


def test_odd_texts_and_a_text_that_fills_half_the_table(make_documents, odd_documents, no_documents):
    check(odd_documents, shards=3)
    sizes = check(make_documents(["same"] * 500 + [f"other {i}" for i in range(250)]), shards=4, bundles=64)
    assert max(sizes) == 2500
    assert shard_documents(no_documents).count() == 0
