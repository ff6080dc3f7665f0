"""Token blocks and packed sequences against the tokenizer on whole texts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cdrscope.llm import bitpack, packing, tokens
from cdrscope.session import fresh_folder
from cdrscope.sources.tables import read_table


def whole_text_ids(rows) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer())
    return {r["doc_id"]: tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2] for r in rows}


def ids(value: bytes) -> list[int]:
    return np.frombuffer(value, "<u4").tolist()


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_round_trip_and_random_access(bits):
    values = np.random.default_rng(bits).integers(0, 2**bits, bitpack.RUN + 77, np.uint32)
    packed = bitpack.pack_ids(values, bits)
    assert len(packed) == -(-len(values) * bits // 8)
    for start, stop in ((0, len(values)), (5, 5), (3, 1000), (bitpack.RUN - 1, len(values))):
        assert (bitpack.unpack_ids(packed, bits, start, stop) == values[start:stop]).all()


def test_token_blocks_hold_the_ids_of_whole_texts(spark, corpus, odd_documents):
    real = read_table(spark, corpus, "documents").withColumn("doc_id", F.col("doc_id") + 100)
    documents = real.select("doc_id", "text").union(odd_documents.select("doc_id", "text")).repartition(5)
    path = fresh_folder(spark, "test-blocks")
    bitpack.write_token_blocks(documents, path, block_ids=5000)
    expected, start = whole_text_ids(documents.collect()), 0
    found = {r["doc_id"]: r for r in bitpack.read_token_blocks(spark, path).collect()}
    assert found.keys() == expected.keys()
    for doc_id in sorted(expected):
        row = found[doc_id]
        assert (row["start"], row["n_tokens"]) == (start, len(expected[doc_id]))
        assert ids(row["ids"]) == expected[doc_id]
        start += len(expected[doc_id])


def test_no_documents_give_no_blocks(spark, no_documents):
    path = fresh_folder(spark, "test-blocks")
    bitpack.write_token_blocks(no_documents, path)
    assert bitpack.read_token_blocks(spark, path).count() == 0
    assert packing.pack_documents(no_documents).count() == 0


def test_sequences_hold_every_id_once_with_little_padding(spark, corpus, odd_documents):
    real = read_table(spark, corpus, "documents").withColumn("doc_id", F.col("doc_id") + 100)
    documents = real.select("doc_id", "text").union(odd_documents.select("doc_id", "text"))
    rows = packing.pack_documents(documents, group_bytes=1 << 20).collect()
    expected = whole_text_ids(documents.collect())
    for doc_id, all_ids in expected.items():
        pieces = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["start"])
        assert [r["start"] for r in pieces] == np.cumsum([0, *(r["length"] for r in pieces)])[:-1].tolist()
        assert sum((ids(r["ids"]) for r in pieces), []) == all_ids
        assert {r["doc_tokens"] for r in pieces} == {len(all_ids)}
    sequences = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert sequences.get(r["sequence_id"], 0) == r["offset"]
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 4096
    assert sum(sequences.values()) >= 0.99 * 4096 * (len(sequences) - 3)


def test_empty_texts_and_repeated_ids_are_spread_over_groups(spark):
    for rows in ("null", "''", "repeat('word ', id % 50)"):
        documents = spark.range(4000).selectExpr("cast(null as long) doc_id", f"cast({rows} as string) text")
        packed = packing.pack_documents(documents, group_bytes=10_000)
        assert packed.where("start = 0").count() == 4000
        groups = packed.groupBy(F.shiftright("sequence_id", 32)).count().collect()
        assert len(groups) > 20 and max(r["count"] for r in groups) < 400


def test_first_fit_decreasing_matches_a_plain_scan():
    sizes = np.random.default_rng(1).integers(1, 101, 300)
    bins = []
    for item in np.argsort(-sizes, kind="stable").tolist():
        room = next((b for b in bins if sum(sizes[i] for i in b) + sizes[item] <= 100), None)
        bins.append([item]) if room is None else room.append(item)
    assert packing.first_fit_decreasing(sizes, 100) == bins


def test_words_have_the_ids_that_the_tokenizer_gives_them():
    """Made-up words: accents composed and apart, capitals with special rules, numbers, marks and control strings."""
    definition = tokens.read_definition(None)
    known, tokenizer = tokens.WordIds(definition), Tokenizer.from_str(definition.text)
    words = ["Word", "word,", "WORD?!", "don't", "it's,", "ÜBER.", "éte", "été", "ΣΊΣΥΦΟΣ", "İstanbul", "straße", "ẞ",
             "ﬁne", "ª", "²", "x²", "word1", "<|endoftext|>", "a<|endoftext|>", "word gap", "ǅ", "ŉa", "", "...", "à", "'ll",
             "word'", "Kelvin", "東京,", *tokens.LETTERS]
    for word in words:
        assert ids(known.encode(word)) == [*tokenizer.encode(word, add_special_tokens=False).ids, 2], word
