"""Find copies of benchmark items in training documents, edited ones included.

1. Every word n-gram of an item is a seed. A copy that still reaches the score
   keeps a certain number of them, whichever words were edited, so documents
   with fewer can't hold one.
2. The other documents are aligned with the item around those places by the
   Smith-Waterman algorithm on words, and reported from a given score.

No copy is lost on the way to the alignment. Items are handled in blocks of
bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrscope.llm.arrow import record, slices
from cdrscope.llm.words import hash_ngrams, hash_words, split_words

MATCH, MISMATCH, GAP = 2, -1, 2
#: Starts that may be held before equal ones are merged.
MOST_STARTS = 1 << 20
LEAK = pa.schema([("doc_id", pa.int64()), ("item", pa.int32()), ("score", pa.float64()),
                  ("first_word", pa.int64()), ("n_words", pa.int64())])


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment score and the end of its part of the passage."""
    slope = GAP * np.arange(len(passage))
    above, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        row = np.maximum(above[:-1] + np.where(passage == word, MATCH, MISMATCH), above[1:] - GAP)
        # A gap in the item carries a score to the right, GAP less per word.
        row = np.maximum.accumulate(np.maximum(row, 0) + slope) - slope
        if (top := int(row.max())) > best:
            best, end = top, int(row.argmax()) + 1
        above = np.concatenate(([0], row))
    return best, end


def kept_ngrams(length: int, n: int, score: float) -> int:
    """How many n-grams of an item of ``length`` words every copy with ``score`` keeps at least.

    A replaced word breaks up to n of them, one put in n - 1, and one missing
    at either end 1; each also costs points, of which a copy can lose only so many.
    """
    lost = (1 - score) * MATCH * length
    broken = lost * max(n / (MATCH - MISMATCH), (n - 1) / GAP, 1 / MATCH)
    return math.ceil(length - n + 1 - broken - 1e-9)  # less a rounding error


def seed_length(length: int, ngram: int, score: float) -> int:
    """The longest n-gram, up to ``ngram``, of which every copy keeps one; short items need shorter ones."""
    return next((n for n in range(min(ngram, length), 1, -1) if kept_ngrams(length, n, score) > 0), 1)


class Seeds:
    """All n-grams of some items, to look up those of a document."""

    def __init__(self, items: dict[int, np.ndarray], n: int):
        grams = {number: hash_ngrams(words, n) for number, words in items.items()}
        hashes = np.concatenate([*grams.values()])
        order = np.argsort(hashes, kind="stable")
        self.n = n
        self.items = np.repeat([*grams], [len(g) for g in grams.values()])[order]
        self.places = np.concatenate([np.arange(len(g)) for g in grams.values()])[order]
        self.hashes, self.starts, self.counts = np.unique(
            hashes[order], return_index=True, return_counts=True)

    def find(self, words: np.ndarray, least: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Items with ``least`` or more of their n-grams in a document, and where each would start there."""
        hashes = hash_ngrams(words, self.n)
        known = np.searchsorted(self.hashes[:-1], hashes)
        at = np.flatnonzero(self.hashes[known] == hashes)
        if not len(at):
            return
        # The document's places by hash, in runs.
        order = np.argsort(known[at], kind="stable")
        found, first, size = np.unique(known[at][order], return_index=True, return_counts=True)
        at = at[order]
        counts = self.counts[found]
        seeds = np.arange(counts.sum()) + np.repeat(self.starts[found] - np.cumsum(counts) + counts, counts)
        run = np.repeat(np.arange(len(found)), counts)
        items = self.items[seeds]
        numbers, kept = np.unique(items, return_counts=True)
        for number in numbers[kept >= least[numbers]].tolist():
            own = np.flatnonzero(items == number)
            yield number, self._starts(at, first[run[own]], size[run[own]], self.places[seeds[own]])

    @staticmethod
    def _starts(at: np.ndarray, first: np.ndarray, size: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where an item would start, by each of its seeds, without repeats.

        Many seeds may stand at many places, so starts are merged on the way.
        """
        held, count, least = [], 0, 0
        for a, n, place in zip(first.tolist(), size.tolist(), places.tolist()):
            held.append(at[a:a + n] - place)
            count += n
            if count > 2 * least + MOST_STARTS:
                held = [np.unique(np.concatenate(held))]
                count = least = len(held[0])
        return np.unique(np.concatenate(held))


def passages(starts: np.ndarray, length: int, slack: int, words: int) -> list[tuple[int, int]]:
    """Stretches of a document to align, from where the item would start; overlaps merge."""
    out = []
    for at in starts.tolist():
        start, stop = max(0, at - slack), min(words, at + length + slack)
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(stop, out[-1][1])
        else:
            out.append((start, stop))
    return out


def _find_in_block(
    documents: DataFrame, items: list[tuple[object, np.ndarray]], score: float, ngram: int,
) -> DataFrame:
    """doc_id, item (its place in ``items``), score, first_word, n_words."""
    texts = [words for _, words in items]
    lengths = [seed_length(len(words), ngram, score) for words in texts]
    least = np.array([max(1, kept_ngrams(len(words), n, score)) for words, n in zip(texts, lengths)])
    seeds = [Seeds({i: words for i, words in enumerate(texts) if lengths[i] == n}, n) for n in set(lengths)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = hash_words(split_words(text))
                for number, starts in (hit for some in seeds for hit in some.find(words, least)):
                    item, best = texts[number], (0, 0, 0)
                    slack = int((1 - score) * MATCH * len(item) / GAP) + 1  # words put in cost a gap each
                    for start, stop in passages(starts, len(item), slack, len(words)):
                        # Without enough of the item's words no order of them reaches the score.
                        if np.isin(item, words[start:stop]).sum() >= kept_ngrams(len(item), 1, score):
                            value, end = align(item, words[start:stop])
                            best = max(best, (value, start, start + end))
                    value, start, end = best
                    if value and value >= score * MATCH * len(item):
                        # The same alignment backwards ends where the copy starts.
                        n_words = align(item[::-1], words[start:end][::-1])[1]
                        found.append((doc_id, number, value / MATCH / len(item), end - n_words, n_words))
            if found:
                yield record(LEAK, dict(zip(LEAK.names, zip(*found))))

    return documents.mapInArrow(
        search, "doc_id long, item int, score double, first_word long, n_words long")


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, score: float = 0.6, ngram: int = 3,
    block_items: int = 10_000,
) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, score, first_word, n_words.

    ``benchmark`` has item_id and text, ``documents`` doc_id (long) and text.
    score is 1 for a full copy and falls by 1.5 words' share for each word
    replaced; the best passage per document and item is reported, with its
    place in words. Null texts and items without a word match nothing;
    repeated rows on either side each give their own rows.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.select("item_id", "text").where("text is not null")
    blocks = items.count() // block_items + 1
    spark, found = documents.sparkSession, []
    kind = benchmark.schema["item_id"].dataType.simpleString()
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        hashed = [(r["item_id"], w) for r in part if len(w := hash_words(split_words(r["text"])))]
        if hashed:
            names = spark.createDataFrame(
                [(i, item_id) for i, (item_id, _) in enumerate(hashed)], f"item int, item_id {kind}")
            leaks = _find_in_block(rows, hashed, score, ngram)
            found.append(leaks.join(F.broadcast(names), "item").drop("item"))
    columns = ["doc_id", "item_id", "score", "first_word", "n_words"]
    if not found:
        return spark.createDataFrame(
            [], f"doc_id long, item_id {kind}, score double, first_word long, n_words long")
    return reduce(DataFrame.union, found).select(*columns)
