"""Score texts for toxicity and find the sentences at fault, from labels of whole texts.

Nobody labels sentences, so the model learns them: a text is toxic if any of
its sentences is, and its score is the noisy-or of theirs. A sentence's score
is logistic in the letter 5-grams it holds, of which only those count that
toxic texts hold clearly more often than others do.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrscope.llm.arrow import record, slices
from cdrscope.llm.words import PLACES
from cdrscope.session import cut_lineage

GRAM, GRAM_BITS = 5, 20
#: Longer stretches without a full stop are cut, in words.
SENTENCE_WORDS = 40
STOPS = ".!?\n…。"
COUNTS = pa.schema([("gram", pa.int32()), ("toxic", pa.int32()), ("texts", pa.int64())])
HELD = pa.schema([("toxic", pa.int32()), ("sentences", pa.int64()), ("owner", pa.list_(pa.int32())),
                  ("gram", pa.list_(pa.int32()))])
SCORED = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("sentences", pa.list_(pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])))])


class Model(NamedTuple):
    """Weights of letter 5-grams, and the logit of a sentence without any of them."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """For each code point: 1 for a letter, 2 for the end of a sentence, else 0."""
    kinds = np.array([chr(code).isalpha() for code in range(0x110000)], np.uint8)
    kinds[[ord(c) for c in STOPS]] = 2
    return kinds


def lower(text: str) -> str:
    """Text in lower case, each character at its old place."""
    small = text.lower()
    return small if len(small) == len(text) else "".join(
        s if len(s := c.lower()) == 1 else c for c in text)


def sentence_grams(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed 5-grams of a text, the number of each one's sentence, and where the sentences start.

    Everything between two words is one gap, which is part of the 5-grams.
    """
    codes = np.frombuffer(f" {lower(text or '')} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = _kinds()[codes]
    letter = kind == 1
    kept = np.flatnonzero(letter | np.append(True, letter[:-1]))
    symbols = np.where(letter[kept], codes[kept], 0).astype(np.uint64)
    count = len(symbols) - 1
    if not count:
        return np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Gaps at the end let every symbol but the first be the second one of a 5-gram.
    symbols = np.append(symbols, np.zeros(GRAM - 2, np.uint64))
    grams = sum(symbols[i:i + count] * PLACES[i] for i in range(GRAM)) >> np.uint64(64 - GRAM_BITS)
    # A 5-gram belongs to the sentence of its second symbol; a gap belongs to the sentence before it.
    stop = (np.cumsum(kind == 2) - (kind == 2))[kept[1:]]
    word = np.cumsum(symbols == 0)[:count]
    new = np.append(True, stop[1:] != stop[:-1])
    first = np.flatnonzero(new)
    run = (word - word[first][np.cumsum(new) - 1]) // SENTENCE_WORDS
    new[1:] |= run[1:] != run[:-1]
    # The text's first character stands at place 1.
    return grams.astype(np.int32), np.cumsum(new) - 1, kept[np.flatnonzero(new) + 1] - 1


def held_grams(text: str | None, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sentence, place in the known grams) pairs, each once, and the sentences' starts.

    ``known`` maps a hashed 5-gram to its place, or -1.
    """
    grams, owner, starts = sentence_grams(text)
    places = known[grams]
    chosen = np.flatnonzero(places >= 0)
    width = np.int64(known.max(initial=0)) + 1
    pairs = np.unique(owner[chosen] * width + places[chosen])
    return pairs // width, pairs % width, starts


def places_of(grams: np.ndarray) -> np.ndarray:
    """Table from each hashed 5-gram to its place in ``grams``, -1 elsewhere."""
    known = np.full(1 << GRAM_BITS, -1, np.int64)
    known[grams] = np.arange(len(grams))
    return known


def fit_noisy_or(
    toxic: np.ndarray, sentences: np.ndarray, text: np.ndarray, owner: np.ndarray, gram: np.ndarray,
    grams: int, rounds: int = 150, step: float = 0.2, decay: float = 1e-5,
) -> tuple[np.ndarray, float]:
    """Weights and bias with the least log loss of noisy-or scores, by Adam.

    ``toxic`` and ``sentences`` have an entry per text; ``text`` one per
    sentence that holds grams; ``owner`` and ``gram`` one per gram held.
    """
    plain = sentences - np.bincount(text, minlength=len(toxic))
    weights, bias = np.full(grams, 0.1), -8.0
    mean, spread = np.zeros(grams + 1), np.zeros(grams + 1)
    for turn in range(1, rounds + 1):
        logit = np.bincount(owner, weights[gram], len(text)) + bias
        # Minus the log of the chance that no sentence is toxic.
        total = np.bincount(text, np.logaddexp(0, logit), len(toxic)) + plain * np.logaddexp(0, bias)
        pull = np.where(toxic == 1, -1 / np.maximum(np.expm1(np.minimum(total, 700)), 1e-12), 1.0)
        slope = pull[text] / (1 + np.exp(-logit))
        by_gram = np.bincount(gram, slope[owner], grams) / len(toxic) + decay * weights
        by_bias = (slope.sum() + (pull * plain).sum() / (1 + np.exp(-bias))) / len(toxic)
        gradient = np.append(by_gram, by_bias)
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        move = step * mean / (1 - 0.9**turn) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, float(bias)


def _sample(documents: DataFrame, labels: DataFrame, max_texts: int) -> DataFrame:
    """toxic and text of up to ``max_texts`` different labelled texts, picked by hash."""
    keys = documents.select("doc_id", F.xxhash64("text").alias("key"))
    marked = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    picked = (keys.join(marked, "doc_id").groupBy("key", "toxic").agg(F.min("doc_id").alias("doc_id"))
              .orderBy(F.xxhash64("key", F.lit(1)), "toxic").limit(max_texts))
    # No more rows than max_texts, so they may be sent to all tasks.
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("key")).join(
        F.broadcast(picked), ["doc_id", "key"])
    return rows.groupBy("key", "toxic").agg(F.first("text").alias("text")).select("toxic", "text")


def learn_toxicity(
    documents: DataFrame, labels: DataFrame, max_texts: int = 20_000, least_deviation: float = 5.0,
) -> Model:
    """Learn from ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic: 0 or 1).

    At most ``max_texts`` different texts are learned from, picked by hash. A
    5-gram counts if toxic texts hold it ``least_deviation`` standard
    deviations more often than by chance. Other labels than 0 and 1, and
    labels without a document, teach nothing; with a single label, or none,
    every text scores 0, or 1 if all are toxic.
    """
    sample = cut_lineage(_sample(documents, labels, max_texts))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.zeros((2, 1 << GRAM_BITS), np.int64)
        for batch in slices(batches):
            for toxic, text in zip(*(c.to_pylist() for c in batch.columns)):
                texts[toxic, np.unique(sentence_grams(text)[0])] += 1
        toxic, gram = np.nonzero(texts)
        yield record(COUNTS, {"gram": gram, "toxic": toxic, "texts": texts[toxic, gram]})

    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Model(np.zeros(0, np.int64), np.zeros(0), np.inf if 1 in sizes else -np.inf)
    share = sizes[1] / (sizes[0] + sizes[1])
    texts = F.sum("texts")
    excess = F.sum(F.col("texts") * F.col("toxic")) - texts * share
    chosen = (sample.mapInArrow(count, "gram int, toxic int, texts long").groupBy("gram")
              .agg((excess / F.sqrt(texts * share * (1 - share))).alias("deviation"))
              .where(F.col("deviation") >= least_deviation).select("gram"))
    grams = np.sort(np.array([r["gram"] for r in chosen.collect()], np.int64))  # at most 2**GRAM_BITS

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = places_of(grams)
        for batch in slices(batches):
            rows = []
            for toxic, text in zip(*(c.to_pylist() for c in batch.columns)):
                owner, gram, starts = held_grams(text, known)
                rows.append((toxic, len(starts), owner, gram))
            yield record(HELD, dict(zip(HELD.names, zip(*rows))))

    held = sample.mapInArrow(hold, "toxic int, sentences long, owner array<int>, gram array<int>").toArrow()
    own = np.repeat(np.arange(held.num_rows), [len(x) for x in held["owner"]])
    flat = lambda name: held[name].combine_chunks().flatten().to_numpy().astype(np.int64)
    sentence, owner = np.unique(own << 32 | flat("owner"), return_inverse=True)
    return Model(grams, *fit_noisy_or(held["toxic"].to_numpy(), held["sentences"].to_numpy(), sentence >> 32,
                                      owner, flat("gram"), len(grams)))


def score_toxicity(documents: DataFrame, model: Model, least_sentence: float = 0.1) -> DataFrame:
    """doc_id, score (0 to 1) and the offending sentences of every whole text.

    ``sentences`` has start, end (code points) and score of each sentence that
    scores ``least_sentence`` or more, in order. Null texts and texts without
    a letter hold no sentence and score 0. Repeated rows each give a row.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = places_of(model.grams)
        for batch in slices(batches):
            scores, found = [], []
            for text in batch.column(1).to_pylist():
                owner, gram, starts = held_grams(text, known)
                numbers, own = np.unique(owner, return_inverse=True)
                logit = np.bincount(own, model.weights[gram], len(numbers)) + model.bias
                clean = np.logaddexp(0, logit).sum()
                if len(starts) > len(numbers):
                    clean += (len(starts) - len(numbers)) * np.logaddexp(0, model.bias)
                scores.append(float(-np.expm1(-clean)))
                ends = np.append(starts[1:], len(text or ""))
                found.append([{"start": starts[n], "end": ends[n], "score": p}
                              for n, p in zip(numbers, 1 / (1 + np.exp(-logit))) if p >= least_sentence])
            yield record(SCORED, {"doc_id": batch.column(0), "score": scores, "sentences": found})

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(
        score, "doc_id long, score double, sentences array<struct<start:long,end:long,score:double>>")
