"""Language identification with hyperdimensional profiles.

Each letter has a random vector of bits, derived from its code point. A
letter trigram is bound by rotating the vectors by their place and combining
them with XOR; a text's profile is the sum of its trigram vectors, bits read
as -1 and 1. A language's prototype is the sum over its labelled texts, and a
text gets the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrscope.llm.arrow import record, slices
from cdrscope.llm.words import PLACES, mix

#: Length of a profile: 64 bits per word.
WORDS = 16
UNKNOWN = "und"
SUMS = pa.schema([("lang", pa.string()), ("place", pa.int32()), ("total", pa.int64())])
ANSWER = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])


def letter_vectors(codes: np.ndarray) -> np.ndarray:
    """The random bits of each code point, as ``WORDS`` 64-bit integers."""
    return mix(mix(codes.astype(np.uint64))[:, None] + PLACES[:WORDS])


def weighted_sum(bits: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of the rows of ``bits``, each taken as often as its count says.

    Rows are added once per binary digit of their counts, in runs short
    enough for bytes, which is many times faster than a product of floats.
    """
    total = np.zeros(bits.shape[1], np.int64)
    for digit in range(int(counts.max()).bit_length()):
        rows = bits[counts >> digit & 1 == 1]
        for at in range(0, len(rows), 255):
            total += rows[at:at + 255].sum(axis=0, dtype=np.uint8).astype(np.int64) << digit
    return total


def profile(text: str | None) -> np.ndarray | None:
    """Sum of the text's trigram vectors; None if it has no letter."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    alphabet, places = np.unique(codes, return_inverse=True)
    is_letter = np.array([chr(code).isalpha() for code in alphabet.tolist()])
    if not is_letter.any():
        return None
    # Everything between two words becomes one gap, the symbol at place 0.
    places = np.where(is_letter[places], places + 1, 0)
    places = places[(places > 0) | np.append(True, places[:-1] > 0)]
    alphabet = np.append(np.uint32(ord(" ")), alphabet)
    size = len(alphabet)
    trigrams, counts = np.unique(
        (places[:-2] * size + places[1:-1]) * size + places[2:], return_counts=True)
    vectors = letter_vectors(alphabet)
    total = np.full(64 * WORDS, -counts.sum())
    for at in range(0, len(trigrams), 4096):
        run = trigrams[at:at + 4096]
        bound = (np.roll(vectors, 2, axis=1)[run // size**2]
                 ^ np.roll(vectors, 1, axis=1)[run // size % size] ^ vectors[run % size])
        total += 2 * weighted_sum(np.unpackbits(bound.view(np.uint8), axis=1), counts[at:at + 4096])
    return total


def learn_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Prototype of every language in ``labelled`` (text, lang).

    Rows without a language or without a letter teach nothing. The result has
    one vector per language, however many texts there are.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            for text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                if (found := profile(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + found
        for lang, total in sums.items():
            yield record(SUMS, {"lang": [lang] * len(total), "place": range(len(total)), "total": total})

    rows = labelled.where("lang is not null").select("text", "lang")
    sums = (rows.mapInArrow(add_up, "lang string, place int, total long")
            .groupBy("lang", "place").agg(F.sum("total").alias("total")))
    prototypes: dict[str, np.ndarray] = {}
    for row in sums.collect():
        prototypes.setdefault(row["lang"], np.zeros(64 * WORDS))[row["place"]] = row["total"]
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(prototypes.items()) if v.any()}


def best_match(text: str | None, names: list[str], matrix: np.ndarray) -> tuple[str, float]:
    """The language with the largest cosine, and that cosine (0 if negative); ``und`` and 0 without letters."""
    found = profile(text) if names else None
    size = 0 if found is None else np.linalg.norm(found)
    if not size:
        return UNKNOWN, 0.0
    cosines = matrix @ found / size
    best = int(cosines.argmax())
    return names[best], min(1.0, max(0.0, float(cosines[best])))


def identify_languages(documents: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """Language of every whole text: doc_id, lang_pred, score.

    score is the cosine with the language's prototype, 0 if negative. Texts
    that are null or have no letter, and all texts if no language was learned,
    get ``und`` and 0. Equal cosines go to the first language by name.
    Repeated rows each give a row.
    """
    names, matrix = [*prototypes], np.array([*prototypes.values()])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [best_match(text, names, matrix) for text in batch.column(1).to_pylist()]
            yield record(ANSWER, {"doc_id": batch.column(0), "lang_pred": [lang for lang, _ in found],
                                  "score": [score for _, score in found]})

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(identify, "doc_id long, lang_pred string, score double")


def keep_known_languages(
    documents: DataFrame, prototypes: dict[str, np.ndarray], least_score: float = 0.05, least_length: int = 50,
) -> DataFrame:
    """Rows of ``documents``, with all columns, whose text is in a learned language.

    Texts without a letter go, and so do those whose best cosine is below
    ``least_score``, as of a script that no learned language uses; texts of
    fewer than ``least_length`` characters say too little to be judged so.
    Without any learned language only texts without a letter go.
    """
    names, matrix = [*prototypes], np.array([*prototypes.values()])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            known = [best_match(t, names, matrix)[1] >= least_score
                     if names and len(t or "") >= least_length else profile(t) is not None for t in texts]
            yield batch.filter(pa.array(known, pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
