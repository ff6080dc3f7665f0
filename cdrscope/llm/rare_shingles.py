"""Buckets of documents that share one of their rarest shingles.

Put every set's shingles in one order, rarest first. Two sets that are nearly
equal can't differ in all of their first ones, so documents without a common
shingle there needn't be compared. Pages of one template differ just there:
they share no bucket, however many they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdrscope.llm.arrow import slices
from cdrscope.llm.words import hash_ngrams, hash_words, split_words


def _shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """One row per shingle of each text, with the number of shingles in that text."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                found = np.unique(hash_ngrams(hash_words(split_words(text)), shingle_words)).view(np.int64)
                size = len(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(size, doc_id, np.int64)), pa.array(np.full(size, size, np.int64)), pa.array(found)],
                    ["doc_id", "n_shingles", "bucket"])

    return texts.select("doc_id", "text").mapInArrow(split, "doc_id long, n_shingles long, bucket long")


def rare_buckets(texts: DataFrame, similarity: int, shingle_words: int) -> DataFrame:
    """bucket, doc_id, n_shingles and indexed: the documents by their rarest shingles.

    Of two documents at least ``similarity`` percent alike, the one with fewer
    shingles (either, if equal) is indexed in a bucket that also holds the other.
    """
    shingles = _shingles(texts, shingle_words)
    counts = shingles.groupBy("bucket").agg(F.count(F.lit(1)).alias("holders"))
    order = Window.partitionBy("doc_id").orderBy("holders", "bucket")
    # So many shingles can differ from a larger document, and from one of any size.
    fewer = F.floor(F.col("n_shingles") * (100 - similarity) / (100 + similarity))
    most = F.floor(F.col("n_shingles") * (100 - similarity) / 100)
    return (shingles.join(counts, "bucket").withColumn("place", F.row_number().over(order))
            .where((F.col("place") <= most + 1) & (F.col("holders") > 1))
            .select("bucket", "doc_id", "n_shingles", (F.col("place") <= fewer + 1).alias("indexed")))
