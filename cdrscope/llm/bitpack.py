"""Token ids in fixed-width binary blocks.

A token file is a Parquet folder with one row per block. A block holds the
ids of whole documents, each id in the fewest bits that hold the vocabulary,
so the id at place ``i`` starts at bit ``i * bits``: NumPy unpacks any range
at once, and a reader needs only the block that holds a wanted position.

| column | content |
| --- | --- |
| shard | number of the writing task; shards follow each other in doc_id order |
| first | ids of the shard before this block |
| bits | bits per id |
| doc_ids | the block's documents |
| ends | for each document, the ids in the block up to its end |
| packed | the ids |
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdrscope.llm.arrow import record, slices
from cdrscope.llm.tokens import END_ID, read_definition, vocabulary_size, word_ids

BLOCK = pa.schema([
    ("shard", pa.int32()), ("first", pa.int64()), ("bits", pa.int32()),
    ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("packed", pa.binary()),
])
BLOCK_DDL = "shard int, first long, bits int, doc_ids array<long>, ends array<long>, packed binary"
DOCUMENT = pa.schema([
    ("shard", pa.int32()), ("doc_id", pa.int64()), ("first", pa.int64()),
    ("n_tokens", pa.int64()), ("ids", pa.binary()),
])
DOCUMENT_DDL = "shard int, doc_id long, first long, n_tokens long, ids binary"
#: Ids handled at once while packing; a multiple of 8, so runs end on whole bytes.
RUN = 1 << 16


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Each id in ``bits`` bits, most significant first, padded to a byte."""
    out = []
    for at in range(0, len(ids), RUN):
        wide = np.unpackbits(ids[at:at + RUN].astype(">u4").view(np.uint8)).reshape(-1, 32)
        out.append(np.packbits(wide[:, 32 - bits:]).tobytes())
    return b"".join(out)


def unpack_ids(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block, without touching the others."""
    out = [np.zeros(0, "<u4")]
    for at in range(start, stop, RUN):
        end = min(at + RUN, stop)
        skip = at * bits % 8
        raw = np.frombuffer(packed, np.uint8)[at * bits // 8:-(-end * bits // 8)]
        wide = np.zeros((end - at, 32), np.uint8)
        wide[:, 32 - bits:] = np.unpackbits(raw)[skip:skip + (end - at) * bits].reshape(-1, bits)
        out.append(np.packbits(wide).view(">u4").astype("<u4"))
    return np.concatenate(out)


def write_token_blocks(
    documents: DataFrame, path: str, tokenizer_file: str | None = None,
    end_id: int = END_ID, block_ids: int = RUN,
) -> None:
    """Encode every document and write the ids to ``path`` in doc_id order.

    ``documents`` has ``doc_id`` (long) and ``text``. A null text has no ids
    but the end id; a null doc_id sorts first; repeated rows are written as
    often as they come. A block closes at the first document end past
    ``block_ids`` ids. An existing path raises an error.
    """
    definition = read_definition(tokenizer_file)
    bits = max(1, (max(vocabulary_size(definition) - 1, end_id)).bit_length())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, shard = word_ids(definition), TaskContext.get().partitionId()
        doc_ids, ends, held, count, first = [], [], [], 0, 0

        def block() -> pa.RecordBatch:
            packed = pack_ids(np.frombuffer(b"".join(held), "<u4"), bits)
            return record(BLOCK, {
                "shard": [shard], "first": [first], "bits": [bits],
                "doc_ids": [doc_ids], "ends": [ends], "packed": [packed],
            })

        for batch in slices(batches):
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                held.append(ids_of.encode(text, end_id))
                count += len(held[-1]) // 4
                doc_ids.append(doc_id)
                ends.append(count)
                if count >= block_ids:
                    yield block()
                    doc_ids, ends, held, count, first = [], [], [], 0, first + count
        if held:
            yield block()

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, BLOCK_DDL).write.parquet(path)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file: doc_id, start, n_tokens, ids.

    ``start`` counts the ids of all documents before; ``ids`` holds
    little-endian 32-bit integers.
    """
    blocks = spark.read.schema(BLOCK_DDL).parquet(path)
    # One row per writing task, so one window over all of them stays small.
    sizes = blocks.groupBy("shard").agg(
        F.max(F.col("first") + F.element_at("ends", -1)).alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            row = {name: batch.column(name)[0].as_py() for name in batch.schema.names}
            ids = unpack_ids(row["packed"], row["bits"], 0, row["ends"][-1])
            offsets = [0, *row["ends"]]
            spans = list(zip(offsets, offsets[1:]))
            yield record(DOCUMENT, {
                "shard": [row["shard"]] * len(spans), "doc_id": row["doc_ids"],
                "first": [row["first"] + a for a, _ in spans],
                "n_tokens": [b - a for a, b in spans],
                "ids": [ids[a:b].tobytes() for a, b in spans],
            })

    return blocks.mapInArrow(decode, DOCUMENT_DDL).join(F.broadcast(starts), "shard").select(
        "doc_id", (F.col("base") + F.col("first")).alias("start"), "n_tokens", "ids")
