"""Pack documents into training sequences of a fixed length.

Documents are encoded and cut into pieces of at most one sequence. Pieces are
dealt at random into groups of a few megabytes, and each group is packed on
its own by first-fit decreasing, so work and memory per group stay the same
however large the corpus is. Many equal rows are dealt apart, too.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrscope.llm.arrow import record, slices
from cdrscope.llm.tokens import END_ID, read_definition, word_ids

PIECE = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary()),
    ("row", pa.int64()), ("copy", pa.int64()),
])
PIECE_DDL = "doc_id long, start long, doc_tokens long, ids binary, row long, copy long"
#: What a row takes in memory besides its text, in bytes.
ROW_BYTES = 64
PACKED = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
])
PACKED_DDL = ("doc_id long, start long, length long, doc_tokens long, "
              "sequence_id long, offset long, ids binary")


class BinTree:
    """Tournament tree over the free room of bins: each node knows the roomiest below."""

    def __init__(self, bins: int, room: int):
        self.leaves = 1 << max(0, (bins - 1).bit_length())
        self.best = [room] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Put ``size`` into the first bin that has room; return the bin."""
        node = 1
        while node < self.leaves:
            node *= 2
            if self.best[node] < size:
                node += 1
        found = node - self.leaves
        self.best[node] -= size
        while node > 1:
            node //= 2
            self.best[node] = max(self.best[2 * node], self.best[2 * node + 1])
        return found


def first_fit_decreasing(sizes: np.ndarray, room: int) -> list[list[int]]:
    """Items of each bin, largest items first; ties keep their order."""
    tree, bins = BinTree(len(sizes), room), []
    for item in np.argsort(-sizes, kind="stable").tolist():
        at = tree.place(int(sizes[item]))
        if at == len(bins):
            bins.append([])
        bins[at].append(item)
    return bins


def fill_gaps(
    bins: list[list[int]], sizes: np.ndarray, room: int, least: int
) -> list[list[tuple[int, int, int]]]:
    """Cut the pieces of the emptiest bins to fill gaps of ``least`` ids or more.

    Returns (item, from, to) per bin. All but one bin end with a gap below
    ``least``, so padding hardly depends on how well the sizes fit.
    """
    parts = [[(i, 0, int(sizes[i])) for i in items] for items in bins]
    parts.sort(key=lambda p: -sum(b - a for _, a, b in p))
    gaps = [room - sum(b - a for _, a, b in p) for p in parts]
    at = 0
    while at < len(parts) - 1:
        if gaps[at] < least:
            at += 1
            continue
        item, a, b = parts[-1].pop()
        taken = min(gaps[at], b - a)
        parts[at].append((item, a, a + taken))
        gaps[at] -= taken
        if a + taken < b:
            parts[-1].append((item, a + taken, b))
        elif not parts[-1]:
            parts.pop()
    return parts


def pack_documents(
    documents: DataFrame, length: int = 4096, tokenizer_file: str | None = None,
    end_id: int = END_ID, group_bytes: int = 8 << 20, least_cut: int = 16, seed: int = 0,
) -> DataFrame:
    """Pieces of all documents with their place in a sequence, and their ids.

    ``documents`` has ``doc_id`` (long) and ``text``; a null text counts as
    empty and still yields its end id. Repeated rows are packed as often as
    they come. Returns doc_id, start (ids of the document before the piece),
    length, doc_tokens, sequence_id, offset (ids of the sequence before it)
    and ids (little-endian 32-bit integers). No input gives no rows.
    """
    definition = read_definition(tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = word_ids(definition)
        # Equal rows are numbered, so their numbers don't depend on the order of rows.
        seen, first = Counter(), TaskContext.get().partitionId() << 40
        for batch in slices(batches):
            rows = []
            for doc_id, text, row in zip(*(c.to_pylist() for c in batch.columns)):
                copy = 0
                if row in frequent:
                    seen[row] += 1
                    copy = first + seen[row]
                ids = ids_of.encode(text, end_id)
                count = len(ids) // 4
                rows += [(doc_id, at, count, ids[4 * at:4 * (at + length)], row, copy)
                         for at in range(0, count, length)]
            yield record(PIECE, dict(zip(PIECE.names, zip(*rows))))

    def pack(key: tuple, pieces: pa.Table) -> pa.Table:
        # The order decides ties and cuts; pieces arrive in any order.
        pieces = pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        doc_ids, starts = pieces["doc_id"].to_pylist(), pieces["start"].to_pylist()
        totals, ids = pieces["doc_tokens"].to_pylist(), pieces["ids"].to_pylist()
        sizes = np.array([len(x) // 4 for x in ids])
        rows = []
        for number, parts in enumerate(
                fill_gaps(first_fit_decreasing(sizes, length), sizes, length, least_cut)):
            offset = 0
            for item, a, b in parts:
                rows.append((doc_ids[item], starts[item] + a, b - a, totals[item],
                             (key[0].as_py() << 32) + number, offset, ids[item][4 * a:4 * b]))
                offset += b - a
        return pa.Table.from_batches([record(PACKED, dict(zip(PACKED.names, zip(*rows))))])

    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("row"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    equal = rows.groupBy("row").agg(F.sum(size).alias("size"), F.count("*").alias("copies"))
    # At most four rows a group can be as frequent as this.
    often = (F.col("copies") > 1) & (F.col("size") * 4 > group_bytes)
    total, frequent = equal.agg(F.sum("size"), F.collect_list(F.when(often, F.col("row")))).first()
    groups, frequent = (total or 0) // group_bytes + 1, frozenset(frequent)
    dealt = F.pmod(F.xxhash64("row", "start", "copy", F.lit(seed)), F.lit(groups))
    return (rows.mapInArrow(encode, PIECE_DDL).groupBy(dealt.alias("group"))
            .applyInArrow(pack, PACKED_DDL))
