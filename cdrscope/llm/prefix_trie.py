"""Prefix trie of conversations: which openings they share, and what sharing them saves.

Conversations are dealt into blocks by ranges of their id. In a block, each
(position, turn) has a bitmap of the conversations that hold it. Walking down
from the root, the bitmap of a node and those of the turns that follow give
its children by intersection. Nodes of all blocks are then merged by the hash
of their path, so an opening that a third of all conversations share costs one
row per block, not one per conversation.

Sums over subtrees need no walk over the merged trie. Each node counts for its
smallest member, so a conversation shares its turns up to the first node where
it is that member, and a subtree's sums are sums over its root's members.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cdrscope.llm.arrow import record
from cdrscope.session import cut_lineage

ROOT = bytes(16)
PART = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("before", pa.int64()),
    ("chars", pa.int64()), ("members", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
])
PART_DDL = ("node binary, parent binary, depth long, before long, chars long, "
            "members array<long>, ends array<long>")


class Node(NamedTuple):
    """A path of turns: its key, its parent's, depth, characters before its last turn and in it."""

    key: bytes = ROOT
    parent: bytes | None = None
    depth: int = 0
    before: int = 0
    chars: int = 0

    def child(self, turn: bytes, chars: int) -> Node:
        return Node(xxh3_128_digest(self.key + turn), self.key, self.depth + 1, self.before + self.chars, chars)


class PrefixTrie(NamedTuple):
    """``nodes``: one row per node; ``ends``: runs of conversations that end there, in order of ids."""

    nodes: DataFrame
    ends: DataFrame


def walk_block(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """(node, members, ends) for every node of a block; ``turns`` has (hash, characters) of each turn."""
    postings, ending = defaultdict(int), defaultdict(int)
    for number, own in enumerate(turns):
        ending[len(own)] |= 1 << number
        for depth, (turn, _) in enumerate(own):
            postings[depth, turn] |= 1 << number
    names, width = np.array(ids, np.int64), len(ids) // 8 + 1

    def listed(bits: int) -> list[int]:
        raw = np.frombuffer(bits.to_bytes(width, "little"), np.uint8)
        return names[np.flatnonzero(np.unpackbits(raw, bitorder="little"))].tolist() if bits else []

    stack = [(Node(), (1 << len(ids)) - 1)]
    while stack:
        node, members = stack.pop()
        ends = members & ending[node.depth]
        yield node, listed(members), listed(ends)
        rest = members ^ ends
        while rest:
            turn, chars = turns[(rest & -rest).bit_length() - 1][node.depth]
            below = rest & postings[node.depth, turn]
            stack.append((node.child(turn, chars), below))
            rest ^= below


def runs(rows: Iterator[tuple], limit: int) -> Iterator[tuple[int, list, bool]]:
    """(conv_id, turns, last): each conversation's turns, in runs of ``limit`` if it has as many."""
    for conv_id, own in groupby(rows, itemgetter(0)):
        turns, last = ((turn, chars) for _, turn, chars in own if turn is not None), False
        while not last:
            run = list(islice(turns, limit))
            last = len(run) < limit
            yield conv_id, run, last


def walk(rows: Iterator[tuple], block_turns: int, block_ids: int) -> Iterator[tuple]:
    """(node, members, ends) of all blocks of sorted rows (conv_id, hash, characters)."""
    ids, turns, held, at = [], [], 0, None
    for conv_id, run, last in runs(rows, block_turns):
        whole = last and at is None
        if ids and (not whole or held + len(run) > block_turns or len(ids) == block_ids):
            yield from walk_block(ids, turns)
            ids, turns, held = [], [], 0
        if whole:
            ids.append(conv_id)
            turns.append(run)
            held += len(run)
            continue
        # Too long for a block: its path is followed turn by turn.
        at = at or Node()
        for turn in run:
            yield at, [conv_id], []
            at = at.child(*turn)
        if last:
            yield at, [conv_id], [conv_id]
            at = None
    if ids:
        yield from walk_block(ids, turns)


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add parent_conv_id. Nodes with very many children, of which there are few, are sent to all tasks."""
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    wide = F.col("n_children") * 1000 > nodes.count()  # fewer than 1000 nodes can be
    common = F.broadcast(parents.where(wide).drop("n_children"))
    rest = nodes.join(common, "parent", "left_anti")
    return nodes.join(common, "parent").unionByName(
        rest.join(parents.where(~wide).drop("n_children"), "parent", "left"))


def build_trie(
    turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = 1 << 16, block_ids: int = 4096,
) -> PrefixTrie:
    """The trie of all conversations' turns, each turn a role and a text.

    ``turns`` has conv_id (long), turn, role and text, one row per turn, and
    is ordered by turn; a null turn comes first, ties are put in an order that
    depends only on their content. A null role or text counts as empty, and
    repeated rows are turns of their own. ``conversations`` (conv_id) may name
    further ones that have no turn; they end at the root. Null ids form one
    conversation. Without any conversation there is no node.

    ``nodes`` has node (a key), conv_id (the smallest member), depth,
    parent_conv_id (null for the root), n_convs, n_children, n_leaves (nodes
    without children in the subtree) and saved_chars (characters that the
    subtree holds once and not once per conversation). ``ends`` has node,
    first and conv_ids, one row or more for each node where conversations end;
    ordered by first, their ids ascend.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.unhex(F.md5(F.concat_ws(":", F.octet_length(role), role, text).cast("binary")))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", content.alias("content"),
                        F.length(text).cast("long").alias("chars"))
    if conversations is not None:
        rows = rows.unionByName(
            conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        out, size = [], 0
        for node, members, ends in walk(listed, block_turns, block_ids):
            out.append((*node, members, ends))
            size += 1 + len(members)
            if size >= 1 << 16:
                yield record(PART, dict(zip(PART.names, zip(*out))))
                out, size = [], 0
        if out:
            yield record(PART, dict(zip(PART.names, zip(*out))))

    ordered = rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "content")
    parts = cut_lineage(ordered.select("conv_id", "content", "chars").mapInArrow(index, PART_DDL))
    merged = parts.groupBy("node").agg(
        *(F.first(name).alias(name) for name in ("parent", "depth", "before", "chars")),
        F.min(F.col("members")[0]).alias("conv_id"), F.sum(F.size("members")).alias("n_convs"))
    children = merged.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = cut_lineage(merged.join(children, "node", "left").fillna(0, ["n_children"]))

    # What each conversation shares with smaller ones, and whether it stands for a leaf.
    own = nodes.groupBy("conv_id").agg(
        F.min("before").alias("shared"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    lengths = parts.select(F.explode("ends").alias("conv_id"), (F.col("before") + F.col("chars")).alias("total"))
    shares = lengths.join(own, "conv_id", "left").select(
        "conv_id", F.coalesce("shared", "total").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    sums = parts.select("node", F.explode("members").alias("conv_id")).join(shares, "conv_id").groupBy("node").agg(
        F.sum("leaf").alias("n_leaves"),
        (F.sum("shared") - F.min_by("shared", "conv_id")).alias("others"))
    saved = F.col("others") - (F.col("n_convs") - 1) * F.col("before")
    return PrefixTrie(
        _with_parents(nodes).join(sums, "node").select(
            "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
            saved.alias("saved_chars")),
        parts.where(F.size("ends") > 0).select(
            "node", F.col("ends")[0].alias("first"), F.col("ends").alias("conv_ids")))


def digest_ends(ends: DataFrame) -> DataFrame:
    """node and ends_sha256, the hash of its comma-joined ids; ids pass by one run at a time."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for node, own in groupby(listed, itemgetter(0)):
            total, comma = sha256(), b""
            for _, ids in own:
                total.update(comma + ",".join(map(str, ids)).encode())
                comma = b","
            yield pa.record_batch({"node": pa.array([node], pa.binary()), "ends_sha256": [total.hexdigest()]})

    ordered = ends.repartition("node").sortWithinPartitions("node", "first").select("node", "conv_ids")
    return ordered.mapInArrow(digest, "node binary, ends_sha256 string")
