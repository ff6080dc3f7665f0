"""Merkle manifest of a dataset: one root hash, and a proof for every row.

Rows are the leaves of one tree per branch (a language, say); the tops of the
branches are the leaves of a last tree. The manifest is a set of records that
map a digest to the digests below it, a few thousand at a time, so a tree over
billions of rows takes three records from root to leaf. Proofs are read off
on the way down: at each level a row's rank names the child to follow, the
other child goes into the proof, and the path is turned round at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdrscope.session import cut_lineage

RECORD_DDL = "branch string, rank long, nodes long, digest string, levels int, children array<string>"
PATH_DDL = "branch string, rank long, digest string, position long, path array<string>"


class Manifest(NamedTuple):
    """The root hash (None without rows), the rows in order, and the records.

    ``trees`` holds the records of the branches and ``top`` those above them,
    lowest first; a record spans ``levels`` levels at most.
    """

    root: str | None
    leaves: DataFrame
    trees: list[DataFrame]
    top: list[DataFrame]
    levels: int


def leaf_digest(columns: list[Column]) -> Column:
    """Hash of a row. Each value carries its length, so values can't run into each other."""
    texts = [c.cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def join_pairs(digests: list[str]) -> list[str]:
    """The next level: a hash for every two nodes, the last perhaps alone."""
    return [sha256("".join(digests[i:i + 2]).encode()).hexdigest() for i in range(0, len(digests), 2)]


def descend(tree: list[list[str]], rank: int) -> list[str | None]:
    """Siblings on the way to leaf ``rank``, lowest first; None where a node is alone."""
    path = []
    for level in range(len(tree) - 2, -1, -1):
        other = (rank >> level) ^ 1
        path.append(tree[level][other] if other < len(tree[level]) else None)
    return path[::-1]


def grow(digests: list[str], levels: int) -> list[list[str]]:
    """All levels of a tree, from its leaves up."""
    tree = [digests]
    for _ in range(levels):
        tree.append(join_pairs(tree[-1]))
    return tree


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows with their rank in their branch and the branch's number of nodes.

    A branch may be most of the table, so it is sorted over many tasks and
    each task's ranks start where those of the tasks before end.
    """
    sorted_rows = rows.repartitionByRange("branch", *order).sortWithinPartitions("branch", *order)
    placed = cut_lineage(sorted_rows.withColumn("row", F.monotonically_increasing_id())
                         .withColumn("part", F.shiftright("row", 33)))
    runs = placed.groupBy("branch", "part").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    branch = Window.partitionBy("branch")
    before = F.sum("size").over(branch.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.select("branch", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("size").over(branch).alias("nodes"))
    return placed.join(starts, ["branch", "part"]).withColumn("rank", F.col("row") + F.col("shift")).drop(
        "row", "part", "shift")


def _records(nodes: DataFrame, most: int) -> list[DataFrame]:
    """Records of all trees, lowest first; ``nodes`` has branch, rank, nodes and digest."""

    def fold(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("rank")
        count, digests = rows["nodes"][0].as_py(), rows["digest"].to_pylist()
        # Where there are more records beside this one, all of them rise by the same levels.
        levels = most if count > 1 << most else (count - 1).bit_length()
        return pa.table({
            "branch": [key[0].as_py()], "rank": pa.array([key[1].as_py()], pa.int64()),
            "nodes": pa.array([-(-count >> most)], pa.int64()), "digest": [grow(digests, levels)[-1][0]],
            "levels": pa.array([levels], pa.int32()), "children": [digests]})

    records = []
    while not records or not records[-1].where("nodes > 1").isEmpty():
        nodes = cut_lineage(nodes.select("branch", "rank", "nodes", "digest").groupBy(
            "branch", F.shiftright("rank", most).alias("record")).applyInArrow(fold, RECORD_DDL))
        records.append(nodes)
    return records


def build_manifest(rows: DataFrame, branch: str, order: str, digest: str = "leaf", levels: int = 12) -> Manifest:
    """Manifest of ``rows``, one tree per value of ``branch``, leaves by ``order``.

    ``digest`` holds each row's hash; further columns stay with the leaves.
    Branches are ordered by their value, null first. Rows that are equal in
    ``order`` are put in order of their hash; repeated rows are leaves of
    their own. A branch of one row has that row's hash as its top, and an
    empty table gives a manifest without records.
    """
    # A mark before the value keeps null apart and first.
    named = rows.withColumn("branch", F.coalesce(F.concat(F.lit("="), F.col(branch).cast("string")), F.lit("")))
    leaves = cut_lineage(_ranked(named.withColumn("digest", F.col(digest)), [order, "digest"]))
    trees = _records(leaves, levels)
    tops = trees[-1].select(F.lit("").alias("branch"), F.col("branch").alias("name"), "digest")
    top = _records(_ranked(tops, ["name"]), levels)
    root = top[-1].first()
    return Manifest(root and root["digest"], leaves, trees, top, levels)


def _follow(paths: DataFrame, records: DataFrame, most: int) -> DataFrame:
    """Paths one record further down, to each of its children."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tree = grow(row["children"], row["levels"])
                count = len(tree[0])
                yield pa.record_batch({
                    "branch": pa.array([row["branch"]] * count, pa.string()),
                    "rank": pa.array([(row["rank"] << most) + i for i in range(count)], pa.int64()),
                    "digest": tree[0],
                    "position": pa.array([(row["position"] << row["levels"]) + i for i in range(count)], pa.int64()),
                    "path": pa.array([descend(tree, i) + row["path"] for i in range(count)], pa.list_(pa.string()))})

    # Equal subtrees are one record, found by its content.
    known = records.select("digest", "levels", "children").dropDuplicates(["digest"])
    return paths.join(known, "digest").mapInArrow(expand, PATH_DDL)


def prove(manifest: Manifest) -> DataFrame:
    """Every leaf with its proof: the leaves' columns, position, path, top and root.

    path has the siblings from the leaf to the root, null where a node has
    none. Bit i of position is set where the i-th sibling stands on the left.
    top is the hash of the leaf's branch.
    """
    trees, top, most = manifest.trees, manifest.top, manifest.levels
    root = top[-1].select("branch", "rank", "digest", F.lit(0).cast("long").alias("position"),
                          F.array().cast("array<string>").alias("path"))
    follow = lambda paths, records: _follow(paths, records, most)
    paths = reduce(follow, reversed(top), root).drop("branch", "rank")
    paths = reduce(follow, reversed(trees[1:]), trees[-1].select("branch", "rank", "digest").join(paths, "digest"))
    tops = trees[-1].select("branch", F.col("digest").alias("top"))
    known = trees[0].select("digest", "levels", "children").dropDuplicates(["digest"])
    records = paths.join(known, "digest").join(tops, "branch").select(
        "branch", F.col("rank").alias("record"), "levels", "children", "position", "path", "top")
    leaves = manifest.leaves.drop("nodes").withColumn("record", F.shiftright("rank", most))
    kept = [f for f in leaves.schema.fields if f.name not in ("branch", "record", "digest", "rank")]
    names = [f.name for f in kept]

    def answer(requests: pa.Table, found: pa.Table) -> pa.Table:
        row = found.to_pylist()[0] if requests.num_rows else {"children": [], "levels": 0}
        tree, first = grow(row["children"], row["levels"]), len(row["children"]) and row["position"] << row["levels"]
        ranks = [rank & (1 << most) - 1 for rank in requests["rank"].to_pylist()]
        out = requests.select(names)
        for name, kind, values in (
            ("position", pa.int64(), [first + rank for rank in ranks]),
            ("path", pa.list_(pa.string()), [descend(tree, rank) + row["path"] for rank in ranks]),
            ("top", pa.string(), [row["top"] for _ in ranks]),
        ):
            out = out.append_column(name, pa.array(values, kind))
        return out

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return leaves.groupBy("branch", "record").cogroup(records.groupBy("branch", "record")).applyInArrow(
        answer, f"{columns}, position long, path array<string>, top string"
    ).withColumn("root", F.lit(manifest.root))


def folded_root(digest: Column, position: Column, path: Column) -> Column:
    """The root that a leaf's hash and its proof lead to; the row is sound if it is the known root."""
    def rise(at: Column, other: Column) -> Column:
        other = F.coalesce(other, F.lit(""))
        left = at["position"].bitwiseAND(1) == 1
        pair = F.when(left, F.concat(other, at["digest"])).otherwise(F.concat(at["digest"], other))
        return F.struct(F.sha2(pair, 256).alias("digest"), F.shiftright(at["position"], 1).alias("position"))

    start = F.struct(digest.alias("digest"), position.alias("position"))
    return F.aggregate(path, start, rise, lambda at: at["digest"])
