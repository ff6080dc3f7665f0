"""Exact top-k search by inner product with two cover trees.

Queries and candidates are both indexed by cover trees. A pair of nodes is
skipped when no product between them can reach the worst k-th score of the
queries below, which follows from the nodes' centres and covering radii.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdrscope.llm.arrow import record

LEAF = 128
FANOUT = 16
LOWEST = np.iinfo(np.int64).min
HIT = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


@dataclass
class Node:
    """Points within ``radius`` of ``centre``; inner nodes hold theirs in children."""

    centre: np.ndarray
    radius: float
    members: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, members: np.ndarray | None = None) -> Node:
    """Cover tree: children's centres lie apart and cover half the radius, if few can.

    The first child keeps its parent's centre. At most ``FANOUT`` children
    are made; radii are measured, so bounds hold also where halving would
    take more.
    """
    members = np.arange(len(points)) if members is None else members
    own = points[members]
    distance = np.linalg.norm(own - own[0], axis=1)
    node = Node(own[0], float(distance.max()), members)
    if len(members) <= LEAF or node.radius == 0:
        return node
    nearest, owner, count = distance, np.zeros(len(members), np.int64), 1
    while count < FANOUT and nearest.max() > node.radius / 2:
        distance = np.linalg.norm(own - own[int(nearest.argmax())], axis=1)
        owner[distance < nearest] = count
        nearest, count = np.minimum(nearest, distance), count + 1
    for child in range(count):
        below = np.flatnonzero(owner == child)
        # The child's centre comes first in its members.
        below = below[np.argsort(nearest[below], kind="stable")]
        node.children.append(cover_tree(points, members[below]))
    return node


class TopK:
    """The k best candidates so far for each query of one dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.scores = np.full((len(ids), k), LOWEST)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)
        self.tree = cover_tree(vectors.astype(np.float64))

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Search a run of candidates."""
        largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(self.vectors).max(initial=0))
        # Doubles multiply faster and are exact below 2**53.
        kind = np.float64 if largest * vectors.shape[1] < 2**53 else np.int64
        points, queries = vectors.astype(kind), self.vectors.astype(kind)
        stack = [(np.inf, self.tree, cover_tree(vectors.astype(np.float64)))]
        while stack:
            bound, q, x = stack.pop()
            if bound < self.scores[q.members, -1].min():
                continue
            if not q.children and not x.children:
                self._merge(q.members, ids[x.members], queries[q.members] @ points[x.members].T)
                continue
            pairs = [(c, x) for c in q.children] if q.children and (
                not x.children or q.radius > x.radius) else [(q, c) for c in x.children]
            # The most promising pair is taken next and raises the others' bar.
            stack += sorted(((self._bound(*p), *p) for p in pairs), key=lambda p: p[0])

    @staticmethod
    def _bound(q: Node, x: Node) -> float:
        most = (q.centre @ x.centre + q.radius * np.linalg.norm(x.centre)
                + x.radius * np.linalg.norm(q.centre) + q.radius * x.radius)
        return most + 1e-9 * abs(most) + 1  # rounding must not prune

    def _merge(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        scores = scores.astype(np.int64)
        scores[self.ids[rows][:, None] == ids] = LOWEST
        scores = np.hstack([self.scores[rows], scores])
        ids = np.hstack([self.found[rows], np.broadcast_to(ids, (len(rows), len(ids)))])
        best = np.lexsort((ids, ~scores), axis=1)[:, :self.k]
        self.scores[rows] = np.take_along_axis(scores, best, 1)
        self.found[rows] = np.take_along_axis(ids, best, 1)

    def hits(self) -> pa.RecordBatch:
        """All (query_id, vec_id, score) found."""
        row, column = np.nonzero(self.scores > LOWEST)
        return record(HIT, {"query_id": self.ids[row], "vec_id": self.found[row, column],
                            "score": self.scores[row, column]})


def _by_dimension(ids: list[int], vectors: list) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    groups = defaultdict(lambda: ([], []))
    for vec_id, vector in zip(ids, vectors):
        groups[len(vector)][0].append(vec_id)
        groups[len(vector)][1].append(vector)
    return {n: (np.array(i), np.array(v, np.int64).reshape(len(v), n)) for n, (i, v) in groups.items()}


def nearest_by_product(
    queries: DataFrame, candidates: DataFrame, k: int = 5, block_queries: int = 16_384, run: int = 16_384,
) -> DataFrame:
    """The k candidates with the largest inner product per query, ties to the smaller id.

    Both tables have vec_id (long) and vector (array of long). Returns
    query_id, rank (from 1), vec_id and score. A query's own vec_id is no
    candidate, and vectors of another length have no product with it; fewer
    candidates than k are all returned. Rows with a null id or vector take no
    part. Products must fit in 64 bits. Of queries that share a vec_id the
    smallest vector is searched for; candidates that do are each ranked.

    Queries in blocks of about ``block_queries`` meet candidates in runs of
    about ``run``. Every block meets every run, each pair in a task of its own.
    """
    rows = candidates.select("vec_id", "vector").where("vec_id is not null and vector is not null")
    asked = (queries.where("vec_id is not null and vector is not null")
             .groupBy("vec_id").agg(F.min("vector").alias("vector")))
    blocks, runs = asked.count() // block_queries + 1, rows.count() // run + 1
    dealt = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    def search(asked: pa.Table, rows: pa.Table) -> pa.Table:
        best = {n: TopK(ids, vectors, k) for n, (ids, vectors) in _by_dimension(
            asked["vec_id"].to_pylist(), asked["vector"].to_pylist()).items()}
        found = _by_dimension(rows["vec_id"].to_pylist(), rows["vector"].to_pylist())
        for n in best.keys() & found.keys():
            best[n].add(*found[n])
        return pa.Table.from_batches([top.hits() for top in best.values()], HIT)

    # A fixed number of partitions keeps pairs apart that are small in bytes but not in work.
    parts = min(blocks * runs, 10_000)
    left = asked.select("vec_id", "vector", dealt(blocks).alias("block"), every(runs).alias("run"))
    right = rows.select("vec_id", "vector", every(blocks).alias("block"), dealt(runs).alias("run"))
    found = left.repartition(parts, "block", "run").groupBy("block", "run").cogroup(
        right.repartition(parts, "block", "run").groupBy("block", "run")).applyInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
