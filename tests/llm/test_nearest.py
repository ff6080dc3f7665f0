"""Top-k search against a full matrix of products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import DataFrame

from cdrscope.llm.nearest import nearest_by_product
from cdrscope.llm.queries import nearest_vectors
from cdrscope.sources.tables import read_table


def brute_force(vectors: dict, queries: list, k: int = 5) -> set:
    out = set()
    for q in queries:
        scores = [(-int(np.dot(vectors[q], v)), i) for i, v in vectors.items()
                  if i != q and len(v) == len(vectors[q])]
        out |= {(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_embeddings(spark, data_dir, folder):
    rows = read_table(spark, f"{data_dir}/{folder}", "embeddings").collect()
    vectors = {r["vec_id"]: np.floor(np.array(r["embedding"], float) * 256).astype(int) for r in rows
               if r["embedding"] and all(x is not None and np.isfinite(x) for x in r["embedding"])}
    queries = [i for i in vectors if i % 50 == 0]
    found = nearest_vectors(spark, f"{data_dir}/{folder}").collect()
    assert {tuple(r) for r in found} == brute_force(vectors, queries)


def test_clusters_ties_lengths_and_large_values(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(-3000, 3000, (12, 8))
    rows = [(i, (centres[i % 12] + rng.integers(-40, 40, 8)).tolist()) for i in range(3000)]
    rows += [(i, rows[0][1]) for i in range(3000, 3200)]  # ties
    rows += [(4000, [1, 2]), (4001, [2**30, 2**30]), (4002, [2**30 + 1, 2**30]), (4003, []), (4004, None)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    queries = [0, 7, 3000, 4000, 4001]
    found = nearest_by_product(table.where(table["vec_id"].isin(queries)), table, block_queries=2, run=500)
    vectors = {i: v for i, v in rows if v is not None}
    assert {tuple(r) for r in found.collect()} == brute_force(vectors, queries)
    assert nearest_by_product(table.where("false"), table).count() == 0
    assert nearest_by_product(table, table.where("false")).count() == 0


def test_repeated_ids_have_a_defined_result(spark):
    rows = [(1, [1, 0]), (1, [0, 1]), (2, [3, 4]), (2, [3, 4]), (3, [1, 1])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = nearest_by_product(table.where("vec_id = 1"), table, k=2, run=2).orderBy("rank").collect()
    # Query 1 is its smaller vector, [0, 1]; both rows of candidate 2 are ranked.
    assert [tuple(r) for r in found] == [(1, 1, 2, 4), (1, 2, 2, 4)]


def test_vectors_stay_in_tasks(spark, corpus, monkeypatch):
    def refuse(*_):
        raise AssertionError("vectors were brought to the driver")

    for name in ("collect", "toArrow", "toPandas", "take", "toLocalIterator"):
        monkeypatch.setattr(DataFrame, name, refuse)
    nearest_vectors(spark, corpus)
