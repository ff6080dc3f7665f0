"""Manifest proofs against a tree built in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cdrscope.llm import manifest
from cdrscope.llm.queries import verified_documents
from cdrscope.sources.tables import read_table

NAMES = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def siblings(levels, rank):
    for level in levels[:-1]:
        yield (level[rank ^ 1] if rank ^ 1 < len(level) else ""), rank % 2
        rank //= 2


def plain_check(rows, change) -> Counter:
    branches = defaultdict(list)
    for row in rows:
        branches[row[2]].append(row)
    names = sorted(branches, key=lambda n: (n is not None, (n or "").encode()))
    for name in names:
        branches[name].sort(key=lambda r: (r[0], leaf(r)))
    trees = {name: tree([leaf(r) for r in branches[name]]) for name in names}
    top = tree([trees[name][-1][0] for name in names])
    found = Counter()
    for number, name in enumerate(names):
        for rank, row in enumerate(branches[name]):
            proof = [*siblings(trees[name], rank), *siblings(top, number)]
            at = leaf(change(row))
            for other, left in proof:
                at = digest(other, at) if left else digest(at, other)
            found[row[0], leaf(row), trees[name][-1][0], top[-1][0], digest(*(s for s, _ in proof)), at,
                  at == top[-1][0]] += 1
    return found


@pytest.mark.parametrize("levels", [12, 2])
def test_proofs_equal_plain_ones(spark, corpus, monkeypatch, levels):
    documents = read_table(spark, corpus, "documents").where("doc_id < 300")
    # Made-up rows: a null language, one of a single row, and repeated rows that fill whole records.
    odd = spark.createDataFrame(
        [(900 + i, None, None, None, None) for i in range(5)] + [(950, "é", "zz", 1, "ü")]
        + [(999, "x", "en", 3, "abc")] * 21, documents.select(NAMES).schema)
    documents = documents.select(NAMES).union(odd).withColumn("leaf", F.lit("clash"))
    build = manifest.build_manifest
    monkeypatch.setattr(manifest, "build_manifest", lambda *args: build(*args, levels=levels))
    wrong = F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    found = verified_documents(documents, {"n_chars": wrong}).collect()
    change = lambda r: (*r[:3], r[3] + 1 if r[3] is not None and r[0] % 3 == 0 else r[3], r[4])
    assert Counter(map(tuple, found)) == plain_check([tuple(r)[:5] for r in documents.collect()], change)


def test_no_documents(spark, no_documents):
    assert verified_documents(no_documents, {}).count() == 0
