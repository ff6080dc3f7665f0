"""Groups of near-duplicate documents, by MinHash banding and odd sketches.

1. Each document becomes a set of word shingles with MinHash samples of it.
   Runs of samples form bands; documents that agree on a band share a bucket.
2. Documents with equal sets form a class, and only one of them goes on.
3. The samples also fold into an odd sketch: a bitmap that holds the parity of
   the samples per bit. The population count of two sketches' XOR estimates a
   high similarity closely and drops the pairs that are clearly below.
4. Pairs that are left are confirmed on their full shingle sets.

A bucket can hold a large share of a corpus, so its pairs are never listed.
Only connections count: each bucket's most typical member is compared with the
others first, and most buckets are then one group. The documents left outside
are compared with the rest of their bucket in cells of bounded size, which
return only the links that connect them. Where too many are left outside, as
among pages of one template, they are first sorted into buckets of a common
rare shingle. No bucket or member is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cdrscope.llm.arrow import record, slices
from cdrscope.llm.rare_shingles import rare_buckets
from cdrscope.llm.words import PLACES, hash_ngrams, hash_words, mix, split_words
from cdrscope.operators.components import connected_components
from cdrscope.session import cut_lineage

#: Bits of an odd sketch, kept as four longs.
SKETCH_BITS = 256
#: Blocks of outsiders from which on a family is searched by rare shingles.
CROWDED_BLOCKS = 4
#: Pairs of one rare shingle that are listed; larger buckets are compared in cells.
LISTED_PAIRS = 10_000
SIGNED = pa.schema([
    ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()),
    ("bands", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64())),
])
SIGNED_DDL = "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch array<long>"


def minhash(shingles: np.ndarray, samples: int) -> np.ndarray:
    """The smallest of the shingles under each of ``samples`` random orders."""
    keys = mix(np.arange(1, 2 * samples + 1, dtype=np.uint64) * PLACES[1])
    factors, shifts = keys[:samples] | np.uint64(1), keys[samples:]
    lowest = np.full(samples, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 1024):
        ranks = shingles[at:at + 1024, None] * factors + shifts
        np.minimum(lowest, ranks.min(axis=0), out=lowest)
    return lowest


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity bitmap of (place, sample) pairs, as longs."""
    bits = mix(samples + np.arange(len(samples), dtype=np.uint64) * PLACES[2]) % np.uint64(SKETCH_BITS)
    odd = np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def most_flipped_bits(similarity: int, samples: int) -> int:
    """Differing sketch bits that a pair at ``similarity`` percent stays below.

    The number of samples that differ is binomial; five standard deviations
    above its mean are allowed for. Each such sample flips up to two bits.
    """
    share = 1 - similarity / 100
    differing = samples * share + 5 * (samples * share * (1 - share)) ** 0.5
    return int(SKETCH_BITS / 2 * (1 - np.exp(-4 * differing / SKETCH_BITS)))


def sign_documents(documents: DataFrame, shingle_words: int, bands: int, rows: int) -> DataFrame:
    """Shingle count, set key, band keys and odd sketch per document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for text in batch.column(1).to_pylist():
                shingles = np.unique(hash_ngrams(hash_words(split_words(text)), shingle_words))
                if not len(shingles):
                    out.append((0, None, None, None))
                    continue
                samples = minhash(shingles, bands * rows)
                runs = (samples.reshape(bands, rows) * PLACES[:rows]).sum(axis=1, dtype=np.uint64)
                keys = mix(runs + np.arange(bands, dtype=np.uint64) * PLACES[rows])
                out.append((len(shingles), xxh3_128_digest(shingles.tobytes()),
                            keys.view(np.int64), odd_sketch(samples)))
            yield record(SIGNED, {"doc_id": batch.column(0), **dict(zip(SIGNED.names[1:], zip(*out)))})

    return documents.mapInArrow(sign, SIGNED_DDL)


def drop_by_sketch(pairs: DataFrame, classes: DataFrame, similarity: int, samples: int) -> DataFrame:
    """Pairs a, b whose odd sketches leave room for ``similarity`` percent."""
    flipped = sum(F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i]))
                  for i in range(SKETCH_BITS // 64))
    return (
        pairs.join(classes.select(F.col("doc_id").alias("b"), F.col("sketch").alias("sketch_b")), "b")
        .join(classes.select(F.col("doc_id").alias("a"), F.col("sketch").alias("sketch_a")), "a")
        .where(flipped <= most_flipped_bits(similarity, samples)).select("a", "b"))


def confirm_pairs(pairs: DataFrame, texts: DataFrame, similarity: int, shingle_words: int) -> DataFrame:
    """Pairs a, b whose full shingle sets are at least ``similarity`` percent alike."""

    def shingle_set(text: str) -> set:
        words = split_words(text)
        n = min(shingle_words, len(words))
        return set(zip(*(words[i:] for i in range(n))))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, set()
        for batch in slices(batches):
            kept = []
            for a, text_a, text_b in zip(*(batch[c].to_pylist() for c in ("a", "text_a", "text_b"))):
                if text_a != last:  # a leader's pairs follow each other
                    last, left = text_a, shingle_set(text_a)
                right = shingle_set(text_b)
                shared = len(left & right)
                kept.append(100 * shared >= similarity * (len(left) + len(right) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(second, "b").join(first, "a").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(confirm, "a long, b long")


def connecting_links(sets: list[np.ndarray], similarity: int) -> list[tuple[int, int]]:
    """Links (places in ``sets``) that connect all sets at least ``similarity`` percent alike."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.cumsum(count > 1) - 1  # only elements of two sets or more add to overlaps
    chosen = count[column] > 1
    owner, column = owner[chosen], common[column[chosen]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(common[-1]) + 1, 4096):
        low, high = np.searchsorted(column, [at, at + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[low:high], column[low:high] - at] = 1
        shared += has @ has.T
    shared = shared.astype(np.int64)
    alike = 100 * shared >= similarity * (sizes[:, None] + sizes - shared)
    links, waiting = [], np.ones(len(sets), bool)
    for start in range(len(sets)):
        reached = [start] if waiting[start] else []
        waiting[start] = False
        while reached:
            at = reached.pop()
            new = np.flatnonzero(alike[at] & waiting)
            waiting[new] = False
            links += [(at, other) for other in new.tolist()]
            reached += new.tolist()
    return links


def set_cost(cell_shingles: int) -> Column:
    """A set's shingles and its row of the table of overlaps: 1000 sets fill a block."""
    return F.col("n_shingles") + cell_shingles // 1000


def link_outsiders(
    members: DataFrame, texts: DataFrame, similarity: int, shingle_words: int, cell_shingles: int,
) -> DataFrame:
    """Links a, b between members of one family that are in different groups.

    ``members`` has family, doc_id, n_shingles and inside: whether the member
    is in its family's main group. Families are cut into blocks of about
    ``cell_shingles`` shingles or 1000 sets, and every pair of blocks forms a cell, but for
    pairs of blocks from inside.
    """

    def link(key: tuple, cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("doc_id")
        ids = cell["doc_id"].to_pylist()
        sets = [np.unique(hash_ngrams(hash_words(split_words(t)), shingle_words))
                for t in cell["text"].to_pylist()]
        links = connecting_links(sets, similarity)
        return pa.table({"a": pa.array([ids[i] for i, _ in links], pa.int64()),
                         "b": pa.array([ids[j] for _, j in links], pa.int64())})

    cost = set_cost(cell_shingles)
    blocks = lambda inside: F.ceil(
        F.sum(F.when(F.col("inside") == inside, cost).otherwise(0)) / cell_shingles)
    sizes = members.groupBy("family").agg(
        blocks(False).alias("outer"), blocks(True).alias("inner"),
        (F.sum(cost) <= cell_shingles).alias("small"))
    own = F.when(F.col("inside"), F.col("outer") + F.pmod(F.xxhash64("doc_id"), "inner")).otherwise(
        F.pmod(F.xxhash64("doc_id"), "outer"))
    last = F.when(F.col("inside"), F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1
    dealt = (
        members.join(sizes, "family")
        .withColumn("block", F.when(F.col("small"), 0).otherwise(own))
        .withColumn("other", F.explode(F.when(F.col("small"), F.array(F.lit(0).cast("long"))).otherwise(
            F.sequence(F.lit(0).cast("long"), last))))
        .select("doc_id", "family", F.least("block", "other").alias("low"),
                F.greatest("block", "other").alias("high")))
    return (dealt.join(texts, "doc_id").select("family", "low", "high", "doc_id", "text")
            .groupBy("family", "low", "high").applyInArrow(link, "a long, b long"))


def link_crowded(
    texts: DataFrame, classes: DataFrame, labels: DataFrame, similarity: int, shingle_words: int, samples: int,
    cell_shingles: int,
) -> DataFrame:
    """Links a, b between ``texts`` that ``labels`` (node, component) has in different groups."""
    group = labels.select(F.col("node").alias("doc_id"), "component")
    members = cut_lineage(
        rare_buckets(texts, similarity, shingle_words).join(group, "doc_id", "left")
        .withColumn("group", F.coalesce("component", "doc_id")).drop("component"))
    buckets = cut_lineage(members.groupBy("bucket").agg(
        F.min(F.when(F.col("indexed"), F.col("doc_id"))).alias("family"),
        (F.count_if("indexed") * F.count(F.lit(1)) <= LISTED_PAIRS).alias("listed"),
        F.min("group").alias("first"), F.max("group").alias("last"),
    ).where("family is not null and first < last"))
    listed = members.join(buckets.where("listed").select("bucket"), "bucket", "left_semi")
    side = lambda name: listed.select(
        "bucket", F.col("doc_id").alias(name), F.col("n_shingles").alias(f"size_{name}"), F.col("group").alias(f"group_{name}"))
    pairs = (side("a").join(listed.where("indexed").select("bucket", F.col("doc_id").alias("a")), ["bucket", "a"], "left_semi")
             .join(side("b"), "bucket").where("group_a != group_b and size_a <= size_b")
             .where(F.col("size_b") * similarity <= F.col("size_a") * 100).select("a", "b").distinct())
    links = confirm_pairs(drop_by_sketch(pairs, classes, similarity, samples), texts, similarity, shingle_words)
    # Only pairs with an indexed document matter, so the others of a bucket count as its inside.
    rest = cut_lineage(members.join(buckets.where("not listed").select("bucket", "family"), "bucket")
                       .groupBy("family", "doc_id", "n_shingles").agg((~F.bool_or("indexed")).alias("inside")))
    return links.union(link_outsiders(rest, texts, similarity, shingle_words, cell_shingles))


def link_classes(
    classes: DataFrame, documents: DataFrame, similarity: int, shingle_words: int, samples: int,
    cell_shingles: int,
) -> DataFrame | None:
    """node and component for classes (doc_id, n_shingles, bands, sketch) that are linked.

    None if no two classes share a bucket.
    """
    keys = classes.select("doc_id", F.explode("bands").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = cut_lineage(keys.join(shared, "bucket"))
    # Members of large buckets are typical of their group; they lead.
    weights = cut_lineage(members.groupBy("doc_id").agg(F.sum("size").alias("weight")))
    if weights.isEmpty():
        return None
    # The ids grow with the corpus, so they are never broadcast, however small they are now.
    texts = cut_lineage(documents.join(weights.select("doc_id").hint("merge"), "doc_id", "left_semi"))
    leaders = members.join(weights, "doc_id").groupBy("bucket").agg(
        F.max(F.struct("weight", "doc_id"))["doc_id"].alias("a"))
    led = cut_lineage(members.join(leaders, "bucket").where("a != doc_id").select("bucket", "a", "doc_id"))
    pairs = drop_by_sketch(led.select("a", F.col("doc_id").alias("b")).distinct(), classes, similarity, samples)
    links = cut_lineage(confirm_pairs(pairs, texts, similarity, shingle_words))
    labels = connected_components(links)
    # What a leader's bucket has outside the leader's group may still be linked to any other member.
    group = lambda name: labels.select(F.col("node").alias(name), F.col("component").alias(f"{name}_group"))
    grouped = (led.join(group("doc_id"), "doc_id", "left").join(group("a"), "a", "left")
               .select("bucket", F.col("a").alias("family"), "doc_id",
                       F.coalesce("doc_id_group", "doc_id").alias("group"),
                       (F.coalesce("doc_id_group", "doc_id") == F.coalesce("a_group", "a")).alias("inside")))
    open_buckets = grouped.groupBy("bucket").agg(
        F.min("group").alias("first"), F.max("group").alias("last")).where("first < last")
    left = cut_lineage(grouped.join(open_buckets.select("bucket"), "bucket", "left_semi")
                       .select("family", "doc_id", "inside").distinct()
                       .join(classes.select("doc_id", "n_shingles"), "doc_id"))
    crowded = cut_lineage(left.where("not inside").groupBy("family").agg(
        F.sum(set_cost(cell_shingles)).alias("cost")).where(F.col("cost") > CROWDED_BLOCKS * cell_shingles))
    if crowded.isEmpty():
        more = cut_lineage(link_outsiders(left, texts, similarity, shingle_words, cell_shingles))
    else:
        few = left.join(crowded, "family", "left_anti")
        many = left.join(crowded, "family", "left_semi").select("doc_id").distinct()
        more = cut_lineage(link_outsiders(few, texts, similarity, shingle_words, cell_shingles).union(link_crowded(
            cut_lineage(texts.join(many.hint("merge"), "doc_id", "left_semi")), classes, labels, similarity,
            shingle_words, samples, cell_shingles)))
    return labels if more.isEmpty() else connected_components(links.union(more))


def near_duplicates(
    documents: DataFrame, similarity: int = 80, shingle_words: int = 5, bands: int = 28, rows: int = 4,
    cell_shingles: int = 200_000,
) -> DataFrame:
    """Near-duplicate group of every document: doc_id, n_shingles, component_id, kept.

    Two documents are linked if their sets of ``shingle_words``-word shingles
    share at least ``similarity`` percent of their union; shorter texts form
    one shingle. component_id is the smallest doc_id reachable over links, and
    kept marks the document of that id. Texts without a word, or null, have no
    shingle and no link. Rows that repeat a doc_id count as one document; a
    null doc_id keeps its row and joins no group but that of equal texts.

    Bands decide which pairs are looked at: a pair at 80 % similarity is missed
    with a chance of 4 in 10 million at the default settings.
    """
    rows_in = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = cut_lineage(sign_documents(rows_in, shingle_words, bands, rows))
    classes = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("class_id"))
    mapped = signed.join(classes, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id"))
    leading = signed.join(
        classes.select("set_key", F.col("class_id").alias("doc_id")), ["set_key", "doc_id"], "left_semi")
    labels = link_classes(leading, rows_in, similarity, shingle_words, bands * rows, cell_shingles)
    if labels is not None:
        mapped = mapped.join(labels, mapped["class_id"] == labels["node"], "left").withColumn(
            "class_id", F.coalesce("component", "class_id"))
    return mapped.select(
        "doc_id", "n_shingles", F.col("class_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))
