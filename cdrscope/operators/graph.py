"""The contact graph: who knows whom, and who is central."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrscope.session import cut_lineage
from cdrscope.sources.tables import KEY


def contacts(records: DataFrame, key: str = KEY, other: str = "hash_number_B") -> DataFrame:
    """(src, dst): each subscriber and each other party of its records, once."""
    return records.where(F.col(key) != F.col(other)).select(
        F.col(key).alias("src"), F.col(other).alias("dst")).distinct()


def contact_triangles(records: DataFrame, key: str = KEY, other: str = "hash_number_B") -> DataFrame:
    """hash_number, links, triangles and clustering for everyone with a link.

    People are numbered by how many links they have, and each link points to
    the higher number. No one has more links away from them than about the
    square root of twice their number, so a contact known to everyone starts
    hardly any search. Each person tells those it points to which higher
    numbers it also points to; what both point to closes a triangle. These
    lists of numbers are all that is moved, not a row per pair of contacts.
    """
    pairs = contacts(records, key, other)
    links = cut_lineage(pairs.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    ends = links.select(F.explode(F.array("a", "b")).alias("hash_number"))
    degrees = ends.groupBy("hash_number").agg(F.count(F.lit(1)).alias("links"))
    people = cut_lineage(degrees.orderBy("links", "hash_number").withColumn("_id", F.monotonically_increasing_id()))
    of = lambda name: people.select(F.col("hash_number").alias(name), F.col("_id").alias(f"_{name}"))
    numbered = links.join(of("a"), "a").join(of("b"), "b")
    above = cut_lineage(numbered.groupBy(F.least("_a", "_b").alias("low")).agg(
        F.sort_array(F.collect_list(F.greatest("_a", "_b"))).alias("_above")))
    told = above.select("low", "_above", F.posexplode("_above").alias("_at", "high")).where(
        F.col("_at") < F.size("_above") - 1).select("low", "high", F.expr("slice(_above, _at + 2, size(_above))").alias("_told"))
    both = told.join(above.select(F.col("low").alias("high"), "_above"), "high").select(
        "low", "high", F.explode(F.array_intersect("_told", "_above")).alias("top"))
    triangles = both.select(F.explode(F.array("low", "high", "top")).alias("_id")).groupBy("_id").agg(
        F.count(F.lit(1)).alias("triangles"))
    possible = F.col("links") * (F.col("links") - 1) / 2
    return people.join(triangles, "_id", "left").fillna(0, ["triangles"]).select(
        "hash_number", "links", "triangles",
        F.when(F.col("links") > 1, F.col("triangles") / possible).alias("clustering"))


def contact_rank(records: DataFrame, damping: float = 0.85, tolerance: float = 1e-5, most_rounds: int = 100,
                 key: str = KEY, other: str = "hash_number_B") -> DataFrame:
    """hash_number, contacts and rank (PageRank; all ranks sum to 1).

    People without contacts hand their rank to everyone in equal parts.
    Rounds end once no rank can be further than ``tolerance`` of itself from
    its final value. Each round is one join and one aggregation.
    """
    links = cut_lineage(contacts(records, key, other))
    known = records.select(F.explode(F.array(key, other)).alias("hash_number")).where("hash_number is not null").distinct()
    counts = links.groupBy(F.col("src").alias("hash_number")).agg(F.count(F.lit(1)).alias("contacts"))
    nodes = cut_lineage(known.join(counts, "hash_number", "left").fillna(0, ["contacts"]))
    size = nodes.count()
    ranks = nodes.withColumn("rank", F.lit(1 / max(size, 1)))
    idle = F.sum(F.when(F.col("contacts") == 0, F.col("rank")))
    lost = ranks.agg(idle).first()[0] or 0.0
    for _ in range(most_rounds):
        given = (ranks.where("contacts > 0").select(F.col("hash_number").alias("src"), (F.col("rank") / F.col("contacts")).alias("_part"))
                 .join(links, "src").groupBy(F.col("dst").alias("hash_number")).agg(F.sum("_part").alias("_given")))
        rank = (1 - damping) / max(size, 1) + damping * (F.coalesce("_given", F.lit(0.0)) + lost / max(size, 1))
        moved = cut_lineage(ranks.join(given, "hash_number", "left").select(
            "hash_number", "contacts", rank.alias("rank"), (F.abs(rank - F.col("rank")) / rank).alias("_moved")))
        lost, far = moved.agg(idle, F.max("_moved")).first()
        lost, ranks = lost or 0.0, moved.drop("_moved")
        if (far or 0.0) * damping / (1 - damping) <= tolerance:
            break
    return ranks
