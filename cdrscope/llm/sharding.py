"""Deal documents into shards of near equal size, equal texts together.

Longest-processing-time scheduling: groups by falling size, each to the shard
that holds least. The corpus may have billions of groups, so only groups
larger than a small share of the total are scheduled one by one; the rest are
first bundled by hash into a fixed number of bundles that no large group can
unbalance. The schedule therefore has a bounded number of entries.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def least_loaded(sizes: list[tuple[int, object]], shards: int) -> dict[object, int]:
    """Shard of each (size, name), largest first, ties by name."""
    heap, placed = [(0, shard) for shard in range(shards)], {}
    for size, name in sorted(sizes, key=lambda x: (-x[0], x[1])):
        load, shard = heap[0]
        placed[name] = shard
        heapq.heapreplace(heap, (load + size, shard))
    return placed


def shard_documents(
    documents: DataFrame, shards: int = 8, bundles: int = 4096, slot_ranges: int = 512,
) -> DataFrame:
    """Shard and place within the shard for each document.

    ``documents`` has ``doc_id`` and ``text``. Returns doc_id, size (UTF-8
    bytes plus 1), text_crc32 (unsigned), shard and slot (from 0, without
    gaps, per shard). A null text counts as empty and stays with the empty
    ones. Repeated rows each get a slot. If one text makes up more than a
    shard's share, its shard is that much larger, since its copies must stay
    together.
    """
    content = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id", (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.xxhash64(content).alias("group"),
        # Ranges for numbering must not follow the group: one text may fill a third of the rows.
        F.pmod(F.xxhash64("doc_id"), F.lit(slot_ranges)).alias("range"))
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") * bundles > total  # at most ``bundles`` groups can be
    bundle = F.pmod("group", F.lit(bundles))
    # A large group is named by its own key, a bundle by its number.
    items = groups.groupBy(
        large.alias("alone"), F.when(large, F.col("group")).otherwise(bundle).alias("item")
    ).agg(F.sum("size").alias("size"))
    placed = least_loaded([(r["size"], (r["alone"], r["item"])) for r in items.collect()], shards)
    spark = documents.sparkSession
    schedule = lambda alone, name: F.broadcast(spark.createDataFrame(
        [(item, shard) for (own, item), shard in placed.items() if own == alone],
        f"{name} long, {name}_shard int"))
    dealt = (
        rows.withColumn("bundle", bundle)
        .join(schedule(True, "group"), "group", "left")
        .join(schedule(False, "bundle"), "bundle", "left")
        .select("doc_id", "size", "text_crc32", "range",
                F.coalesce("group_shard", "bundle_shard").alias("shard")))
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "range").count().select(
        "shard", "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("shard", "range").orderBy("doc_id", "text_crc32")
    return (
        dealt.withColumn("place", F.row_number().over(within) - 1)
        .join(F.broadcast(starts), ["shard", "range"])  # shards * slot_ranges rows at most
        .select("doc_id", "size", "text_crc32", "shard",
                (F.col("before") + F.col("place")).alias("slot")))
