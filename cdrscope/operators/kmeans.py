"""Per-key k-means with automatic choice of k, as one distributed job.

For every key (subscriber) the points are fitted for k = 2..6 and k is
chosen at the elbow of the cost curve. The work is spread by key:

1. Equal points of a key are collapsed into one weighted point
   (``groupBy(key, features).count()``), which keeps the cost function and
   shrinks the data before any shuffle.
2. Keys whose distinct points fit comfortably in one task
   (``max_group_points``) are dealt and sorted by key and fitted with NumPy
   (:mod:`cdrscope.operators.lloyd`), many small keys at a time.
3. Larger keys (a call centre, or all points as one group) are fitted with
   the same rules as DataFrame iterations: farthest-first seeds by
   aggregation, then Lloyd rounds. Their points are stored once in chunks of
   bounded size; a round joins the chunks to their key's centres, assigns and
   sums within each chunk with NumPy, and adds up the few sums per cluster.
   No task ever holds all points of a key.
4. ``lag`` over k gives the cost drops and ``max_by`` picks k.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdrscope.operators import lloyd
from cdrscope.session import cut_lineage

cloudpickle.register_pickle_by_value(lloyd)

K_VALUES = [2, 3, 4, 5, 6]
MAX_ROUNDS = 50
MAX_GROUP_POINTS = 200_000
# Small keys are fitted together until they have this many points.
FITTED_TOGETHER = 20_000
# Points of an oversized key that are kept in one row.
CHUNK_POINTS = 20_000
# Above this many oversized keys their list is not broadcast but joined.
MAX_BROADCAST_KEYS = 100_000
DROP_DECIMALS = 9


def weighted_points(df: DataFrame, key: str, features: list[str], weight: str = "weight") -> DataFrame:
    """Distinct (key, point) pairs with how many rows each stands for.

    Rows with a NULL key are dropped; repeated rows add weight.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key, *features)
        .agg(F.count(F.lit(1)).alias(weight))
    )


def _split_by_size(points: DataFrame, key: str, max_group_points: int):
    sizes = points.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    large = sizes.where(F.col("_n") > max_group_points).select(key)
    found = large.limit(MAX_BROADCAST_KEYS + 1).count()
    if found == 0:
        return points, None
    if found <= MAX_BROADCAST_KEYS:
        large = F.broadcast(large)
    return (
        points.join(large, key, "left_anti"),
        points.join(large, key, "left_semi"),
    )


def spread_by_key(df: DataFrame, *key: str) -> DataFrame:
    """Hash-partition by key into a fixed number of partitions.

    Weighted points are small but fitting them is compute-heavy; adaptive
    execution would coalesce their few bytes into one task. An explicit
    partition count keeps the fits spread over the cluster, and the grouped
    stage reuses this partitioning without another shuffle.
    """
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                spark.sparkContext.defaultParallelism)
    return df.repartition(parts, *key)


def _small_group_fits(points: DataFrame, key: str, features: list[str], weight: str,
                       ks: list[int], max_rounds: int) -> DataFrame:
    key_type = points.schema[key].dataType
    schema = T.StructType([
        T.StructField(key, key_type),
        T.StructField("k", T.IntegerType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("centres", T.ArrayType(T.ArrayType(T.DoubleType()))),
    ])
    whole_groups, body = lloyd.whole_groups, lloyd.group_fits

    def fit(frames):
        for groups in whole_groups(frames, key, FITTED_TOGETHER):
            yield body(groups, key, features, weight, ks, max_rounds)

    return spread_by_key(points, key).sortWithinPartitions(key).mapInPandas(fit, schema)


def _sqdist(point: Column, centre: Column) -> Column:
    """Squared distance of two double arrays, summed axis by axis in order."""
    terms = F.zip_with(point, centre, lambda a, b: (a - b) * (a - b))
    return F.aggregate(terms, F.lit(0.0), lambda acc, v: acc + v)


def nearest_centre(point: Column, centres: Column) -> Column:
    """struct(d, i): smallest squared distance and its centre index (earliest on ties)."""
    scored = F.transform(
        centres, lambda c, i: F.struct(_sqdist(point, c).alias("d"), i.alias("i"))
    )
    return F.array_min(scored)


def cut_small_plan(df: DataFrame) -> DataFrame:
    """``df`` with its rows in place of its plan; only for tables small enough to broadcast."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def cut_state(key: str, n_groups: int):
    """How to cut the plan of a table that grows by a union in every round, with a row or a few per group.

    Small ones are passed as rows; others are dealt anew, or every round would add its partitions.
    """
    return cut_small_plan if n_groups <= MAX_BROADCAST_KEYS else lambda df: cut_lineage(df.repartition(key))


def in_chunks(points: DataFrame, key: str, features: list[str], weight: str) -> DataFrame:
    """(key, ``_chunk``, ``_points``): the weighted points of each key in lists of about CHUNK_POINTS."""
    point = F.struct(*[F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate([*features, weight])])
    sizes = points.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / CHUNK_POINTS).alias("_chunks"))
    chunk = F.pmod(F.xxhash64(*features), F.col("_chunks")).alias("_chunk")
    dealt = spread_by_key(points.join(sizes, key).select(key, chunk, point.alias("_point")), key, "_chunk")
    return dealt.groupBy(key, "_chunk").agg(F.collect_list("_point").alias("_points"))


def farthest_first_seeds(chunks: DataFrame, key: str, count: int, small_side, cut=cut_lineage) -> DataFrame:
    """(key, ``_seeds``): up to ``count`` farthest-first seeds per key of :func:`in_chunks`, in order.

    The smallest point first, then repeatedly the point farthest from its
    nearest seed, the smallest point on ties; one aggregation per seed.
    """
    body = lloyd.farthest_points
    schema = T.StructType([chunks.schema[key], T.StructField("_next", T.ArrayType(T.DoubleType())),
                           T.StructField("_far", T.DoubleType())])

    def pick(seeded: DataFrame) -> DataFrame:
        found = seeded.select(key, "_points", "_seeds").mapInArrow(lambda batches: body(batches, key), schema)
        return found.groupBy(key).agg(
            F.min_by("_next", F.struct(-F.col("_far"), F.col("_next"))).alias("_next"), F.max("_far").alias("_far"))

    none = F.lit(None).cast("array<array<double>>")
    seeds = cut(pick(chunks.withColumn("_seeds", none)).select(key, F.array("_next").alias("_seeds")))
    for _ in range(count - 1):
        more = F.when(F.col("_far") > 0, F.concat("_seeds", F.array("_next"))).otherwise(F.col("_seeds"))
        seeds = cut(seeds.join(pick(chunks.join(small_side(seeds), key)), key).select(key, more.alias("_seeds")))
    return seeds


def _large_group_fits(points: DataFrame, key: str, features: list[str], weight: str,
                       ks: list[int], max_rounds: int) -> DataFrame:
    """Distributed version of :func:`lloyd.group_fits` for oversized keys."""
    chunks = cut_lineage(in_chunks(points, key, features, weight)).persist()
    counts = cut_lineage(chunks.groupBy(key).agg(F.sum(F.size("_points")).alias("_n")))
    kmax = max(ks)

    def small_side(df: DataFrame) -> DataFrame:
        # One row per oversized key: broadcast while their number is bounded.
        return F.broadcast(df) if n_groups <= MAX_BROADCAST_KEYS else df

    n_groups = counts.count()
    cut = cut_state(key, n_groups)

    seeds = farthest_first_seeds(chunks, key, kmax, small_side, cut)

    each_k = F.explode(F.array(*[F.lit(k) for k in ks])).alias("k")
    state = cut(
        seeds.join(counts, key).select("*", each_k)
        .where(F.col("k") < F.col("_n"))
        .select(key, "k", F.slice("_seeds", 1, F.col("k")).alias("_c"),
                F.lit(None).cast("long").alias("_sig"), F.lit(False).alias("_done"),
                F.lit(None).cast("double").alias("_cost"))
    )
    body = lloyd.cluster_sums
    sums_schema = T.StructType([
        points.schema[key], T.StructField("k", T.IntegerType()), T.StructField("_i", T.IntegerType()),
        T.StructField("_s", T.ArrayType(T.DoubleType())), T.StructField("_ws", T.DoubleType()),
        T.StructField("_cc", T.DoubleType()), T.StructField("_h", T.LongType())])
    for round_no in range(max_rounds + 1):
        active = state.where(~F.col("_done"))
        if active.isEmpty():
            break
        fits = active.groupBy(key).agg(F.collect_list(F.struct("k", "_c")).alias("_fits"))
        sums = chunks.join(small_side(fits), key).mapInArrow(lambda batches: body(batches, key), sums_schema)
        per_cluster = sums.groupBy(key, "k", "_i").agg(
            *[F.sum(F.col("_s")[j]).alias(f"_s{j}") for j in range(len(features))],
            F.sum("_ws").alias("_ws"), F.sum("_cc").alias("_cc"), F.bit_xor("_h").alias("_h"),
        )
        means = per_cluster.select(
            key, "k", "_i", "_h", "_cc",
            F.array(*[F.col(f"_s{j}") / F.col("_ws") for j in range(len(features))]).alias("_m"),
        )
        per_group = means.groupBy(key, "k").agg(
            F.map_from_entries(F.collect_list(F.struct("_i", "_m"))).alias("_means"),
            F.bit_xor("_h").alias("_new_sig"),
            F.sum("_cc").alias("_round_cost"),
        )
        upd = active.join(per_group, [key, "k"])
        converged = F.col("_sig").isNotNull() & (F.col("_sig") == F.col("_new_sig"))
        if round_no == max_rounds:
            # The round limit: keep these centres and report their cost.
            converged = F.lit(True)
        moved = F.transform(
            F.col("_c"), lambda c, i: F.coalesce(F.try_element_at(F.col("_means"), i), c)
        )
        updated = upd.select(
            key, "k",
            F.when(converged, F.col("_c")).otherwise(moved).alias("_c"),
            F.col("_new_sig").alias("_sig"),
            converged.alias("_done"),
            F.col("_round_cost").alias("_cost"),
        )
        state = cut(state.where(F.col("_done")).unionByName(updated))

    chunks.unpersist()
    done = state.select(key, "k", F.col("_cost").alias("cost"), F.col("_c").alias("centres"))
    zero = (
        counts.select("*", each_k).where(F.col("k") >= F.col("_n"))
        .select(key, "k", F.lit(0.0).alias("cost"), F.lit(None).cast("array<array<double>>").alias("centres"))
    )
    return done.unionByName(zero)


def group_fits(points: DataFrame, key: str, features: list[str], weight: str = "weight",
                ks: list[int] | None = None, max_rounds: int = MAX_ROUNDS,
                max_group_points: int | None = MAX_GROUP_POINTS) -> DataFrame:
    """(key, k, cost, centres) for every key of weighted points and every k in ``ks``.

    centres is NULL if k is at least the number of points: each is its own.

    ``max_group_points=None`` states that no key can have more points than
    one task handles (behaviour points: at most one per week), which skips
    the size check. Otherwise the weighted points are checkpointed once, so
    the size check and the fits read that small table instead of
    recomputing it from the raw rows.
    """
    ks = list(ks or K_VALUES)
    if max_group_points is None:
        small, large = points, None
    else:
        points = cut_lineage(points)
        small, large = _split_by_size(points, key, max_group_points)
    out = _small_group_fits(small, key, features, weight, ks, max_rounds)
    if large is not None:
        out = out.unionByName(_large_group_fits(large, key, features, weight, ks, max_rounds))
    return out.select(key, F.col("k").cast("int").alias("k"), F.col("cost").cast("double").alias("cost"), "centres")


def group_costs(points: DataFrame, key: str, features: list[str], weight: str = "weight", **opts) -> DataFrame:
    """(key, k, cost) of :func:`group_fits`, which takes the same options."""
    return group_fits(points, key, features, weight, **opts).select(key, "k", "cost")


def cost_curve(costs: DataFrame, key: str) -> DataFrame:
    """Add ``cost_drop = cost(k-1) - cost(k)``; at the smallest k, the cost itself."""
    by_k = Window.partitionBy(key).orderBy("k")
    drop = F.coalesce(F.lag("cost").over(by_k) - F.col("cost"), F.col("cost"))
    return costs.select(key, "k", "cost", drop.alias("cost_drop"))


def elbow_select(curve: DataFrame, key: str, min_k: int = 3) -> DataFrame:
    """Per key, the row (k, cost, cost_drop) with the largest drop for k >= ``min_k``.

    Drops are compared rounded to 9 decimals; ties go to the larger k.
    """
    best = curve.where(F.col("k") >= min_k).groupBy(key).agg(
        F.max_by(
            F.struct("k", "cost", "cost_drop"),
            F.struct(F.round("cost_drop", DROP_DECIMALS), F.col("k")),
        ).alias("_best")
    )
    return best.select(key, "_best.k", "_best.cost", "_best.cost_drop")


def auto_kmeans(points: DataFrame, key: str, features: list[str], weight: str = "weight",
                max_group_points: int = MAX_GROUP_POINTS) -> DataFrame:
    """Per key: chosen k, its cost and its drop."""
    costs = group_costs(points, key, features, weight, max_group_points=max_group_points)
    return elbow_select(cost_curve(costs, key), key)


def cluster_summary(points: DataFrame, key: str, features: list[str], weight: str = "weight",
                    totals: list[str] | None = None, **opts) -> DataFrame:
    """Clusters of each key at its chosen k: key, cluster, centre, and sums of ``totals``.

    ``points`` are distinct weighted points; ``totals`` (by default the weight)
    are columns to add up per cluster. A point belongs to its nearest final
    centre, the earliest on ties. Clusters are numbered from 1 by their
    smallest point.
    """
    placed = _with_centres(points, key, features, weight, **opts)
    return _numbered(placed, key, features, totals or [weight])


def clustered_points(points: DataFrame, key: str, features: list[str], weight: str = "weight", **opts) -> DataFrame:
    """``points`` with the cluster and centre of each, as :func:`cluster_summary` numbers them."""
    placed = cut_lineage(_with_centres(points, key, features, weight, **opts))
    return placed.join(_numbered(placed, key, features, [weight]).drop(weight), [key, "centre"])


def _with_centres(points: DataFrame, key: str, features: list[str], weight: str, **opts) -> DataFrame:
    points = cut_lineage(points)
    fits = cut_lineage(group_fits(points, key, features, weight, **opts))
    chosen = elbow_select(cost_curve(fits, key), key).select(key, "k").join(fits, [key, "k"])
    point = F.array(*[F.col(f).cast("double") for f in features])
    centre = F.coalesce(F.get("centres", nearest_centre(point, F.col("centres"))["i"]), point)
    return points.join(chosen.select(key, "centres"), key).withColumn("centre", centre).drop("centres")


def _numbered(placed: DataFrame, key: str, features: list[str], totals: list[str]) -> DataFrame:
    """Clusters of points that have their centre, numbered by their smallest point."""
    point = F.array(*[F.col(f).cast("double") for f in features])
    sums = placed.groupBy(key, "centre").agg(F.min(point).alias("_first"), *[F.sum(t).alias(t) for t in totals])
    number = F.row_number().over(Window.partitionBy(key).orderBy("_first"))
    return sums.withColumn("cluster", number).select(key, "cluster", "centre", *totals)
