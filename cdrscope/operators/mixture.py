"""Per-subscriber Gaussian mixture over positions, an alternative location model.

Where k-means counts location clusters, a mixture also says how spread out
each place is and how much of the subscriber's activity it holds. Each
subscriber's distinct positions (weighted by row count) are fitted with a
full-covariance mixture by EM: ``applyInPandas`` for ordinary subscribers,
and DataFrame rounds for those whose distinct positions exceed
``max_group_points``, all of them in the same rounds.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdrscope.operators import em
from cdrscope.operators.kmeans import MAX_GROUP_POINTS, spread_by_key, weighted_points
from cdrscope.sources.tables import KEY

cloudpickle.register_pickle_by_value(em)

COMPONENTS = 3
MAX_ITER = 100


def _schema(key_type) -> T.StructType:
    return T.StructType([
        T.StructField(KEY, key_type),
        T.StructField("component", T.IntegerType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("mean_lat", T.DoubleType()),
        T.StructField("mean_lon", T.DoubleType()),
        T.StructField("var_lat", T.DoubleType()),
        T.StructField("var_lon", T.DoubleType()),
        T.StructField("cov_lat_lon", T.DoubleType()),
        T.StructField("log_likelihood", T.DoubleType()),
    ])


def _large_mixtures(points: DataFrame, k: int, max_iter: int, tol: float = 1e-6) -> DataFrame:
    """EM for oversized subscribers as DataFrame rounds, all subscribers at once.

    The same rules as :func:`em.fit` for two axes: farthest-first means,
    the subscriber's overall covariance and equal weights to start; each
    round scores every point against its subscriber's components with
    higher-order functions, then sums responsibilities per component with a
    grouped aggregation. Coordinates are shifted by the subscriber's mean
    first, so second moments do not cancel. The points stay where they are in
    all rounds, which pass only parameters; no task holds a whole subscriber.
    """
    from cdrscope.operators.kmeans import MAX_BROADCAST_KEYS, cut_state, farthest_first_seeds, in_chunks
    from cdrscope.session import cut_lineage

    ridge = em.RIDGE
    centre = points.groupBy(KEY).agg(
        (F.sum(F.col("weight") * F.col("lat")) / F.sum("weight")).alias("_cx"),
        (F.sum(F.col("weight") * F.col("lon")) / F.sum("weight")).alias("_cy"),
        F.sum("weight").cast("double").alias("_tw"),
        F.count(F.lit(1)).alias("_n"),
    )
    groups = cut_lineage(centre)
    n_groups = groups.count()
    cut = cut_state(KEY, n_groups)

    def small_side(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if n_groups <= MAX_BROADCAST_KEYS else df

    pts = cut_lineage(points.join(small_side(groups), KEY).select(
        KEY, F.col("weight").cast("double").alias("_w"),
        (F.col("lat") - F.col("_cx")).alias("_x"), (F.col("lon") - F.col("_cy")).alias("_y"),
    )).persist()

    chunks = cut_lineage(in_chunks(points, KEY, ["lat", "lon"], "weight"))
    seeds = farthest_first_seeds(chunks, KEY, k, small_side, cut)
    spread = pts.join(small_side(groups), KEY).groupBy(KEY).agg(
        (F.sum(F.col("_w") * F.col("_x") * F.col("_x")) / F.first("_tw")).alias("_sa"),
        (F.sum(F.col("_w") * F.col("_x") * F.col("_y")) / F.first("_tw")).alias("_sb"),
        (F.sum(F.col("_w") * F.col("_y") * F.col("_y")) / F.first("_tw")).alias("_sc"),
    )
    start = seeds.join(groups, KEY).join(spread, KEY)
    comp = F.transform(
        F.col("_seeds"),
        lambda m: F.struct(
            (m[0] - F.col("_cx")).alias("m0"), (m[1] - F.col("_cy")).alias("m1"),
            (F.col("_sa") + ridge).alias("a"), F.col("_sb").alias("b"), (F.col("_sc") + ridge).alias("c"),
            (F.lit(1.0) / F.size("_seeds")).alias("pi"),
        ),
    )
    state = cut(start.select(
        KEY, "_cx", "_cy", "_tw", comp.alias("_comp"),
        F.lit(None).cast("double").alias("_ll"), F.lit(False).alias("_done"),
    ))
    log2pi = float(__import__("math").log(2 * __import__("math").pi))
    for round_no in range(max_iter):
        active = state.where(~F.col("_done"))
        if active.limit(1).count() == 0:
            break
        scored = pts.join(small_side(active.select(KEY, "_comp")), KEY)

        def logp(c):
            det = c["a"] * c["c"] - c["b"] * c["b"]
            dx = F.col("_x") - c["m0"]
            dy = F.col("_y") - c["m1"]
            quad = (c["c"] * dx * dx - F.lit(2.0) * c["b"] * dx * dy + c["a"] * dy * dy) / det
            return F.log(c["pi"]) - F.lit(0.5) * quad - F.lit(0.5) * F.log(det) - F.lit(log2pi)

        scored = scored.withColumn("_lp", F.transform("_comp", logp))
        top = F.array_max("_lp")
        lse = top + F.log(F.aggregate(F.transform("_lp", lambda v: F.exp(v - top)), F.lit(0.0), lambda a, v: a + v))
        scored = scored.withColumn("_lse", lse)
        per_point = scored.select(
            KEY, "_x", "_y", "_w", (F.col("_w") * F.col("_lse")).alias("_wl"),
            F.posexplode(F.transform("_lp", lambda v: F.exp(v - F.col("_lse")))).alias("_j", "_r"),
        ).withColumn("_r", F.col("_r") * F.col("_w"))
        stats = per_point.groupBy(KEY, "_j").agg(
            F.sum("_r").alias("R"), F.sum(F.col("_r") * F.col("_x")).alias("Sx"),
            F.sum(F.col("_r") * F.col("_y")).alias("Sy"),
            F.sum(F.col("_r") * F.col("_x") * F.col("_x")).alias("Sxx"),
            F.sum(F.col("_r") * F.col("_x") * F.col("_y")).alias("Sxy"),
            F.sum(F.col("_r") * F.col("_y") * F.col("_y")).alias("Syy"),
            F.sum(F.when(F.col("_j") == 0, F.col("_wl"))).alias("_ll_part"),
        )
        per_group = stats.groupBy(KEY).agg(
            F.map_from_entries(F.collect_list(F.struct("_j", F.struct("R", "Sx", "Sy", "Sxx", "Sxy", "Syy")))).alias("_s"),
            F.sum("_ll_part").alias("_new_ll"),
        )
        upd = active.join(per_group, KEY)

        def m_step(c, j):
            st = F.try_element_at(F.col("_s"), j)
            r = st["R"]
            m0 = st["Sx"] / r
            m1 = st["Sy"] / r
            moved = F.struct(
                m0.alias("m0"), m1.alias("m1"),
                (st["Sxx"] / r - m0 * m0 + ridge).alias("a"),
                (st["Sxy"] / r - m0 * m1).alias("b"),
                (st["Syy"] / r - m1 * m1 + ridge).alias("c"),
                F.greatest(r / F.col("_tw"), F.lit(1e-300)).alias("pi"),
            )
            kept = c.withField("pi", F.greatest(F.coalesce(r, F.lit(0.0)) / F.col("_tw"), F.lit(1e-300)))
            return F.when(r > 0, moved).otherwise(kept)

        gain = F.col("_new_ll") - F.coalesce(F.col("_ll"), F.lit(float("-inf")))
        done = (gain < F.lit(tol) * F.greatest(F.lit(1.0), F.abs("_new_ll"))) | F.lit(round_no == max_iter - 1)
        updated = upd.select(
            KEY, "_cx", "_cy", "_tw", F.transform("_comp", m_step).alias("_comp"),
            F.col("_new_ll").alias("_ll"), done.alias("_done"),
        )
        state = cut(state.where(F.col("_done")).unionByName(updated))

    pts.unpersist()
    comps = state.select(KEY, "_cx", "_cy", "_ll", F.posexplode("_comp").alias("component", "_c"))
    return comps.select(
        KEY, F.col("component").cast("int"), F.col("_c.pi").alias("weight"),
        (F.col("_c.m0") + F.col("_cx")).alias("mean_lat"), (F.col("_c.m1") + F.col("_cy")).alias("mean_lon"),
        F.col("_c.a").alias("var_lat"), F.col("_c.c").alias("var_lon"), F.col("_c.b").alias("cov_lat_lon"),
        F.col("_ll").alias("log_likelihood"),
    )


def subscriber_mixtures(positions: DataFrame, k: int = COMPONENTS, max_iter: int = MAX_ITER,
                        max_group_points: int = MAX_GROUP_POINTS) -> DataFrame:
    """Per subscriber: one row per mixture component (weight, mean, covariance)."""
    from cdrscope.operators.kmeans import _split_by_size
    from cdrscope.session import cut_lineage

    points = cut_lineage(weighted_points(positions, KEY, ["lat", "lon"]))
    small, large = _split_by_size(points, KEY, max_group_points)
    schema = _schema(points.schema[KEY].dataType)
    body = em.group_mixture

    def fit(pdf):
        return body(pdf, KEY, ["lat", "lon"], "weight", k, max_iter)

    out = spread_by_key(small, KEY).groupBy(KEY).applyInPandas(fit, schema)
    if large is not None:
        out = out.unionByName(_large_mixtures(large, k, max_iter))
    return out
