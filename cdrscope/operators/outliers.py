"""Per-subscriber position outliers under a Gaussian score.

The per-axis score is ``z_lat^2 + z_lon^2`` with the subscriber's mean and
population standard deviation per axis (an axis with a single value adds 0).
The joint score also takes in how latitude and longitude go together: it is
the squared Mahalanobis distance. With n rows, positions scoring above the
ceil(0.9 n)-th smallest score are outliers, so at most a tenth of a
subscriber's rows are marked and tied scores share the flag.

Rows are first collapsed to distinct positions with weights, which are scored
once and checkpointed, so every later step sees the same scores. The
threshold is an exact order statistic found in two steps (value bins, then the
one bin holding the rank), so even a subscriber with a large share of all rows
never has all its scores sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdrscope.session import cut_lineage
from cdrscope.sources.tables import KEY

KEEP_SHARE = 0.9
#: Scores closer than this share differ only by rounding and count as tied.
TIE_SHARE = 1e-9
JOINT_TIE_SHARE = 1e-6
#: Below this 1 - r^2 the positions lie on a line.
LINE = 1e-9
REPEAT_CHUNK = 1024


def _per_axis_score() -> Column:
    return F.coalesce("_zlat", F.lit(0.0)) + F.coalesce("_zlon", F.lit(0.0))


def _joint_score() -> Column:
    rest = 1 - F.col("_cov") * F.col("_cov") / (F.col("_vlat") * F.col("_vlon"))
    cross = 2 * F.col("_cov") * F.col("_dlat") * F.col("_dlon") / (F.col("_vlat") * F.col("_vlon"))
    return (F.when(F.col("_zlat").isNull() | F.col("_zlon").isNull(), _per_axis_score())
            .when(rest < LINE, F.col("_zlat"))
            .otherwise((F.col("_zlat") - cross + F.col("_zlon")) / rest))


def gaussian_scores(points: DataFrame, key: str = KEY, lat: str = "lat", lon: str = "lon",
                    weight: str = "weight", joint: bool = False) -> DataFrame:
    """Add ``score`` and ``_n``, the key's number of rows, to distinct weighted positions."""
    share = F.col(weight) / F.col("_n")
    means = points.groupBy(key).agg(
        F.sum(weight).alias("_n"),
        (F.sum(F.col(lat) * F.col(weight)) / F.sum(weight)).alias("_mlat"),
        (F.sum(F.col(lon) * F.col(weight)) / F.sum(weight)).alias("_mlon"))
    centred = points.join(means, key).select(
        *points.columns, "_n", (F.col(lat) - F.col("_mlat")).alias("_dlat"),
        (F.col(lon) - F.col("_mlon")).alias("_dlon"))

    def variance(value: str, deviation: str) -> Column:
        # NULL for an axis with a single value, whatever the mean was rounded to.
        return F.when(F.min(value) < F.max(value), F.sum(share * F.col(deviation) * F.col(deviation)))

    spread = centred.groupBy(key).agg(
        variance(lat, "_dlat").alias("_vlat"), variance(lon, "_dlon").alias("_vlon"),
        F.sum(share * F.col("_dlat") * F.col("_dlon")).alias("_cov"))
    scored = (centred.join(spread, key)
              .withColumn("_zlat", F.col("_dlat") * F.col("_dlat") / F.col("_vlat"))
              .withColumn("_zlon", F.col("_dlon") * F.col("_dlon") / F.col("_vlon")))
    return scored.select(*points.columns, "_n", (_joint_score() if joint else _per_axis_score()).alias("score"))


def _kth_smallest(scored: DataFrame, key: str, weight: str, rank: Column, bins: int) -> DataFrame:
    """Per key, the score of the given rank (1-based, ascending), exactly.

    Weights are first summed in ``bins`` equal-width bins per key (with
    map-side partial aggregation), the bin holding the rank is found from
    cumulative sums, and only that bin's distinct scores are sorted. No task
    sorts all scores of a key.
    """
    bounds = scored.groupBy(key).agg(F.min("score").alias("_lo"), F.max("score").alias("_hi"),
                                     F.first(rank).alias("_rank"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    binned = scored.join(bounds, key).withColumn(
        "_bin",
        F.when(width > 0, F.least(F.floor((F.col("score") - F.col("_lo")) / width), F.lit(bins - 1)))
        .otherwise(F.lit(0)).cast("int"),
    )
    per_bin = binned.groupBy(key, "_bin").agg(F.sum(weight).alias("_c"), F.first("_rank").alias("_rank"))
    upto = Window.partitionBy(key).orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_bin = per_bin.withColumn("_cum", F.sum("_c").over(upto))
    target = per_bin.where(F.col("_cum") >= F.col("_rank")).groupBy(key).agg(
        F.min_by(F.struct("_bin", (F.col("_rank") - F.col("_cum") + F.col("_c")).alias("_within")), "_bin").alias("_t")
    ).select(key, F.col("_t._bin").alias("_bin"), F.col("_t._within").alias("_within"))
    in_bin = binned.join(target, [key, "_bin"]).groupBy(key, "_bin", "score").agg(
        F.sum(weight).alias("_c"), F.first("_within").alias("_within"))
    upto_score = Window.partitionBy(key, "_bin").orderBy("score").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    in_bin = in_bin.withColumn("_cum", F.sum("_c").over(upto_score))
    return in_bin.where(F.col("_cum") >= F.col("_within")).groupBy(key).agg(F.min("score").alias("_s"))


def weighted_outliers(positions: DataFrame, key: str = KEY, lat: str = "lat", lon: str = "lon",
                      keep_share: float = KEEP_SHARE, bins: int = 1024, joint: bool = False) -> DataFrame:
    """Distinct positions per key: key, lat, lon, weight (rows), score, is_outlier."""
    points = cut_lineage(positions.groupBy(key, lat, lon).agg(F.count(F.lit(1)).alias("weight")))
    scored = cut_lineage(gaussian_scores(points, key, lat, lon, joint=joint))
    # Exact decimal product: ceil(70 * 0.9) in doubles would be 64.
    rank_needed = F.ceil(F.col("_n") * F.lit(str(keep_share)).cast("decimal(12,6)"))
    threshold = _kth_smallest(scored, key, "weight", rank_needed, bins)
    limit = F.col("_s") * (1 + (JOINT_TIE_SHARE if joint else TIE_SHARE))
    return scored.join(threshold, key).select(
        key, lat, lon, "weight", "score", (F.col("score") > limit).alias("is_outlier"))


def mark_outliers(positions: DataFrame, key: str = KEY, lat: str = "lat", lon: str = "lon",
                  keep_share: float = KEEP_SHARE, bins: int = 1024, joint: bool = False) -> DataFrame:
    """key, lat, lon, score and is_outlier of each position row, repeats kept."""
    marked = weighted_outliers(positions, key, lat, lon, keep_share, bins, joint)
    # Rows are repeated in chunks, so no array grows with a position's rows.
    chunks = marked.withColumn(
        "_before", F.explode(F.sequence(F.lit(0).cast("long"), F.col("weight") - 1, F.lit(REPEAT_CHUNK).cast("long"))))
    size = F.least(F.col("weight") - F.col("_before"), F.lit(REPEAT_CHUNK)).cast("int")
    return chunks.withColumn("_row", F.explode(F.array_repeat(F.lit(0), size))).select(
        key, lat, lon, "score", "is_outlier")
