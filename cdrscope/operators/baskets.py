"""Apps that many subscribers use together, and the rules that follow."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrscope.sources.tables import KEY


def frequent_app_sets(usage: DataFrame, support: float = 0.3, key: str = KEY) -> tuple[DataFrame, DataFrame]:
    """Frequent sets and rules from ``usage`` (key, app_bundle; one row per pair).

    A set is frequent if at least ``support`` of the subscribers use all of its
    apps. Sets have apps (in order), subscribers and support. Rules have, for
    each app of a set, the others as antecedent, the app as consequent,
    confidence and lift.
    """
    # A subscriber's list is no longer than the number of apps.
    lists = usage.groupBy(key).agg(F.collect_set("app_bundle").alias("items")).persist()
    total = lists.count()
    sets, rules = "apps array<string>, subscribers long, support double", (
        "antecedent array<string>, consequent string, confidence double, lift double")
    if not total:
        spark = usage.sparkSession
        return spark.createDataFrame([], sets), spark.createDataFrame([], rules)
    # Half a subscriber less than the least number keeps rounding from moving the limit.
    least = math.ceil(round(support * total, 6))
    model = FPGrowth(itemsCol="items", minSupport=max(0.0, (least - 0.5) / total), minConfidence=0.0).fit(lists)
    lists.unpersist()
    return (
        model.freqItemsets.select(
            F.sort_array("items").alias("apps"), F.col("freq").alias("subscribers"), (F.col("freq") / total).alias("support")),
        model.associationRules.select(
            F.sort_array("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"), "confidence", "lift"))
