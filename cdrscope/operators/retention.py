"""How long subscribers stay, by tariff (Kaplan-Meier survival)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdrscope.functions import parse_event_time
from cdrscope.sources.tables import KEY


def survival_by_tariff(records: DataFrame, idle_days: int = 30, key: str = KEY) -> DataFrame:
    """hash_tariff, days, at_risk, lost and survival.

    A subscriber (key in lower case without surrounding spaces) belongs to the
    tariff of its earliest event. It is lost if its last event lies more than
    ``idle_days`` before the latest of all; others are still active, and all
    that is known is that they stayed at least until now. There is a row for
    day 0 and for each lifetime of a lost subscriber.
    """
    time = parse_event_time("event_start_date")
    events = records.where(F.col(key).isNotNull()).select(
        F.lower(F.trim(F.col(key))).alias("_who"), time.alias("_time"), "hash_tariff").where("_time is not null")
    who = events.groupBy("_who").agg(
        F.min(F.struct("_time", "hash_tariff"))["hash_tariff"].alias("hash_tariff"),
        F.to_date(F.min("_time")).alias("_first"), F.to_date(F.max("_time")).alias("_last"))
    now = F.lit(events.agg(F.to_date(F.max("_time"))).first()[0]).cast("date")
    lost = F.datediff(now, "_last") > idle_days
    lifetimes = who.select(
        "hash_tariff", lost.alias("_lost"), F.datediff(F.when(lost, F.col("_last")).otherwise(now), "_first").alias("days"))
    # One row per tariff and day from here on.
    counts = lifetimes.groupBy("hash_tariff", "days").agg(
        F.count(F.lit(1)).alias("_all"), F.count_if("_lost").alias("lost"))
    start = counts.select("hash_tariff").distinct().select(
        "hash_tariff", F.lit(0).alias("days"), F.lit(0).cast("long").alias("_all"), F.lit(0).cast("long").alias("lost"))
    counts = counts.union(start).groupBy("hash_tariff", "days").agg(F.sum("_all").alias("_all"), F.sum("lost").alias("lost"))
    tariff = Window.partitionBy("hash_tariff")
    at_risk = F.sum("_all").over(tariff.orderBy(F.desc("days")))
    rows = counts.withColumn("at_risk", at_risk).where("lost > 0 or days = 0")
    survival = F.product(1 - F.col("lost") / F.col("at_risk")).over(tariff.orderBy("days"))
    return rows.select("hash_tariff", "days", "at_risk", "lost", survival.alias("survival"))
