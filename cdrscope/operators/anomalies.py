"""Hours with unusual traffic, against the usual level of that hour of the week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrscope.functions import parse_event_time


def hourly_anomalies(records: DataFrame, limit: float = 6.0) -> DataFrame:
    """event, hour, events, baseline, deviation and is_anomaly for every hour and kind of event.

    The usual level is the median over the same hour of the week, and its
    spread the median distance from it, so single bad hours don't move them.
    An hour is unusual if it is more than ``limit`` times the spread away,
    where the spread counts as at least the square root of the level, and 1.
    Hours without records take part. ``records`` should hold each record once.
    """
    time = parse_event_time("event_start_date")
    counts = (records.select(F.lower("event").alias("event"), F.date_trunc("hour", time).alias("hour"))
              .where("hour is not null").groupBy("event", "hour").agg(F.count(F.lit(1)).alias("events")))
    first, last = counts.agg(F.min("hour"), F.max("hour")).first()
    every = F.explode(F.sequence(F.lit(first).cast("timestamp"), F.lit(last).cast("timestamp"), F.expr("interval 1 hour")))
    hours = counts.select("event").distinct().select("event", every.alias("hour"))
    rows = hours.join(counts, ["event", "hour"], "left").select(
        "event", "hour", F.coalesce("events", F.lit(0).cast("long")).alias("events"),
        F.weekday("hour").alias("_day"), F.hour("hour").alias("_hour"))
    slot = ["event", "_day", "_hour"]
    # One value per week in each slot.
    level = rows.join(rows.groupBy(*slot).agg(F.median("events").alias("baseline")), slot)
    away = F.abs(F.col("events") - F.col("baseline"))
    spread = level.join(level.groupBy(*slot).agg(F.median(away).alias("deviation")), slot)
    usual = F.greatest("deviation", F.sqrt("baseline"), F.lit(1.0))
    return spread.select("event", "hour", "events", "baseline", "deviation", (away > limit * usual).alias("is_anomaly"))
