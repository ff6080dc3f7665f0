"""Time spent at places: runs of a subscriber's events in one position cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrscope.operators.timeline import DEFAULT_BUCKET_SECONDS, with_previous
from cdrscope.sources.tables import KEY


def dwell_times(events: DataFrame, clusters: DataFrame, key: str = KEY,
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per subscriber and cluster: cluster, lat, lon, stays and dwell_seconds.

    ``events`` has key, datetime, lat and lon; ``clusters`` has the cluster
    number and centre of every distinct position (key, lat, lon). Events are
    ordered by time, then position. A stay is a longest run of events in one
    cluster and lasts from its first to its last event, so its length is the
    sum of the gaps between neighbouring events: each event only needs the one
    before it, and no task holds a whole subscriber. Repeated events change
    nothing.
    """
    hour = F.floor(F.unix_timestamp("datetime") / 3600)
    # At most 3600 times per position and hour, so the busiest place is joined as hours, not as events.
    hours = events.groupBy(key, "lat", "lon", hour.alias("_hour")).agg(F.collect_set("datetime").alias("_times"))
    placed = hours.join(clusters.select(key, "lat", "lon", "cluster", "centre"), [key, "lat", "lon"]).select(
        key, F.explode("_times").alias("datetime"), "lat", "lon", "cluster", "centre")
    steps = with_previous(placed, key, "datetime", ["datetime", "lat", "lon", "cluster"], ["datetime", "cluster"],
                          bucket_seconds=bucket_seconds)
    stayed = F.col("prev_cluster").eqNullSafe(F.col("cluster"))
    gap = F.unix_timestamp("datetime") - F.unix_timestamp("prev_datetime")
    return steps.groupBy(key, "cluster").agg(
        F.first("centre")[0].alias("lat"), F.first("centre")[1].alias("lon"),
        F.count_if(~stayed).alias("stays"),
        F.sum(F.when(stayed, gap).otherwise(0)).cast("long").alias("dwell_seconds"))
