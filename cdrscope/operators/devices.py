"""Activity profiles of devices from the ad request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrscope.operators.sessions import sessions
from cdrscope.session import cut_lineage
from cdrscope.sources.tables import KEY


def device_profiles(requests: DataFrame, device: str = "device_ifa") -> DataFrame:
    """One row per device: subscriber, requests, apps, active days, sessions, first and last request.

    Each request id counts once. The subscriber is the one on most of the
    device's requests (the smallest key on ties), NULL if there is none.
    Sessions are separated by more than 300 idle seconds.
    """
    once = cut_lineage(
        requests.select("request_id", device, KEY, F.lower("app_bundle").alias("_app"), "request_ts")
        .dropDuplicates(["request_id"]))
    totals = once.groupBy(device).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("_app").alias("apps"),
        F.count_distinct(F.to_date("request_ts")).alias("active_days"),
        F.min("request_ts").alias("first_request"),
        F.max("request_ts").alias("last_request"),
    )
    owners = (once.where(F.col(KEY).isNotNull()).groupBy(device, KEY).count()
              .groupBy(device).agg(F.min_by(KEY, F.struct(-F.col("count"), F.col(KEY))).alias(KEY)))
    visits = sessions(once, device, "request_ts").groupBy(device).agg(F.count(F.lit(1)).alias("sessions"))
    return totals.join(visits, device).join(owners, device, "left").select(
        device, KEY, "requests", "apps", "active_days", "sessions", "first_request", "last_request")


def write_device_profiles(requests: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the profiles as Parquet; by default fail if the path exists."""
    device_profiles(requests).write.mode(mode).parquet(path)
