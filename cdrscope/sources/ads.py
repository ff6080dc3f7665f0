"""The ad-exchange request log."""

from __future__ import annotations

from pyspark.sql import DataFrame

AD_COLUMNS = [
    "request_id", "request_ts", "device_ifa", "hash_number_A", "app_bundle",
    "app_category", "os", "user_agent", "lat", "lon", "bid_floor",
]


def ad_requests_once(requests: DataFrame) -> DataFrame:
    """Each logged request once; copies of a request are identical rows."""
    return requests.select(*AD_COLUMNS).dropDuplicates(["request_id"])


def write_ad_requests(requests: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the de-duplicated log; by default fail if the table exists."""
    ad_requests_once(requests).write.mode(mode).parquet(path)
