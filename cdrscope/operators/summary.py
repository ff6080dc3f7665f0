"""Per-subscriber activity summary: how a subscriber uses the network.

Counts of events by kind (call, sms, data, mms; case does not matter),
distinct other parties, and totals of call minutes, data volume and charges,
with unreadable numbers left out of the totals. One grouped aggregation with
map-side partial aggregation; the distinct count of other parties is the
only part that shuffles (subscriber, party) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrscope.functions import parse_plain_decimal
from cdrscope.sources.tables import KEY

EVENT_KINDS = ["call", "sms", "data", "mms"]


def activity_summary(records: DataFrame, key: str = KEY) -> DataFrame:
    """One row per non-NULL subscriber key with its activity features."""
    kind = F.lower(F.col("event"))
    rows = records.where(F.col(key).isNotNull())
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("events"),
        *[F.count_if(kind == k).alias(f"{k}_events") for k in EVENT_KINDS],
        F.count_distinct("hash_number_B").alias("distinct_parties"),
        F.coalesce(F.sum(parse_plain_decimal("call_duration_minutes")), F.lit(0.0)).alias("call_minutes"),
        F.coalesce(F.sum(parse_plain_decimal("data_volume_mb")), F.lit(0.0)).alias("data_mb"),
        F.coalesce(F.sum(parse_plain_decimal("cost")), F.lit(0.0)).alias("total_cost"),
    )
