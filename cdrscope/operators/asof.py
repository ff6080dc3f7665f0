"""As-of join: what was last known before an event.

Both tables are put in one time order per key. Rows are partitioned by key and
time bucket, and the last known state of earlier buckets comes from a summary
with one row per bucket, so a busy key is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdrscope.operators.timeline import DEFAULT_BUCKET_SECONDS


def last_before(events: DataFrame, states: DataFrame, key: str, time: str, state_time: str, values: list[str],
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``events`` with ``state_time`` and ``values`` of the key's last state strictly before ``time``.

    Of states at the same time the one with the largest values counts. All are
    NULL where there is no such state, as for events with a NULL key or time.
    """
    state = F.struct(F.col(state_time), *[F.col(v) for v in values]).alias("_state")
    columns = F.struct(*[F.col(f"`{c}`") for c in events.columns]).alias("_event")
    joinable = F.col(key).isNotNull() & F.col(time).isNotNull()
    # Events come first in their second, or they would see states of the same time.
    rows = events.where(joinable).select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(0).alias("_kind"), columns).unionByName(
        states.where(F.col(key).isNotNull() & F.col(state_time).isNotNull()).select(
            F.col(key).alias("_key"), F.col(state_time).alias("_time"), F.lit(1).alias("_kind"), state),
        allowMissingColumns=True)
    bucket = F.floor(F.unix_seconds(F.col("_time")) / bucket_seconds)
    rows = rows.withColumn("_bucket", bucket).repartition("_key", "_bucket")

    so_far = Window.partitionBy("_key", "_bucket").orderBy("_time", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("_key", "_bucket").agg(F.max("_state").alias("_last")).select(
        "_key", "_bucket", F.max("_last").over(earlier).alias("_carried"))
    found = (rows.withColumn("_seen", F.max("_state").over(so_far)).where("_kind = 0")
             .join(carried, ["_key", "_bucket"]).withColumn("_seen", F.coalesce("_seen", "_carried")))
    names = [state_time, *values]
    matched = found.select("_event.*", *[F.col("_seen")[n].alias(n) for n in names])
    return matched.unionByName(events.where(~joinable), allowMissingColumns=True)
