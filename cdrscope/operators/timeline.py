"""Per-subscriber time order without sending a whole subscriber to one task.

A plain ``Window.partitionBy(subscriber)`` puts every row of a subscriber in
one task. One subscriber (a call centre, say) may hold a large share of all
rows, so the window here is partitioned by subscriber *and* a time bucket.
Only the first row of each bucket needs a value from outside its bucket:
the last row of the subscriber's latest earlier bucket. That comes from a
small per-bucket summary (one row per subscriber and bucket), ordered with
its own window, and joined back on (subscriber, bucket). The join reuses the
bucketed window's partitioning, so the large side is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def with_previous(
    df: DataFrame,
    key: str,
    time: str,
    order: list[str],
    values: list[str],
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    prefix: str = "prev_",
    keep_bucket: bool = False,
) -> DataFrame:
    """Add ``prefix + v`` for each ``v`` in ``values``: the previous row's value.

    Rows are ordered per ``key`` by ``time`` (a timestamp) and then by the
    extra ``order`` columns. The first row of a key gets NULLs. ``values``
    must be among ``[time] + order`` so the previous row can be recovered
    from a per-bucket maximum. Columns that come after the last of ``values``
    in the order only break ties, so the summary reads without them. Rows with
    a NULL key or time are not allowed.
    With ``keep_bucket`` the ``_bucket`` column stays, so a later step by
    (key, bucket) can reuse the partitioning.
    """
    sort_cols = [time] + [c for c in order if c != time]
    for v in values:
        if v not in sort_cols:
            raise ValueError(f"{v} must be one of the ordering columns {sort_cols}")
    bucket = F.floor(F.unix_timestamp(F.col(time)) / F.lit(bucket_seconds)).cast("long")
    # One shuffle by (key, bucket) feeds both the window and the per-bucket
    # summary; Spark reuses the exchange instead of reading the input twice.
    rows = df.withColumn("_bucket", bucket).repartition(key, "_bucket")

    in_bucket = Window.partitionBy(key, "_bucket").orderBy(*sort_cols)
    needed = sort_cols[:max(map(sort_cols.index, values)) + 1]
    row = F.struct(*[F.col(c).alias(c) for c in needed])
    rows = rows.withColumn("_prev", F.lag(row).over(in_bucket))

    last_per_bucket = rows.groupBy(key, "_bucket").agg(F.max(row).alias("_last"))
    by_bucket = Window.partitionBy(key).orderBy("_bucket")
    carried = last_per_bucket.select(
        key, "_bucket", F.lag("_last").over(by_bucket).alias("_carried")
    )
    joined = rows.join(carried, on=[key, "_bucket"], how="left")
    prev = F.coalesce(F.col("_prev"), F.col("_carried"))
    out = joined
    for v in values:
        out = out.withColumn(prefix + v, prev[v])
    out = out.drop("_prev", "_carried")
    return out if keep_bucket else out.drop("_bucket")
