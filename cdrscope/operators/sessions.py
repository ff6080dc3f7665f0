"""Sessions: runs of a subscriber's events separated by idle gaps.

A row opens a new session when it comes more than ``gap_seconds`` after the
previous row of the same subscriber (a gap of exactly ``gap_seconds`` stays
in the session). Each row's session is named by its start time: the latest
session start at or before it. That is a running maximum, so it is found
within time buckets and carried across buckets through a small per-bucket
summary, like the previous-row lookup in :mod:`cdrscope.operators.timeline`.
No task ever holds a whole subscriber.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdrscope.functions import parse_event_time
from cdrscope.operators.timeline import DEFAULT_BUCKET_SECONDS, with_previous
from cdrscope.sources.tables import KEY

SESSION_GAP_SECONDS = 300


def timed_events(df: DataFrame, key: str = KEY) -> DataFrame:
    """(key, event_time) of rows with a key and a readable event time."""
    return df.select(
        F.col(key), parse_event_time("event_start_date").alias("event_time")
    ).where(F.col(key).isNotNull() & F.col("event_time").isNotNull())


def sessions(
    events: DataFrame,
    key: str = KEY,
    time: str = "event_time",
    gap_seconds: int = SESSION_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """One row per session: key, session_start, session_end, events."""
    rows = with_previous(events.select(key, time), key, time, [time], [time],
                         bucket_seconds=bucket_seconds, keep_bucket=True)
    gap = F.col(time) - F.col("prev_" + time)
    starts = F.when(
        F.col("prev_" + time).isNull() | (gap > F.make_dt_interval(secs=F.lit(gap_seconds))), F.col(time))
    rows = rows.withColumn("_start", starts)
    # A range frame takes in all rows of the same time, whatever order they come in.
    running = Window.partitionBy(key, "_bucket").orderBy(time).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rows = rows.withColumn("_open", F.max("_start").over(running))
    last_start = rows.groupBy(key, "_bucket").agg(F.max("_start").alias("_last_start"))
    by_bucket = Window.partitionBy(key).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = last_start.select(
        key, "_bucket", F.max("_last_start").over(by_bucket).alias("_carried")
    )
    rows = rows.join(carried, on=[key, "_bucket"], how="left")
    rows = rows.withColumn("session_start", F.coalesce("_open", "_carried"))
    return rows.groupBy(key, "session_start").agg(
        F.max(time).alias("session_end"), F.count(F.lit(1)).alias("events")
    )


def merged_sessions(parts: DataFrame, within: list[str], gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions put together from parts: ``within`` columns, session_start, session_end, events.

    Parts with equal ``within`` columns (the key among them) belong together if
    they overlap or are at most ``gap_seconds`` apart. A single event is a part
    that starts and ends at its time. Each such group is ordered in one task.
    """
    ordered = Window.partitionBy(*within).orderBy("session_start")
    until = F.max("session_end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    idle = F.col("session_start") - until
    opens = until.isNull() | (idle > F.make_dt_interval(secs=F.lit(gap_seconds)))
    rows = parts.withColumn("_opened", F.when(opens, F.col("session_start")))
    rows = rows.withColumn("_start", F.max("_opened").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return rows.groupBy(*within, "_start").agg(
        F.max("session_end").alias("session_end"), F.sum("events").alias("events")
    ).withColumnRenamed("_start", "session_start")


def session_features(session_rows: DataFrame, key: str = KEY) -> DataFrame:
    """Per subscriber: sessions, average and longest length in seconds, events per session."""
    length = F.unix_timestamp("session_end") - F.unix_timestamp("session_start")
    return session_rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(length).alias("avg_session_seconds"),
        F.max(length).cast("long").alias("max_session_seconds"),
        F.avg("events").alias("avg_events_per_session"),
    )


def _running(session_rows: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Seconds at which each session starts and, once idle for ``gap_seconds``, ends."""
    return session_rows.select(
        key, F.unix_timestamp("session_start").alias("start"),
        (F.unix_timestamp("session_end") + gap_seconds).alias("end"))


def session_overlaps(first: DataFrame, second: DataFrame, names: tuple[str, str], key: str = KEY,
                     gap_seconds: int = SESSION_GAP_SECONDS, piece_seconds: int = 3600) -> DataFrame:
    """Per subscriber with sessions of both kinds: their numbers, lengths and shared time.

    A session runs until ``gap_seconds`` after its last event. Columns are
    ``<name>_sessions`` and ``<name>_seconds`` for each kind, and
    shared_seconds. Sessions are cut at full hours and joined by subscriber
    and hour, in which only a few of one kind fit, as they can't overlap.
    """
    kinds = [_running(rows, key, gap_seconds) for rows in (first, second)]

    def pieces(rows: DataFrame, start: str, end: str) -> DataFrame:
        number = lambda second: F.floor(second / piece_seconds)
        cut = rows.withColumn("_piece", F.explode(F.sequence(number(F.col("start")), number(F.col("end") - 1))))
        return cut.select(key, "_piece", F.greatest("start", F.col("_piece") * piece_seconds).alias(start),
                          F.least("end", (F.col("_piece") + 1) * piece_seconds).alias(end))

    both = pieces(kinds[0], "_a", "_b").join(pieces(kinds[1], "_c", "_d"), [key, "_piece"])
    shared = both.groupBy(key).agg(
        F.sum(F.greatest(F.least("_b", "_d") - F.greatest("_a", "_c"), F.lit(0))).alias("_shared"))
    totals = [rows.groupBy(key).agg(F.count(F.lit(1)).alias(f"{name}_sessions"),
                                    F.sum(F.col("end") - F.col("start")).alias(f"{name}_seconds"))
              for rows, name in zip(kinds, names)]
    return totals[0].join(totals[1], key).join(shared, key, "left").select(
        key, *[f"{name}_sessions" for name in names], *[f"{name}_seconds" for name in names],
        F.coalesce("_shared", F.lit(0)).cast("long").alias("shared_seconds"))
