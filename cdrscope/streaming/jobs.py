"""Streaming jobs over delivered call-record files.

Each ``run_*`` function starts an available-now query over the files in
``input_folder``, processes everything that has arrived, records its
progress under ``work_folder`` and returns when done; calling it again
later with the same ``work_folder`` picks up only files that arrived since.
The matching ``*_table`` function reads the job's current result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdrscope.functions import event_date
from cdrscope.operators import activity, dedup, movement
from cdrscope.operators import sessions as session_ops
from cdrscope.plans import clusters
from cdrscope.session import use_utc
from cdrscope.sources.tables import DELIVERED_COLUMNS, KEY, RECORD_COLUMNS
from cdrscope.sources.typed import route_records
from cdrscope.streaming.common import (
    BATCH,
    Cut,
    DayHistory,
    DayVersions,
    StreamFolders,
    current_rows,
    latest_per_group,
    read_batches,
    record_stream,
    run_to_end,
    semi_join_keys,
    write_batch,
    write_replacing,
)


def _start(stream: DataFrame, folders: StreamFolders, each, output_mode: str = "append"):
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(each)
        .option("checkpointLocation", folders.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


# Typed ingest with quarantine.

def run_ingest(spark: SparkSession, input_folder: str, work_folder: str, **source) -> None:
    """Type and route every arriving row: typed table or quarantine, once each."""
    use_utc(spark)
    folders = StreamFolders(work_folder)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        typed, quarantine = route_records(batch)
        write_batch(typed, folders.table("typed"), batch_id)
        write_batch(quarantine, folders.table("quarantine"), batch_id)
        batch.unpersist()

    _start(record_stream(spark, input_folder, **source), folders, each)


def ingest_table(spark: SparkSession, work_folder: str, name: str = "typed") -> DataFrame:
    """The typed table (or ``name='quarantine'``) as ingested so far."""
    folders = StreamFolders(work_folder)
    return spark.read.parquet(folders.table(name)).drop(BATCH)


# De-duplication across files.

DATE_BUCKETS = 4096


def _date_bucket() -> F.Column:
    """Bucket of the event date text (its first seven characters).

    Copies of a record share all delivered columns, so they share this
    bucket; a batch only has to look at the buckets of its own dates.
    """
    return F.pmod(F.xxhash64(F.substring("event_start_date", 1, 7)), F.lit(DATE_BUCKETS)).cast("int")


def run_dedup(spark: SparkSession, input_folder: str, work_folder: str, **source) -> None:
    """Append each distinct record once, at its first arrival.

    The rows of a micro-batch are grouped together with the records already
    emitted, by all 21 delivered columns (NULL equal to NULL); groups without
    an emitted record are new, and their earliest copy is kept. Emitted
    records are stored by event-date bucket, so a batch reads only the
    buckets of its own dates instead of the whole history.
    """
    use_utc(spark)
    folders = StreamFolders(work_folder)
    out = folders.table("records")
    stream = record_stream(spark, input_folder, **source)
    stored_schema = T.StructType(stream.schema.fields + [T.StructField("_bucket", T.IntegerType())])

    def each(batch: DataFrame, batch_id: int) -> None:
        buckets = [r[0] for r in batch.select(_date_bucket()).distinct().collect()]
        seen = read_batches(spark, out, stored_schema).where(
            (F.col(BATCH) < batch_id) & F.col("_bucket").isin(buckets))
        new = dedup.first_arrivals(batch, seen).withColumn("_bucket", _date_bucket())
        new.write.mode("overwrite").partitionBy("_bucket").parquet(f"{out}/{BATCH}={batch_id}")

    _start(stream, folders, each)


def dedup_table(spark: SparkSession, work_folder: str) -> DataFrame:
    """The de-duplicated records emitted so far."""
    folders = StreamFolders(work_folder)
    return spark.read.parquet(folders.table("records")).select(*RECORD_COLUMNS)


# Weekly profile as a stateful streaming aggregation.

def run_weekly_profile(spark: SparkSession, input_folder: str, work_folder: str, **source) -> None:
    """Keep per-week counts in the state store; write changed weeks per batch.

    There is no watermark: a row counts in its own week however late it
    arrives, so the state holds one entry per subscriber-week.
    """
    use_utc(spark)
    folders = StreamFolders(work_folder)
    profile = activity.weekly_profile(record_stream(spark, input_folder, **source))

    def each(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, folders.table("profile"), batch_id)

    _start(profile, folders, each, output_mode="update")


def weekly_profile_table(spark: SparkSession, work_folder: str) -> DataFrame:
    """The current weekly profile: each group's newest version."""
    folders = StreamFolders(work_folder)
    versions = spark.read.parquet(folders.table("profile"))
    return latest_per_group(versions, [KEY, "year_week"])


# Jobs that recompute only the subscribers with new rows.

def _run_keyed(spark: SparkSession, input_folder: str, work_folder: str,
               prepare: Callable[[DataFrame], DataFrame],
               compute: Callable[[DataFrame], DataFrame], **source) -> None:
    """Store each batch's prepared rows; recompute and upsert touched subscribers."""
    use_utc(spark)
    folders = StreamFolders(work_folder)
    history_folder = folders.table("history")
    stream = record_stream(spark, input_folder, **source)
    prepared_schema = prepare(spark.createDataFrame([], stream.schema)).schema

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch)
        write_batch(rows, history_folder, batch_id)
        stored = read_batches(spark, history_folder, prepared_schema)
        stored = stored.where(F.col(BATCH) <= batch_id).drop(BATCH)
        written = spark.read.parquet(f"{history_folder}/{BATCH}={batch_id}")
        keys = written.select(KEY).where(F.col(KEY).isNotNull()).distinct()
        touched = semi_join_keys(stored, keys, KEY)
        write_batch(compute(touched), folders.table("result"), batch_id)

    _start(stream, folders, each)


def keyed_table(spark: SparkSession, work_folder: str) -> DataFrame:
    """Current result of a keyed job: each subscriber's newest version."""
    folders = StreamFolders(work_folder)
    return latest_per_group(spark.read.parquet(folders.table("result")), [KEY])


MOVEMENT_COLUMNS = [
    KEY, "datetime", "lat", "lon", "lat_previous", "lon_previous",
    "time_delta", "dist_delta", "is_valid_coord",
]
SESSION_COLUMNS = [KEY, "session_start", "session_end", "events"]


def _marker_schema(key_type) -> T.StructType:
    return T.StructType([T.StructField(KEY, key_type), T.StructField("_from", T.TimestampType())])


def run_movement(spark: SparkSession, input_folder: str, work_folder: str, **source) -> None:
    """Movement validation; a late row takes its place in event-time order.

    Per subscriber with new rows, only rows from its earliest new event on
    are recomputed, seeded with the one stored row just before it; they
    replace the earlier output from that time on. Stored rows are kept by
    event day with a per-day last-row summary, so a batch reads the days it
    touches and the summary, not a subscriber's whole history.
    """
    use_utc(spark)
    folders = StreamFolders(work_folder)
    stream = record_stream(spark, input_folder, **source)
    pos_schema = movement.timed_positions(spark.createDataFrame([], stream.schema)).schema
    history = DayHistory(spark, folders.table("history"), pos_schema, KEY, "datetime",
                         ["datetime", "lat", "lon"])

    def each(batch: DataFrame, batch_id: int) -> None:
        history.append(movement.timed_positions(batch), batch_id)
        cut = Cut(history.batch_rows(batch_id).groupBy(KEY).agg(F.min("datetime").alias("_from")), KEY)
        tail = history.tail(cut, batch_id).select(KEY, "datetime", "lat", "lon", F.lit(False).alias("_anchor"))
        before = history.last_before(cut, batch_id)
        anchor = before.select(KEY, "_a.datetime", "_a.lat", "_a.lon", F.lit(True).alias("_anchor"))
        steps = movement.movement_steps(tail.unionByName(anchor)).where(~F.col("_anchor"))
        write_replacing(steps.select(*MOVEMENT_COLUMNS), cut.table, folders.table("movement"), batch_id)
        cut.release()

    _start(stream, folders, each)


def movement_table(spark: SparkSession, work_folder: str) -> DataFrame:
    """The current movement validation rows."""
    folders = StreamFolders(work_folder)
    rows = spark.read.parquet(f"{folders.table('movement')}/rows")
    schema = T.StructType([f for f in rows.schema.fields if f.name != BATCH])
    return current_rows(spark, folders.table("movement"), KEY, "datetime", schema,
                        _marker_schema(schema[KEY].dataType))


SESSION_SCHEMA = T.StructType([
    T.StructField(KEY, T.StringType()), T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()), T.StructField("events", T.LongType())])


def run_sessions(spark: SparkSession, input_folder: str, work_folder: str, **source) -> None:
    """Sessions with a 300-second gap; late rows may extend or merge sessions.

    Sessions are stored by UTC day, cut at midnight, so the events of a day
    change that day's sessions only. A batch merges its events into the stored
    sessions of their days and replaces these days. Events aren't kept.
    """
    use_utc(spark)
    folders = StreamFolders(work_folder)
    days = DayVersions(spark, folders.table("sessions"), SESSION_SCHEMA)

    def merge(rows: DataFrame) -> DataFrame:
        return session_ops.merged_sessions(rows, ["_day", "_part", KEY])

    def each(batch: DataFrame, batch_id: int) -> None:
        events = session_ops.timed_events(batch).select(
            KEY, F.col("event_time").alias("session_start"), F.col("event_time").alias("session_end"),
            F.lit(1).cast("long").alias("events"), event_date("event_time").alias("_day")).persist()
        sizes = dict(events.groupBy("_day").count().collect())
        days.replace(events, sizes, batch_id, KEY, merge)
        events.unpersist()

    _start(record_stream(spark, input_folder, **source), folders, each)


def sessions_table(spark: SparkSession, work_folder: str) -> DataFrame:
    """The current sessions, those that run past midnight in one piece."""
    rows = DayVersions(spark, StreamFolders(work_folder).table("sessions"), SESSION_SCHEMA).current()
    gap = session_ops.SESSION_GAP_SECONDS
    # Only what lies within the gap of a midnight can go on in another day.
    at_midnight = ((F.pmod(F.unix_timestamp("session_start"), F.lit(86400)) < gap)
                   | (F.pmod(F.unix_timestamp("session_end"), F.lit(86400)) >= 86400 - gap))
    joined = session_ops.merged_sessions(rows.where(at_midnight), [KEY])
    return rows.where(~at_midnight).select(*SESSION_COLUMNS).unionByName(joined)


def run_geo_incremental(spark: SparkSession, input_folder: str, work_folder: str, **source) -> None:
    """Geo clusters kept current by reclustering only subscribers with new rows.

    Each batch stores its positions already collapsed into weighted points,
    so a refit reads one row per distinct position and batch, not every row.
    """
    from cdrscope.operators import kmeans

    def prepare(records: DataFrame) -> DataFrame:
        return kmeans.weighted_points(clusters.geo_positions(records), KEY, clusters.GEO_FEATURES)

    def compute(stored: DataFrame) -> DataFrame:
        points = stored.groupBy(KEY, *clusters.GEO_FEATURES).agg(F.sum("weight").alias("weight"))
        costs = kmeans.group_costs(points, KEY, clusters.GEO_FEATURES)
        chosen = kmeans.elbow_select(kmeans.cost_curve(costs, KEY), KEY)
        return chosen.select(
            KEY, F.col("k").cast("int").alias("number_geo_clusters"),
            F.col("cost").alias("geo_cluster_error"),
        )

    _run_keyed(spark, input_folder, work_folder, prepare, compute, **source)
