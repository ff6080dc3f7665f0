"""Shared pieces of the streaming jobs: the file source and versioned tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdrscope.sources.csv_io import TEXT_OPTIONS, with_delivery_columns
from cdrscope.sources.tables import DELIVERED_COLUMNS

BATCH = "batch_id"

RECORD_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in DELIVERED_COLUMNS]
    + [T.StructField("file_name", T.StringType()), T.StructField("received_at", T.TimestampNTZType())]
)


@dataclass
class StreamFolders:
    """Where one streaming job keeps its progress, tables and output."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def record_stream(spark: SparkSession, input_folder: str, file_format: str = "parquet",
                  max_files_per_trigger: int = 30) -> DataFrame:
    """Delivered call-record files as a stream, oldest files first.

    ``file_format`` is ``parquet`` or ``csv`` (header row, every column as
    text). CSV files hold the delivered columns only; the name and arrival
    time of a row's file are taken from the file itself, as in ``csv_scan``.
    New files are picked up as they land in ``input_folder``.
    """
    delivered = file_format == "csv"
    schema = T.StructType(RECORD_SCHEMA.fields[:len(DELIVERED_COLUMNS)]) if delivered else RECORD_SCHEMA
    reader = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
    )
    if not delivered:
        return reader.format(file_format).load(input_folder)
    rows = with_delivery_columns(reader.options(**TEXT_OPTIONS).csv(input_folder))
    return rows.withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id=<id>``, replacing a retry."""
    df.write.mode("overwrite").parquet(f"{folder}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All micro-batch partitions written so far, with their ``batch_id``.

    Before the first batch is written the result is an empty table.
    """
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])
    try:
        return spark.read.schema(full).option("basePath", folder).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def latest_per_group(versions: DataFrame, group: list[str]) -> DataFrame:
    """Rows of the newest batch that wrote each group (an upsert by group).

    Groups compare NULL equal to NULL.
    """
    newest = versions.groupBy(*group).agg(F.max(BATCH).alias("_newest")).alias("n")
    rows = versions.alias("v")
    cond = [F.col(f"v.`{g}`").eqNullSafe(F.col(f"n.`{g}`")) for g in group]
    cond.append(F.col(f"v.{BATCH}") == F.col("n._newest"))
    kept = rows.join(newest, cond)
    return kept.select(*[F.col(f"v.`{c}`").alias(c) for c in versions.columns if c != BATCH])


def write_replacing(rows: DataFrame, markers: DataFrame, folder: str, batch_id: int) -> None:
    """Write a batch's rows and its replace-from markers (key, ``_from``).

    A marker says: from this time on, this batch's rows for the key replace
    every row written for the key by earlier batches.
    """
    write_batch(rows, f"{folder}/rows", batch_id)
    write_batch(markers, f"{folder}/markers", batch_id)


def current_rows(spark: SparkSession, folder: str, key: str, time: str,
                 schema: T.StructType, marker_schema: T.StructType) -> DataFrame:
    """Rows not replaced by a later batch's marker for their key.

    A row written by batch b at time t is current unless a batch b' > b
    wrote a marker for the same key with ``_from <= t``.
    """
    rows = read_batches(spark, f"{folder}/rows", schema).alias("r")
    markers = read_batches(spark, f"{folder}/markers", marker_schema).alias("m")
    replaced = (
        (F.col(f"r.{key}") == F.col(f"m.{key}"))
        & (F.col(f"m.{BATCH}") > F.col(f"r.{BATCH}"))
        & (F.col("m._from") <= F.col(f"r.{time}"))
    )
    kept = rows.join(markers, replaced, "left_anti")
    return kept.select(*[F.col(f"r.`{c}`").alias(c) for c in schema.fieldNames()])


def semi_join_keys(rows: DataFrame, keys: DataFrame, key: str, broadcast_limit: int = 1_000_000) -> DataFrame:
    """Rows whose key is among ``keys``; the key list is broadcast while small."""
    small = keys.limit(broadcast_limit + 1).count() <= broadcast_limit
    return rows.join(F.broadcast(keys) if small else keys, key, "left_semi")


class Cut:
    """Per-key start times of one micro-batch's recomputation (key, ``_from``).

    Computed once per batch: the table is kept in memory, and its size (for
    the broadcast choice) and earliest day are read once.
    """

    def __init__(self, table: DataFrame, key: str, broadcast_limit: int = 1_000_000):
        from cdrscope.functions import event_date

        self.table = table.select(key, "_from").persist()
        facts = self.table.agg(F.count(F.lit(1)), F.min(event_date(F.col("_from")))).first()
        self.small = facts[0] <= broadcast_limit
        self.first_day = facts[1]
        self.key = key

    def join(self, rows: DataFrame) -> DataFrame:
        side = F.broadcast(self.table) if self.small else self.table
        return rows.join(side, self.key)

    def release(self) -> None:
        self.table.unpersist()


class DayHistory:
    """Stored rows of a keyed stream, by micro-batch and by event day.

    Next to the rows, each batch stores a summary with the last row (the
    maximum of ``order``) per key and day. "All rows from time t on" then
    reads only the day partitions from t's day, and "the last row before t"
    reads the summary plus t's own day, so neither grows with the number of
    stored rows of a key.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, key: str,
                 time: str, order: list[str]):
        self.spark, self.folder, self.key, self.time, self.order = spark, folder, key, time, order
        self.schema = T.StructType(schema.fields + [T.StructField("_day", T.DateType())])
        self.summary_schema = T.StructType([
            schema[key], T.StructField("_day", T.DateType()),
            T.StructField("_last", T.StructType([schema[c] for c in order])),
        ])

    def _day(self) -> F.Column:
        from cdrscope.functions import event_date

        return event_date(F.col(self.time))

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Store one batch's rows, one file per event day, and its day summary."""
        dated = rows.withColumn("_day", self._day())
        dated.repartition("_day").write.mode("overwrite").partitionBy("_day").parquet(
            f"{self.folder}/rows/{BATCH}={batch_id}")
        # The stored rows are typed and lie by day; the delivered files are not read again.
        last = self.batch_rows(batch_id).groupBy(self.key, "_day").agg(F.max(F.struct(*self.order)).alias("_last"))
        write_batch(last, f"{self.folder}/last", batch_id)

    def batch_rows(self, batch_id: int) -> DataFrame:
        # A batch without a usable row has no file to take the schema from.
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/rows/{BATCH}={batch_id}")

    def _rows_from(self, cut: Cut, batch_id: int) -> DataFrame:
        stored = read_batches(self.spark, f"{self.folder}/rows", self.schema)
        stored = stored.where((F.col(BATCH) <= batch_id) & (F.col("_day") >= F.lit(cut.first_day)))
        return cut.join(stored.drop(BATCH))

    def tail(self, cut: Cut, batch_id: int) -> DataFrame:
        """Stored rows of each key of ``cut`` at or after its ``_from``."""
        return self._rows_from(cut, batch_id).where(F.col(self.time) >= F.col("_from")).drop("_day", "_from")

    def last_before(self, cut: Cut, batch_id: int) -> DataFrame:
        """(key, ``_a``): the last stored row of each key before its ``_from``."""
        from cdrscope.functions import event_date

        cut_day = event_date(F.col("_from"))
        summary = read_batches(self.spark, f"{self.folder}/last", self.summary_schema)
        earlier = cut.join(summary.where(F.col(BATCH) <= batch_id))
        earlier = earlier.where(F.col("_day") < cut_day).select(self.key, F.col("_last").alias("_a"))
        same_day = self._rows_from(cut, batch_id).where(
            (F.col("_day") == cut_day) & (F.col(self.time) < F.col("_from")))
        same_day = same_day.select(self.key, F.struct(*self.order).alias("_a"))
        return earlier.unionByName(same_day).groupBy(self.key).agg(F.max("_a").alias("_a"))


class DayVersions:
    """A table stored by day, of which each micro-batch replaces the days it changes.

    A day's rows are those of the newest batch that wrote the day. Which
    days a batch wrote is kept in a small table, so readers open the
    folders of current rows only.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, rows_per_file: int = 1_000_000):
        self.spark, self.folder, self.rows_per_file = spark, folder, rows_per_file
        self.schema = T.StructType(schema.fields + [T.StructField("_day", T.DateType())])

    def current(self, days: Iterable[date] | None = None, before: int | None = None) -> DataFrame:
        """The rows of ``days`` (by default all), as they were before batch ``before``."""
        written = read_batches(self.spark, f"{self.folder}/days", T.StructType([self.schema["_day"]]))
        if before is not None:
            written = written.where(F.col(BATCH) < before)
        newest = dict(written.groupBy("_day").agg(F.max(BATCH)).collect())
        paths = [f"{self.folder}/rows/{BATCH}={newest[day]}/_day={day}"
                 for day in (newest if days is None else days) if day in newest]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).option("basePath", f"{self.folder}/rows").parquet(*paths)
        return rows.select(*self.schema.fieldNames())

    def replace(self, new: DataFrame, sizes: dict[date, int], batch_id: int, key: str,
                merge: Callable[[DataFrame], DataFrame]) -> None:
        """Write ``merge`` of the stored and ``new`` rows of each day in ``sizes`` (its number of new rows).

        ``merge`` gets the rows with ``_day`` and ``_part``, a share of the keys
        that is small enough for one task and file, and must keep both.
        """
        if not sizes:
            return
        parts = max(sizes.values()) // self.rows_per_file + 1
        rows = self.current(sizes, batch_id).unionByName(new)
        rows = rows.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(parts))).repartition("_day", "_part")
        merge(rows).drop("_part").write.mode("overwrite").partitionBy("_day").parquet(
            f"{self.folder}/rows/{BATCH}={batch_id}")
        changed = self.spark.createDataFrame([(day,) for day in sizes], T.StructType([self.schema["_day"]]))
        write_batch(changed.coalesce(1), f"{self.folder}/days", batch_id)


def run_to_end(query) -> None:
    """Wait for an available-now query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
