"""Repeated deliveries of the same call record.

A record is its 21 delivered columns, compared exactly with NULL equal to
NULL. Copies arrive in the same file or are re-sent later in another one;
the first arrival is kept: the earliest ``received_at`` and, on ties, the
smallest file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrscope.sources.tables import DELIVERED_COLUMNS, RECORD_COLUMNS


def first_arrivals(records: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per distinct record, with its first arrival's file and time.

    Records that are also in ``known`` are left out. Both tables are grouped
    at once, which moves each row a single time.
    """
    if known is not None:
        records = records.select(*RECORD_COLUMNS, F.lit(False).alias("_known")).unionByName(
            known.select(*DELIVERED_COLUMNS, F.lit(True).alias("_known")), allowMissingColumns=True)
    first = F.min(F.struct("received_at", "file_name")).alias("_first")
    out = records.groupBy(*DELIVERED_COLUMNS)
    out = out.agg(first) if known is None else out.agg(first, F.max("_known").alias("_known")).where("not _known")
    return out.select(
        *DELIVERED_COLUMNS, F.col("_first.file_name"), F.col("_first.received_at")
    ).select(*RECORD_COLUMNS)


def write_first_arrivals(records: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the de-duplicated records to a Parquet table."""
    first_arrivals(records).write.mode(mode).parquet(path)
