"""Delivered CSV files in, result CSV files out.

Delivered call-record files have a header row and are read with every
column as text, exactly as delivered: no trimming, no type inference, empty
text stays empty and a missing value stays NULL. Paths may be local,
distributed (``hdfs://``) or object-store (``s3a://``) URIs; Spark's file
sources resolve them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # A quote inside a quoted value is doubled.
    "escape": '"',
    "mode": "PERMISSIVE",
    # An unquoted empty field is NULL and a quoted "" is empty text. Spark
    # compares every field with nullValue, so it must be a text that never
    # occurs (NUL) for "" to survive as empty text.
    "nullValue": "\u0000",
    "emptyValue": "",
}


# Text is written as it is: no trimming of blanks (Spark trims by default).
WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_scan(spark: SparkSession, paths: str | list[str], delivery_columns: bool = True,
             multi_line: bool = False) -> DataFrame:
    """Read header CSV files with every column as text.

    With ``delivery_columns``, files that carry no ``file_name`` column get
    the name of the file each row came from, and files without
    ``received_at`` get the file's modification time as the arrival time;
    a ``received_at`` column in the files is read as a timestamp.

    ``multi_line`` allows line breaks inside quoted values; each file is then
    read by one task.
    """
    df = spark.read.options(**TEXT_OPTIONS, multiLine=multi_line).csv(paths)
    return with_delivery_columns(df) if delivery_columns else df


def with_delivery_columns(df: DataFrame) -> DataFrame:
    """Add file_name and received_at where rows read from files lack them."""
    names = {c.lower() for c in df.columns}
    if "file_name" not in names:
        df = df.withColumn("file_name", F.col("_metadata.file_name"))
    if "received_at" not in names:
        df = df.withColumn("received_at", F.col("_metadata.file_modification_time"))
    else:
        df = df.withColumn("received_at", F.col("received_at").try_cast("timestamp"))
    return df


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> None:
    """Write ``df`` as header CSV; by default fail if ``path`` exists.

    Doubles are written in their shortest round-trip form. ``single_file``
    repartitions to one task first (for small results meant for people).
    """
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).options(**WRITE_OPTIONS).csv(path)
