"""Loading the raw input tables and the delivered call-record columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The 21 delivered call-record columns, in file order.
DELIVERED_COLUMNS = [
    "hash_number_A", "hash_tariff", "event", "event_sub",
    "network_service_direction", "event_start_date", "LAT", "LON", "cost",
    "hash_number_B", "number_B_category", "call_duration_minutes",
    "data_volume_mb", "hash_accum_code", "device_type",
    "phone_price_category", "interest_1", "interest_2", "interest_3",
    "interest_4", "interest_5",
]
# Columns added by the delivery system: the file a row came in and when.
DELIVERY_COLUMNS = ["file_name", "received_at"]
RECORD_COLUMNS = DELIVERED_COLUMNS + DELIVERY_COLUMNS

KEY = "hash_number_A"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def call_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw call records: 21 text columns plus file_name and received_at."""
    return read_table(spark, folder, "call_records")


def ad_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The ad-exchange request log."""
    return read_table(spark, folder, "ad_requests")


def seed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the pipe-delimited seed-label file, one ``value`` per line."""
    return read_table(spark, folder, "seed_rows")
