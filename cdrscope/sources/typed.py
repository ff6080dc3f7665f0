"""Typed call records, with a quarantine for rows the jobs cannot use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrscope.functions import (
    parse_coordinate,
    parse_event_time,
    parse_plain_decimal,
    parse_price_band,
)
from cdrscope.sources.tables import DELIVERED_COLUMNS, RECORD_COLUMNS

# Declared names of the 21 delivered columns, in file order.
DECLARED_NAMES = [
    "numberA", "tariff", "event", "subEvent", "direction", "eventTimestamp",
    "lat", "lon", "cost", "numberB", "numberBCategory", "duration",
    "dataVolume", "accumCode", "deviceType", "devicePriceCategory",
    "interest1", "interest2", "interest3", "interest4", "interest5",
]
_CONVERSIONS = {
    "lat": parse_coordinate,
    "lon": parse_coordinate,
    "cost": parse_plain_decimal,
    "duration": parse_plain_decimal,
    "dataVolume": parse_plain_decimal,
    "devicePriceCategory": parse_price_band,
}
TYPED_COLUMNS = DECLARED_NAMES + ["event_time", "file_name", "received_at"]


def typed_records(records: DataFrame) -> DataFrame:
    """Give the delivered columns their declared names and types.

    Numbers that are not valid text become NULL; ``event_time`` is the
    parsed event start. Nothing is dropped.
    """
    cols = []
    for raw, name in zip(DELIVERED_COLUMNS, DECLARED_NAMES):
        convert = _CONVERSIONS.get(name)
        cols.append((convert(raw) if convert else F.col(raw)).alias(name))
    cols.append(parse_event_time("event_start_date").alias("event_time"))
    cols += [F.col("file_name"), F.col("received_at")]
    return records.select(*cols)


def _reason() -> F.Column:
    return (
        F.when(F.col("hash_number_A").isNull(), F.lit("missing subscriber key"))
        .when(parse_event_time("event_start_date").isNull(), F.lit("unreadable event time"))
    )


def route_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined rows with a ``reason``); each row goes to one.

    A row is typed when it has a subscriber key and a readable event time.
    Quarantined rows keep their delivered text.
    """
    tagged = records.select(*RECORD_COLUMNS).withColumn("reason", _reason())
    typed = typed_records(tagged.where(F.col("reason").isNull()))
    quarantine = tagged.where(F.col("reason").isNotNull())
    return typed, quarantine


def time_parse_quarantine(records: DataFrame) -> DataFrame:
    """Rows whose event time cannot be read, unchanged."""
    return records.where(parse_event_time("event_start_date").isNull())


def write_typed_load(records: DataFrame, typed_path: str, quarantine_path: str,
                     mode: str = "errorifexists") -> None:
    """Write typed rows and quarantined rows as Parquet tables."""
    typed, quarantine = route_records(records)
    typed.write.mode(mode).parquet(typed_path)
    quarantine.write.mode(mode).parquet(quarantine_path)


def write_time_quarantine(records: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the rows with unreadable event times to a quarantine folder."""
    time_parse_quarantine(records).write.mode(mode).parquet(path)
