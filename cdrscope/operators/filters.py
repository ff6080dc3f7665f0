"""Row filters and projections over delivered call records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrscope.functions import (
    decimal_text_ok,
    iso_weekday,
    parse_coordinate,
    parse_event_time,
)
from cdrscope.sources.tables import KEY


def valid_coordinates(df: DataFrame, lat: str = "LAT", lon: str = "LON") -> DataFrame:
    """Keep rows whose both coordinate texts are decimal numbers."""
    return df.where(decimal_text_ok(lat) & decimal_text_ok(lon))


def workdays_only(df: DataFrame, time_text: str = "event_start_date") -> DataFrame:
    """Keep rows whose event time falls on Monday to Friday.

    Rows whose time cannot be read are dropped too.
    """
    return df.where(iso_weekday(parse_event_time(time_text)) <= 5)


def exclude_price_category(
    df: DataFrame, column: str = "phone_price_category", excluded: str = "4"
) -> DataFrame:
    """Drop rows of the excluded handset price band and of an unknown band.

    The comparison is on the text, so '4.0' and ' 4' stay.
    """
    return df.where(F.col(column) != F.lit(excluded))


def subscriber_positions(
    df: DataFrame, key: str = KEY, lat: str = "LAT", lon: str = "LON"
) -> DataFrame:
    """(key, lat, lon) per row; each unreadable coordinate becomes 0.0 on its own."""
    return df.select(
        F.col(key).alias(key),
        F.coalesce(parse_coordinate(lat), F.lit(0.0)).alias("lat"),
        F.coalesce(parse_coordinate(lon), F.lit(0.0)).alias("lon"),
    )


def subscriber_slice(df: DataFrame, subscriber: str | None, key: str = KEY) -> DataFrame:
    """All rows of one subscriber, compared exactly; None matches nothing."""
    if subscriber is None:
        return df.where(F.lit(False))
    return df.where(F.col(key) == F.lit(subscriber))


def distinct_subscribers(df: DataFrame, key: str = KEY) -> DataFrame:
    """The distinct non-NULL subscriber keys."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()
