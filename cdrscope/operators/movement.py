"""Movement validation: is each position reachable from the previous one?

Per subscriber, rows with valid coordinates and a readable event time are
put in time order (then latitude, then longitude, so ties are stable). Each
row gets the previous position, the seconds since the previous event, the
step distance and a flag that the step is possible at the maximum speed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrscope.functions import (
    epoch_seconds,
    haversine_metres,
    iso_weekday,
    parse_coordinate,
    parse_event_time,
    planar_distance,
)
from cdrscope.operators.filters import valid_coordinates
from cdrscope.operators.timeline import DEFAULT_BUCKET_SECONDS, with_previous
from cdrscope.sources.tables import KEY

MAX_SPEED = 343.0


def timed_positions(
    df: DataFrame,
    key: str = KEY,
    keep_columns: bool = False,
    workdays: bool = False,
) -> DataFrame:
    """Rows with a key, valid coordinates and an event time, as typed columns.

    Adds ``datetime``, and ``lat``/``lon`` as doubles. With ``keep_columns``
    the delivered columns stay (LAT and LON then hold the doubles). With
    ``workdays`` only Monday to Friday rows are kept, plus a ``weekday``.
    """
    rows = valid_coordinates(df).where(F.col(key).isNotNull())
    rows = rows.withColumn("datetime", parse_event_time("event_start_date"))
    rows = rows.where(F.col("datetime").isNotNull())
    if workdays:
        rows = rows.withColumn("weekday", iso_weekday("datetime")).where(F.col("weekday") <= 5)
    lat = parse_coordinate("LAT")
    lon = parse_coordinate("LON")
    if keep_columns:
        return rows.withColumn("LAT", lat).withColumn("LON", lon)
    return rows.select(key, "datetime", lat.alias("lat"), lon.alias("lon"))


def previous_position(
    positions: DataFrame,
    key: str = KEY,
    lat: str = "lat",
    lon: str = "lon",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    tie_breakers: list[str] | None = None,
) -> DataFrame:
    """Add ``lat_previous``, ``lon_previous`` and ``datetime_previous``.

    Rows are ordered by time, latitude, longitude, then ``tie_breakers``.
    """
    order = ["datetime", lat, lon] + list(tie_breakers or [])
    out = with_previous(
        positions, key, "datetime", order, ["datetime", lat, lon],
        bucket_seconds=bucket_seconds,
    )
    return (
        out.withColumnRenamed("prev_" + lat, "lat_previous")
        .withColumnRenamed("prev_" + lon, "lon_previous")
        .withColumnRenamed("prev_datetime", "datetime_previous")
    )


def movement_steps(
    positions: DataFrame,
    key: str = KEY,
    lat: str = "lat",
    lon: str = "lon",
    metric: str = "planar",
    max_speed: float = MAX_SPEED,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    tie_breakers: list[str] | None = None,
) -> DataFrame:
    """Add previous position, ``time_delta``, ``dist_delta`` and ``is_valid_coord``.

    ``time_delta`` is the epoch-second difference to the previous row, and on
    a subscriber's first row its own epoch seconds. ``dist_delta`` is the
    planar distance in degrees (``metric='planar'``) or the great-circle
    distance in metres (``metric='haversine'``), 0.0 on the first row.
    ``is_valid_coord`` is ``dist_delta <= time_delta * max_speed``.
    """
    out = previous_position(positions, key, lat, lon, bucket_seconds, tie_breakers)
    prev_secs = F.coalesce(epoch_seconds("datetime_previous"), F.lit(0).cast("long"))
    time_delta = (epoch_seconds("datetime") - prev_secs).cast("long")
    if metric == "planar":
        dist = planar_distance(F.col(lat), F.col(lon), F.col("lat_previous"), F.col("lon_previous"))
    elif metric == "haversine":
        dist = haversine_metres(F.col("lat_previous"), F.col("lon_previous"), F.col(lat), F.col(lon))
    else:
        raise ValueError(f"unknown distance metric: {metric}")
    out = out.withColumn("time_delta", time_delta)
    out = out.withColumn("dist_delta", F.coalesce(dist, F.lit(0.0)))
    out = out.withColumn(
        "is_valid_coord", F.col("dist_delta") <= F.col("time_delta") * F.lit(float(max_speed))
    )
    return out.drop("datetime_previous")


def movement_validation(
    records: DataFrame,
    key: str = KEY,
    metric: str = "planar",
    max_speed: float = MAX_SPEED,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """The whole movement check from delivered records."""
    steps = movement_steps(
        timed_positions(records, key), key, metric=metric, max_speed=max_speed,
        bucket_seconds=bucket_seconds,
    )
    return steps.select(
        key, "datetime", "lat", "lon", "lat_previous", "lon_previous",
        "time_delta", "dist_delta", "is_valid_coord",
    )


def invalid_movement_summary(steps: DataFrame, key: str = KEY) -> DataFrame:
    """Per subscriber: steps, steps over the speed limit and their share."""
    return steps.groupBy(key).agg(
        F.count(F.lit(1)).alias("steps"),
        F.count_if(~F.col("is_valid_coord")).alias("invalid_steps"),
    ).withColumn("invalid_share", F.col("invalid_steps") / F.col("steps"))
