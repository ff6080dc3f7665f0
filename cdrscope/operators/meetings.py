"""Who was at the same place at the same time as a device.

Positions of subscribers are first summed up per subscriber, small cell of
space and stretch of time. Nearly all meetings follow from those summaries: a
subscriber with any number of records counts once per cell. Single records
are read only where the circle around a request cuts a cell.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdrscope.functions.geo import EARTH_RADIUS_METRES, haversine_metres
from cdrscope.session import cut_lineage
from cdrscope.sources.tables import KEY

#: Cells along the distance, and along a block; blocks are what requests and cells are joined on.
FINENESS = 4
BLOCK_CELLS = 2 * FINENESS
AXES = ["x", "y", "z"]


def _in_space(lat: Column, lon: Column) -> list[Column]:
    """Metres from the centre of the Earth along three axes."""
    phi, lam = F.radians(lat), F.radians(lon)
    return [p * EARTH_RADIUS_METRES for p in (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))]


def _on_earth(rows: DataFrame) -> DataFrame:
    return rows.where("abs(lat) <= 90 and abs(lon) <= 180")


def meetings(requests: DataFrame, positions: DataFrame, seconds: int, metres: float, key: str = KEY) -> DataFrame:
    """device_ifa, request_id and key of each subscriber that a request meets, once.

    ``requests`` has request_id, device_ifa, request_ts, lat and lon;
    ``positions`` has key, datetime, lat and lon. Both limits are inclusive.
    """
    edge = metres / FINENESS
    chord = 2 * EARTH_RADIUS_METRES * math.sin(metres / 2 / EARTH_RADIUS_METRES)
    reach = seconds * 1_000_000
    micros = lambda name: F.unix_micros(F.col(name).cast("timestamp"))

    seen = _on_earth(positions).select(key, "lat", "lon", micros("datetime").alias("time")).withColumn(
        "stretch", F.floor(F.col("time") / reach))
    for a, place in zip(AXES, _in_space(F.col("lat"), F.col("lon"))):
        seen = seen.withColumn(a, F.floor(place / edge))
    seen = cut_lineage(seen.distinct())
    cells = seen.groupBy(key, *AXES, "stretch").agg(F.min("time").alias("first"), F.max("time").alias("last"))
    for a in AXES:
        cells = cells.withColumn(f"block_{a}", F.floor(F.col(a) / BLOCK_CELLS))

    asked = _on_earth(requests).select("request_id", "device_ifa", "lat", "lon", micros("request_ts").alias("asked"))
    own = F.floor(F.col("asked") / reach)
    asked = asked.withColumn("stretch", F.explode(F.sequence(own - 1, own + 1)))
    for a, place in zip(AXES, _in_space(F.col("lat"), F.col("lon"))):
        block = lambda side: F.floor((F.col(f"at_{a}") + side * (metres + 1)) / (edge * BLOCK_CELLS))
        asked = asked.withColumn(f"at_{a}", place).withColumn(f"block_{a}", F.explode(F.sequence(block(-1), block(1))))

    low = {a: F.col(f"at_{a}") - F.col(a) * edge for a in AXES}
    nearest = sum(F.greatest(-d, d - edge, F.lit(0.0)) ** 2 for d in low.values())
    farthest = sum(F.greatest(F.abs(d), F.abs(d - edge)) ** 2 for d in low.values())
    # A stretch is as long as the limit, so only its first or last record can be the nearest in time.
    in_time = (F.col("first") <= F.col("asked") + reach) & (F.col("last") >= F.col("asked") - reach)
    # A millimetre covers rounding; cells that close to the limit are looked at record by record.
    near = cut_lineage(
        asked.join(cells, ["stretch", *[f"block_{a}" for a in AXES]])
        .where(in_time & (nearest <= (chord + 0.001) ** 2))
        .select("device_ifa", "request_id", "asked", F.col("lat").alias("at_lat"), F.col("lon").alias("at_lon"),
                key, *AXES, "stretch", (farthest <= (chord - 0.001) ** 2).alias("whole")))
    found = ["device_ifa", "request_id", key]
    sure = near.where("whole").select(*found).distinct()
    close = haversine_metres(F.col("at_lat"), F.col("at_lon"), F.col("lat"), F.col("lon")) <= metres
    single = (near.where("not whole").join(sure, found, "left_anti").join(seen, [key, *AXES, "stretch"])
              .where(close & (F.abs(F.col("time") - F.col("asked")) <= reach)).select(*found).distinct())
    return sure.union(single)


def match_devices(requests: DataFrame, positions: DataFrame, seconds: int = 21_600, metres: float = 3_000.0,
                  key: str = KEY) -> DataFrame:
    """Each device of unknown owner with the subscriber that most of its requests meet.

    ``requests`` holds each request once. A request meets a subscriber that
    has a record at most ``seconds`` before or after it and at most ``metres``
    away. Ties go to the smaller key. Returns device_ifa, the key (NULL
    without a meeting), located_requests, met_requests, and next_met_requests:
    the most requests that meet any one other subscriber.
    """
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    devices = cut_lineage(requests.groupBy("device_ifa").agg(
        F.count(key).alias("_owned"), F.count_if(located).alias("located_requests")).where("_owned = 0").drop("_owned"))
    unknown = requests.where(located).join(devices.select("device_ifa"), "device_ifa", "left_semi")
    met = meetings(unknown, positions, seconds, metres, key).groupBy("device_ifa", key).agg(
        F.count(F.lit(1)).alias("met"))
    order = Window.partitionBy("device_ifa").orderBy(F.desc("met"), key)
    best = met.withColumn("place", F.row_number().over(order)).where("place <= 2").groupBy("device_ifa").agg(
        F.max(F.when(F.col("place") == 1, F.col(key))).alias(key),
        F.max(F.when(F.col("place") == 1, F.col("met"))).alias("met_requests"),
        F.max(F.when(F.col("place") == 2, F.col("met"))).alias("next_met_requests"))
    return devices.join(best, "device_ifa", "left").fillna(0, ["met_requests", "next_met_requests"]).select(
        "device_ifa", key, "located_requests", "met_requests", "next_met_requests")
