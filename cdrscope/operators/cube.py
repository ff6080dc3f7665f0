"""Traffic by month, tariff and kind of event, with totals at every level.

Each arrival day is summed up once, in a table of event counts and sketches of
who was active. Sketches merge without counting anyone twice, so new days are
added without reading old records, and every total comes from the summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrscope.functions import parse_event_time
from cdrscope.sources.tables import KEY

LEVELS = ["month", "hash_tariff", "event"]
#: Standard error of about 0.8 %, so that 5 % holds in every one of many rows.
SKETCH_BITS = 14


def summarise_days(records: DataFrame, key: str = KEY) -> DataFrame:
    """day (of arrival), month, hash_tariff, event, events and a sketch of the subscribers.

    Rows without a readable event time don't count; rows without a subscriber
    count as events only. event and key are taken in lower case, the key
    without surrounding spaces.
    """
    time = parse_event_time("event_start_date")
    rows = records.select(
        F.to_date("received_at").alias("day"), F.to_date(F.date_trunc("month", time)).alias("month"),
        "hash_tariff", F.lower("event").alias("event"), F.lower(F.trim(F.col(key))).alias("_who"))
    return rows.where("month is not null").groupBy("day", *LEVELS).agg(
        F.count(F.lit(1)).alias("events"), F.hll_sketch_agg("_who", SKETCH_BITS).alias("who"))


def add_days(records: DataFrame, path: str) -> None:
    """Add the arrival days of ``records`` that the summary at ``path`` lacks.

    A day must be complete when it is added. Give only new deliveries, or a
    table that Spark can filter by received_at.
    """
    spark = records.sparkSession
    table = spark.createDataFrame([], summarise_days(records).schema)
    table.write.partitionBy("day").mode("append").parquet(path)
    known = [r["day"] for r in spark.read.schema(table.schema).parquet(path).select("day").distinct().collect()]
    new = records.where(~F.to_date("received_at").isin(known)) if known else records
    # One file per day: the summary is small, and its readers open every file.
    summarise_days(new).repartition("day").write.partitionBy("day").mode("append").parquet(path)


def traffic_cube(summary: DataFrame) -> DataFrame:
    """month, hash_tariff, event, events and subscribers_estimate; NULL stands for all values.

    There is a row for every subset of the three and each combination that occurs.
    """
    # One row per combination first: the levels then merge these, not one sketch per day.
    base = summary.groupBy(*LEVELS).agg(F.sum("events").alias("events"), F.hll_union_agg("who").alias("who"))
    return base.cube(*LEVELS).agg(
        F.sum("events").alias("events"),
        F.hll_sketch_estimate(F.hll_union_agg("who")).cast("double").alias("subscribers_estimate"))
