"""Weekly incoming/outgoing activity per subscriber.

A subscriber-week is summarised by how many incoming and outgoing events
fell on each working day. Counting is done with ``count_if`` cells in one
grouped aggregation, so Spark pre-aggregates on the map side before the
shuffle and a subscriber with a huge share of the rows costs no more than
any other group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdrscope.functions import iso_week, iso_weekday, parse_event_time, week_fields
from cdrscope.operators.filters import valid_coordinates
from cdrscope.sources.tables import KEY

WORKDAYS = (1, 2, 3, 4, 5)
# The 18 profile columns, which are also the feature-vector order.
IN_COLUMNS = [f"{d}_in" for d in WORKDAYS]
OUT_COLUMNS = [f"{d}_out" for d in WORKDAYS]
TOTAL_COLUMNS = [f"{d}_total" for d in WORKDAYS]
PROFILE_COLUMNS = IN_COLUMNS + OUT_COLUMNS + TOTAL_COLUMNS + ["in_total", "out_total", "total"]


def working_week_rows(
    df: DataFrame,
    time_text: str = "event_start_date",
    week_rule: str | tuple[int, int] = "iso",
) -> DataFrame:
    """Rows kept for weekly activity, with ``weekday`` and week columns.

    Keeps rows with both coordinates valid, a readable event time and an ISO
    weekday 1..5. ``week_rule`` is ``iso`` (week number only, so equal weeks
    of different years merge), ``iso_year`` (ISO week-based year and week),
    ``us`` (Sunday-start weeks, week 1 holds 1 January, with its year), or a
    pair ``(first_day, min_days)`` for any other locale's rule, with its year.
    """
    ts = parse_event_time(time_text)
    df = valid_coordinates(df).withColumn("_event_time", ts)
    df = df.withColumn("weekday", iso_weekday("_event_time")).where(F.col("weekday") <= 5)
    if week_rule == "iso":
        df = df.withColumn("year_week", iso_week("_event_time"))
    elif week_rule == "iso_year":
        year, week = week_fields("_event_time", 1, 4)
        df = df.withColumn("week_year", year).withColumn("year_week", week)
    elif week_rule == "us" or isinstance(week_rule, tuple):
        first_day, min_days = (7, 1) if week_rule == "us" else week_rule
        year, week = week_fields("_event_time", first_day, min_days)
        df = df.withColumn("week_year", year).withColumn("year_week", week)
    else:
        raise ValueError(f"unknown week rule: {week_rule}")
    return df.drop("_event_time")


def _direction_is(direction: Column, value: str) -> Column:
    return F.lower(direction) == F.lit(value.lower())


def _cells(direction: Column) -> list[Column]:
    cells = []
    for label, value in (("in", "Incoming"), ("out", "Outgoing")):
        for d in WORKDAYS:
            cond = (F.col("weekday") == d) & _direction_is(direction, value)
            cells.append(F.count_if(cond).cast("int").alias(f"{d}_{label}"))
    return cells


def weekly_profile(
    df: DataFrame,
    key: str = KEY,
    direction: str = "network_service_direction",
    week_rule: str | tuple[int, int] = "iso",
) -> DataFrame:
    """Per subscriber and week: 18 counts of incoming/outgoing events.

    Direction matches 'Incoming' or 'Outgoing' ignoring case, untrimmed;
    other or NULL directions count nowhere, but their week still appears
    with zero counts. A NULL subscriber key is one group.
    """
    rows = working_week_rows(df, week_rule=week_rule)
    groups = [key] + (["week_year"] if week_rule != "iso" else []) + ["year_week"]
    counted = rows.groupBy(*groups).agg(*_cells(F.col(direction)))
    totals = [(F.col(f"{d}_in") + F.col(f"{d}_out")).alias(f"{d}_total") for d in WORKDAYS]
    in_total = sum((F.col(c) for c in IN_COLUMNS[1:]), F.col(IN_COLUMNS[0]))
    out_total = sum((F.col(c) for c in OUT_COLUMNS[1:]), F.col(OUT_COLUMNS[0]))
    return counted.select(
        *groups,
        *IN_COLUMNS,
        *OUT_COLUMNS,
        *totals,
        in_total.alias("in_total"),
        out_total.alias("out_total"),
        (in_total + out_total).alias("total"),
    )


def weekly_activity_maps(
    df: DataFrame, key: str = KEY, direction: str = "network_service_direction"
) -> DataFrame:
    """Per subscriber and ISO week: ``[incoming, outgoing]`` weekday->count maps.

    Maps hold only non-zero counts; a week with no countable row is
    ``[{}, {}]``.
    """
    rows = working_week_rows(df)
    counted = rows.groupBy(key, "year_week").agg(*_cells(F.col(direction)))

    def as_map(label: str) -> Column:
        pairs = []
        for d in WORKDAYS:
            pairs += [F.lit(str(d)), F.col(f"{d}_{label}")]
        return F.map_filter(F.create_map(*pairs), lambda k, v: v > 0)

    return counted.select(
        key, "year_week", F.array(as_map("in"), as_map("out")).alias("week_activity")
    )


def assemble_features(profile: DataFrame, key: str = KEY) -> DataFrame:
    """Pack the 18 profile counts of each row into one unscaled double array."""
    others = [c for c in profile.columns if c not in PROFILE_COLUMNS]
    return profile.select(
        *others,
        F.array(*[F.col(c).cast("double") for c in PROFILE_COLUMNS]).alias("features"),
    )
