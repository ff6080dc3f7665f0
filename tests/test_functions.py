"""Column functions on hand-written cases, including malformed text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cdrscope.functions import (
    decimal_text_ok,
    epoch_seconds,
    iso_week,
    iso_week_year,
    iso_weekday,
    parse_coordinate,
    parse_event_time,
    parse_plain_decimal,
    parse_price_band,
    week_fields,
)


def test_coordinate_text(spark):
    cases = [
        ("50.45", True, 50.45), ("-0.5", True, -0.5), ("+1.0", True, 1.0), ("999.9", True, 999.9),
        ("50,45", True, 50.45), ("50", False, None), (".5", False, None), ("5.", False, None),
        ("1e3", False, None), ("NaN", False, None), (" 1.5", False, None), ("1.5\n", False, None),
        ("1.5 ", False, None), ("", False, None), (None, False, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = df.select(decimal_text_ok("t").alias("ok"), parse_coordinate("t").alias("v")).collect()
    for (text, ok, value), row in zip(cases, got):
        assert row["ok"] is ok, text
        assert row["v"] == value, text


def test_event_time_and_calendar(spark):
    cases = [
        ("07DEC17:13:05:09", dt.datetime(2017, 12, 7, 13, 5, 9), 4, 49, 2017, (2017, 49)),
        ("07dec17:13:05:09", dt.datetime(2017, 12, 7, 13, 5, 9), 4, 49, 2017, (2017, 49)),
        ("31DEC17:00:00:00", dt.datetime(2017, 12, 31), 7, 52, 2017, (2018, 1)),
        ("31DEC18:00:00:00", dt.datetime(2018, 12, 31), 1, 1, 2019, (2019, 1)),
        ("01JAN21:00:00:00", dt.datetime(2021, 1, 1), 5, 53, 2020, (2021, 1)),
    ]
    bad = ["31FEB17:10:00:00", "07DEC17:24:00:00", "7DEC17:13:05:09", "junk", None, "",
           "2017-12-04 09:00:00", "07DEC17:13:05:09 "]
    rows = [(c[0],) for c in cases] + [(b,) for b in bad]
    df = spark.createDataFrame(rows, "s string").withColumn("t", parse_event_time("s"))
    us_year, us_week = week_fields("t", 7, 1)
    got = df.select(
        "t", iso_weekday("t").alias("wd"), iso_week("t").alias("w"), iso_week_year("t").alias("y"),
        us_year.alias("uy"), us_week.alias("uw"), epoch_seconds("t").alias("e"),
    ).collect()
    for (text, ts, wd, week, year, us), row in zip(cases, got):
        assert row["t"] == ts, text
        assert (row["wd"], row["w"], row["y"]) == (wd, week, year), text
        assert (row["uy"], row["uw"]) == us, text
        assert row["e"] == int(ts.replace(tzinfo=dt.timezone.utc).timestamp())
    for row in got[len(cases):]:
        assert row["t"] is None and row["wd"] is None and row["w"] is None and row["e"] is None


def test_epoch_example(spark):
    df = spark.createDataFrame([("04DEC17:09:00:00",)], "s string")
    assert df.select(epoch_seconds(parse_event_time("s"))).first()[0] == 1512378000


def test_typed_numbers(spark):
    rows = [("1.25", "4"), ("-3", "4.0"), ("1,5", "4.5"), ("", " 4"), (None, None), ("1e3", "12.00")]
    df = spark.createDataFrame(rows, "d string, p string")
    got = df.select(parse_plain_decimal("d").alias("d"), parse_price_band("p").alias("p")).collect()
    assert [(r["d"], r["p"]) for r in got] == [
        (1.25, 4), (-3.0, 4), (None, None), (None, None), (None, None), (None, 12)
    ]


def test_week_rule_matches_calendar_for_a_run_of_dates(spark):
    start = dt.date(2016, 12, 20)
    days = [start + dt.timedelta(days=i) for i in range(800)]
    rows = [(d.strftime("%d%b%y").upper() + ":12:00:00",) for d in days]
    df = spark.createDataFrame(rows, "s string").withColumn("t", parse_event_time("s"))
    got = df.select(iso_week_year("t").alias("y"), iso_week("t").alias("w")).collect()
    for d, row in zip(days, got):
        assert (row["y"], row["w"]) == tuple(d.isocalendar())[:2]
    assert F is not None


def test_calendar_fields_do_not_depend_on_session_zone(spark):
    rows = [("31DEC17:23:30:00",), ("01JAN18:00:30:00",), ("04DEC17:09:00:00",)]
    df = spark.createDataFrame(rows, "s string").withColumn("t", parse_event_time("s"))
    cols = [epoch_seconds("t").alias("e"), iso_weekday("t").alias("d"), iso_week("t").alias("w")]
    before = [tuple(r) for r in df.select(*cols).collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = [tuple(r) for r in df.select(*cols).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == [(1514763000, 7, 52), (1514766600, 1, 1), (1512378000, 1, 49)]
