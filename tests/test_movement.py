"""Movement steps and sessions: hand cases, and the bucketed window against a plain one."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from cdrscope.operators import movement, sessions
from cdrscope.operators.timeline import with_previous
from cdrscope.plans.jobs import workday_export_rows
from cdrscope.sources.tables import call_records
from tests.compare import assert_same_rows, spark_rows
from tests.test_activity import _records


def test_hand_movement(spark):
    rows = [
        ("a", "04DEC17:09:00:00", "Incoming", "50.0", "30.0"),
        ("a", "04DEC17:09:00:10", "Incoming", "53.0", "34.0"),
        ("a", "04DEC17:09:00:10", "Incoming", "53.5", "34.0"),
        ("a", "04DEC17:09:05:00", "Incoming", "50", "30.0"),
        ("a", "04DEC17:09:10:10", "Incoming", "53.5", "34.0"),
        ("b", "04DEC17:09:00:00", "Incoming", "10.0", "10.0"),
    ]
    planar = movement.movement_validation(_records(spark, rows)).orderBy("hash_number_A", "datetime", "lat").collect()
    got = [(r["time_delta"], round(r["dist_delta"], 9), r["is_valid_coord"]) for r in planar]
    assert got == [(1512378000, 0.0, True), (10, 5.0, True), (0, 0.5, False),
                   (600, 0.0, True), (1512378000, 0.0, True)]
    metres = movement.movement_validation(_records(spark, rows), metric="haversine")
    second = metres.orderBy("hash_number_A", "datetime", "lat").collect()[1]
    assert second["is_valid_coord"] is False and second["dist_delta"] > 3430


def test_bucketed_previous_equals_plain_window(spark, data_dir):
    positions = movement.timed_positions(call_records(spark, f"{data_dir}/sf0.01"))
    # Ten-minute buckets force many subscribers across bucket borders.
    ours = with_previous(positions, "hash_number_A", "datetime", ["datetime", "lat", "lon"],
                         ["datetime", "lat", "lon"], bucket_seconds=600)
    w = Window.partitionBy("hash_number_A").orderBy("datetime", "lat", "lon")
    plain = positions.select(
        "*", F.lag("datetime").over(w).alias("prev_datetime"),
        F.lag("lat").over(w).alias("prev_lat"), F.lag("lon").over(w).alias("prev_lon"))
    cols = plain.columns
    assert_same_rows(spark_rows(ours.select(*cols), cols), spark_rows(plain, cols))


def _python_sessions(events, gap):
    out = []
    by_key = {}
    for k, t in events:
        by_key.setdefault(k, []).append(t)
    for k, times in by_key.items():
        times.sort()
        start = prev = times[0]
        n = 0
        for t in times:
            if (t - prev).total_seconds() > gap:
                out.append((k, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((k, start, prev, n))
    return sorted(out)


def test_sessions_against_python(spark, data_dir):
    events = sessions.timed_events(call_records(spark, f"{data_dir}/odd"))
    got = sessions.sessions(events, bucket_seconds=900)
    want = _python_sessions([(r[0], r[1]) for r in events.collect()], 300)
    have = sorted((r[0], r[1], r[2], r[3]) for r in got.collect())
    assert have == want


def test_session_gap_edge(spark):
    base = dt.datetime(2017, 12, 4, 9, 0, 0)
    stamps = [base, base + dt.timedelta(seconds=300), base + dt.timedelta(seconds=601)]
    df = spark.createDataFrame([("a", t) for t in stamps], "hash_number_A string, event_time timestamp")
    got = sorted((r["events"], r["session_start"]) for r in sessions.sessions(df).collect())
    assert got == [(1, stamps[2]), (2, base)]


def test_export_puts_tied_rows_in_delivered_column_order(spark):
    # Two invented rows that differ only in kind and file: "call" comes before "sms", whatever the file.
    rows = [("a", "04DEC17:08:00:00", "Incoming", "49.5", "30.5"), ("a", "04DEC17:09:00:00", "Incoming", "50.5", "30.5")]
    early, late = (_records(spark, [row]) for row in rows)
    tied = [late.withColumns({"event": F.lit(event), "file_name": F.lit(name)})
            for event, name in (("sms", "a.csv"), ("call", "b.csv"))]
    found = workday_export_rows(early.union(tied[0]).union(tied[1])).where("event is not null").collect()
    assert {r["event"]: (r["lat_previous"], r["time_delta"]) for r in found} == {"call": (49.5, 3600), "sms": (50.5, 0)}


def test_export_reads_only_key_time_and_position_twice(spark, data_dir):
    plan = workday_export_rows(call_records(spark, f"{data_dir}/sf0.01"))._jdf.queryExecution().executedPlan().toString()
    narrow = "struct<hash_number_A:string,event_start_date:string,LAT:string,LON:string>"
    assert len(scans := re.findall(r"ReadSchema: (\S+)", plan)) == 2 and narrow in scans
