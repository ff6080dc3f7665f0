"""Streaming jobs over hand-made deliveries, with late rows and restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cdrscope.operators import activity, dedup, movement
from cdrscope.operators import sessions as session_ops
from cdrscope.sources.csv_io import csv_scan
from cdrscope.sources.tables import DELIVERED_COLUMNS, RECORD_COLUMNS
from cdrscope.streaming import jobs as streams
from cdrscope.streaming.common import RECORD_SCHEMA, DayHistory, record_stream
from tests.compare import assert_same_rows, spark_rows

# Made-up deliveries: subscriber, event time text, LAT, LON, file, arrival.
DELIVERIES = [
    [("a", "04DEC17:09:00:00", "50.0", "30.0", "f1", "2017-12-04 09:10:00"),
     ("a", "04DEC17:09:04:00", "50.1", "30.0", "f1", "2017-12-04 09:10:00"),
     ("a", "04DEC17:09:14:00", "50.2", "30.0", "f1", "2017-12-04 09:30:00"),
     ("b", "04DEC17:10:00:00", "10.0", "10.0", "f1", "2017-12-04 10:10:00")],
    # Late row joining the two sessions of a: 09:04 and 09:14 are ten minutes
    # apart, 09:09 is exactly 300 seconds from each.
    [("a", "04DEC17:09:09:00", "50.15", "30.0", "f2", "2017-12-05 08:00:00"),
     ("b", "04DEC17:10:00:00", "10.0", "10.0", "f2_resend", "2017-12-05 09:00:00"),
     ("c", "05DEC17:07:00:00", "1.0", "1.0", "f2", "2017-12-05 07:10:00")],
    # Late row 4 minutes before a's first event, and one that extends b.
    [("a", "04DEC17:08:56:00", "49.9", "30.0", "f3", "2017-12-06 08:00:00"),
     ("b", "04DEC17:10:05:00", "10.5", "10.0", "f3", "2017-12-06 08:00:00"),
     ("a", "06DEC17:08:00:00", "50.0", "30.0", "f3", "2017-12-06 08:10:00"),
     ("b", "04DEC17:10:00:00", "10.0", "10.0", "f1", "2017-12-04 10:10:00")],
]


def _frame(spark, rows):
    data = []
    for key, when, lat, lon, fname, arrived in rows:
        rec = dict.fromkeys(RECORD_COLUMNS)
        rec.update({"hash_number_A": key, "event_start_date": when, "LAT": lat, "LON": lon,
                    "network_service_direction": "Incoming", "event": "call", "hash_tariff": "t",
                    "file_name": fname, "received_at": arrived})
        data.append(tuple(rec[c] for c in RECORD_COLUMNS))
    text_schema = ", ".join(f"{c} string" for c in RECORD_COLUMNS)
    df = spark.createDataFrame(data, text_schema)
    return df.withColumn("received_at", F.to_timestamp_ntz("received_at")).select(
        *[F.col(f.name).cast(f.dataType) for f in RECORD_SCHEMA.fields])


# No subscriber key and no readable time: nothing in this delivery is usable.
UNUSABLE = [(None, "04DEC17:09:00:00", "50.0", "30.0", "f0", "2017-12-04 09:10:00"),
            ("a", "31FEB18:09:00:00", "n/a", "30.0", "f0", "2017-12-04 09:10:00")]


def _deliver_and_run(spark, run, deliveries=DELIVERIES):
    root = tempfile.mkdtemp(prefix="cdrscope-stream-")
    inbox, work = f"{root}/inbox", f"{root}/work"
    os.makedirs(inbox)
    for i, rows in enumerate(deliveries):
        target = f"{root}/staged-{i}"
        _frame(spark, rows).coalesce(1).write.parquet(target)
        for name in os.listdir(target):
            if name.endswith(".parquet"):
                os.link(f"{target}/{name}", f"{inbox}/{i:03d}-{name}")
                os.utime(f"{inbox}/{i:03d}-{name}", (1_600_000_000 + i, 1_600_000_000 + i))
        run(spark, inbox, work)
    return work


def _all(spark):
    return _frame(spark, [r for rows in DELIVERIES for r in rows])


def test_session_stream(spark):
    work = _deliver_and_run(spark, streams.run_sessions)
    got = streams.sessions_table(spark, work)
    want = session_ops.sessions(session_ops.timed_events(_all(spark)))
    a = [r for r in want.collect() if r["hash_number_A"] == "a"]
    assert sorted(r["events"] for r in a) == [1, 5]
    cols = want.columns
    assert_same_rows(spark_rows(got.select(*cols), cols), spark_rows(want, cols))


def test_late_events_change_only_the_sessions_of_their_days(spark):
    """Made-up events around midnight; the last one, late, joins two sessions of different days."""
    times = [["04DEC17:23:50:00", "05DEC17:00:01:00", "05DEC17:12:00:00", "07DEC17:09:00:00"],
             ["04DEC17:23:57:00"], ["04DEC17:23:53:00"]]
    deliveries = [[("a", t, "1.0", "1.0", f"f{i}", "2017-12-08 09:00:00") for t in day] for i, day in enumerate(times)]
    work = _deliver_and_run(spark, streams.run_sessions, deliveries)
    rows = streams.sessions_table(spark, work).orderBy("session_start").select(
        F.date_format("session_start", "dd HH:mm"), F.date_format("session_end", "dd HH:mm"), "events").collect()
    assert [tuple(r) for r in rows] == [
        ("04 23:50", "05 00:01", 4), ("05 12:00", "05 12:00", 1), ("07 09:00", "07 09:00", 1)]
    # Nothing but the sessions of the late event's day is written again.
    written = [name for _, folders, _ in os.walk(work) for name in folders if name.startswith("_day=")]
    assert sorted(written) == ["_day=2017-12-04"] * 3 + ["_day=2017-12-05", "_day=2017-12-07"]


def test_movement_stream(spark):
    work = _deliver_and_run(spark, streams.run_movement)
    got = streams.movement_table(spark, work)
    want = movement.movement_validation(_all(spark))
    cols = want.columns
    assert_same_rows(spark_rows(got.select(*cols), cols), spark_rows(want, cols))


def test_deliveries_without_a_usable_row_do_not_stop_the_streams(spark):
    deliveries = [UNUSABLE, DELIVERIES[0], UNUSABLE, *DELIVERIES[1:], UNUSABLE]
    work = _deliver_and_run(spark, streams.run_sessions, deliveries)
    want = session_ops.sessions(session_ops.timed_events(_all(spark)))
    cols = want.columns
    assert_same_rows(spark_rows(streams.sessions_table(spark, work).select(*cols), cols), spark_rows(want, cols))
    work = _deliver_and_run(spark, streams.run_movement, deliveries)
    want = movement.movement_validation(_all(spark))
    cols = want.columns
    assert_same_rows(spark_rows(streams.movement_table(spark, work).select(*cols), cols), spark_rows(want, cols))


def test_streams_read_delivered_csv_like_a_scan(spark):
    root = tempfile.mkdtemp(prefix="cdrscope-csv-stream-")
    values = {"hash_number_A": "a", "event_start_date": "04DEC17:09:00:00", "event": "call",
              "hash_tariff": 'say ""x"", y', "call_duration_minutes": ""}
    line = ",".join(f'"{values[c]}"' if c in values else "" for c in DELIVERED_COLUMNS)
    os.makedirs(f"{root}/inbox")
    with open(f"{root}/inbox/day1.csv", "w", encoding="utf-8") as out:
        out.write(",".join(DELIVERED_COLUMNS) + f"\n{line}\n")
    cols = ["hash_tariff", "call_duration_minutes", "file_name", "received_at"]
    scanned = csv_scan(spark, f"{root}/inbox").withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
    want = scanned.select(*cols).first()
    assert tuple(want)[:3] == ('say "x", y', "", "day1.csv") and want["received_at"]
    stream = record_stream(spark, f"{root}/inbox", "csv")
    query = (stream.writeStream.format("memory").queryName("csv_rows")
             .option("checkpointLocation", f"{root}/progress").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("csv_rows").select(*cols).first() == want


def test_profile_ingest_and_dedup_streams(spark):
    work = _deliver_and_run(spark, streams.run_weekly_profile)
    want = activity.weekly_profile(_all(spark))
    cols = want.columns
    assert_same_rows(spark_rows(streams.weekly_profile_table(spark, work).select(*cols), cols),
                     spark_rows(want, cols))
    work = _deliver_and_run(spark, streams.run_dedup)
    want = dedup.first_arrivals(_all(spark))
    cols = want.columns
    assert_same_rows(spark_rows(streams.dedup_table(spark, work).select(*cols), cols), spark_rows(want, cols))
    work = _deliver_and_run(spark, streams.run_ingest)
    assert streams.ingest_table(spark, work).count() == 11


def test_history_takes_the_rows_of_a_batch_once(spark):
    """Made-up events of two days; a delivered row is read and typed only once."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    events = spark.sql("select k, timestamp '2017-12-04 23:00:00' + make_dt_interval(0, id) as t "
                       "from range(3) lateral view explode(array('a', 'b')) as k")
    history = DayHistory(spark, tempfile.mkdtemp(prefix="cdrscope-history-"), events.schema, "k", "t", ["t"])
    history.append(events.mapInArrow(count, events.schema), 0)
    assert seen.value == history.batch_rows(0).count() == 6
    last = spark.read.parquet(f"{history.folder}/last").select("k", F.hour("_last.t")).collect()
    assert sorted(map(tuple, last)) == [("a", 1), ("a", 23), ("b", 1), ("b", 23)]
