"""Weekly activity on the hand-computed week, and laws on the real tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from cdrscope.operators.activity import (
    PROFILE_COLUMNS,
    assemble_features,
    weekly_activity_maps,
    weekly_profile,
)
from cdrscope.sources.tables import RECORD_COLUMNS, call_records


def _records(spark, rows):
    cols = ["hash_number_A", "event_start_date", "network_service_direction", "LAT", "LON"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    for c in RECORD_COLUMNS:
        if c not in cols:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return df


HAND_WEEK = [
    ("a", "04DEC17:09:00:00", "Incoming", "50.1", "30.1"),
    ("a", "04DEC17:10:00:00", "INCOMING", "50.1", "30.1"),
    ("a", "04DEC17:11:00:00", "Outgoing", "50.1", "30.1"),
    ("a", "05DEC17:09:00:00", None, "50.1", "30.1"),
    ("a", "08DEC17:09:00:00", "outgoing", "50.1", "30.1"),
    ("a", "09DEC17:09:00:00", "Incoming", "50.1", "30.1"),
    ("a", "11DEC17:09:00:00", "Unknown", "50.1", "30.1"),
    ("a", "03DEC18:09:00:00", "Incoming", "50.1", "30.1"),
    ("a", "04DEC17:12:00:00", " Incoming", "50.1", "30.1"),
    ("a", "04DEC17:13:00:00", "Incoming", "50", "30.1"),
    (None, "04DEC17:13:00:00", "Incoming", "50.1", "30.1"),
]


def test_hand_week_profile(spark):
    prof = {(r["hash_number_A"], r["year_week"]): r.asDict()
            for r in weekly_profile(_records(spark, HAND_WEEK)).collect()}
    assert set(prof) == {("a", 49), ("a", 50), (None, 49)}
    w49 = prof[("a", 49)]
    expected = dict.fromkeys(PROFILE_COLUMNS, 0)
    expected.update({"1_in": 3, "1_out": 1, "5_out": 1, "1_total": 4, "5_total": 1,
                     "in_total": 3, "out_total": 2, "total": 5})
    assert {c: w49[c] for c in PROFILE_COLUMNS} == expected
    assert all(prof[("a", 50)][c] == 0 for c in PROFILE_COLUMNS)


def test_hand_week_maps(spark):
    maps = {(r["hash_number_A"], r["year_week"]): r["week_activity"]
            for r in weekly_activity_maps(_records(spark, HAND_WEEK)).collect()}
    assert maps[("a", 49)] == [{"1": 3}, {"1": 1, "5": 1}]
    assert maps[("a", 50)] == [{}, {}]


def test_maps_agree_with_profile(spark, data_dir):
    records = call_records(spark, f"{data_dir}/odd")
    prof = weekly_profile(records)
    maps = weekly_activity_maps(records)
    joined = prof.join(maps, [prof.hash_number_A.eqNullSafe(maps.hash_number_A),
                              prof.year_week == maps.year_week])
    assert joined.count() == prof.count() == maps.count()
    for r in joined.collect():
        for i, label in enumerate(("in", "out")):
            cells = {str(d): r[f"{d}_{label}"] for d in range(1, 6) if r[f"{d}_{label}"] > 0}
            assert r["week_activity"][i] == cells


def test_profile_laws(spark, data_dir):
    prof = weekly_profile(call_records(spark, f"{data_dir}/odd"))
    bad = prof.where(
        (F.col("total") != F.col("in_total") + F.col("out_total"))
        | F.greatest(*[F.col(c).isNull() for c in PROFILE_COLUMNS])
    )
    assert bad.count() == 0
    feats = assemble_features(prof).select("features").collect()
    assert all(len(r["features"]) == 18 and None not in r["features"] for r in feats)


def test_by_year_sums_to_profile(spark, data_dir):
    records = call_records(spark, f"{data_dir}/sf0.01")
    merged = weekly_profile(records)
    by_year = weekly_profile(records, week_rule="iso_year").groupBy("hash_number_A", "year_week").agg(
        *[F.sum(c).cast("int").alias(c) for c in PROFILE_COLUMNS])
    assert merged.exceptAll(by_year.select(*merged.columns)).count() == 0
    assert by_year.select(*merged.columns).exceptAll(merged).count() == 0


def test_week_rule_pairs(spark, data_dir):
    records = call_records(spark, f"{data_dir}/sf0.01")
    us = weekly_profile(records, week_rule="us")
    pair = weekly_profile(records, week_rule=(7, 1))
    assert us.exceptAll(pair).count() == 0 and pair.exceptAll(us).count() == 0
    iso = weekly_profile(records, week_rule="iso_year")
    iso_pair = weekly_profile(records, week_rule=(1, 4))
    assert iso.exceptAll(iso_pair).count() == 0
