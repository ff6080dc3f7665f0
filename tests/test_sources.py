"""Readers and writers: seed labels, typed load routing, sinks that refuse to overwrite."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cdrscope.operators.dedup import first_arrivals
from cdrscope.plans import jobs
from cdrscope.sources import ads, seeds, typed
from cdrscope.sources.csv_io import csv_scan, csv_sink
from cdrscope.sources.tables import DELIVERED_COLUMNS, ad_requests, call_records

HEX = "0123456789abcdef" * 2


def test_seed_lines(spark):
    # Made-up seed lines for the test, with every kind of malformed line.
    lines = [
        f"{HEX}|1", f" {HEX.upper()} | 1 ", f"{HEX}|1",
        f"{'a' * 32}|0", f"{'a' * 32}|1",
        f"{'b' * 32}|0", "", f"{'c' * 32}", f"{'d' * 32}|yes", f"{'e' * 32}|1|x",
        f"{'f' * 31}|1", f"{'g' * 32}|1",
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    labels, quarantine = seeds.seed_labels(df)
    assert sorted(tuple(r) for r in labels.collect()) == [(HEX, 1), ("b" * 32, 0)]
    reasons = sorted(r["reason"] for r in quarantine.collect())
    assert reasons.count("conflicting labels") == 2
    assert reasons.count("malformed line") == 6


def test_typed_load_routes_every_row_once(spark, data_dir):
    records = call_records(spark, f"{data_dir}/odd")
    typed_rows, quarantine = typed.route_records(records)
    assert typed_rows.count() + quarantine.count() == records.count()
    assert typed_rows.where(F.col("numberA").isNull() | F.col("event_time").isNull()).count() == 0
    assert set(r["reason"] for r in quarantine.select("reason").distinct().collect()) <= {
        "missing subscriber key", "unreadable event time"}


def test_writers_refuse_existing_paths(spark, data_dir):
    records = call_records(spark, f"{data_dir}/sf0.001")
    root = tempfile.mkdtemp(prefix="cdrscope-write-")
    typed.write_typed_load(records, f"{root}/typed", f"{root}/quarantine")
    with pytest.raises(AnalysisException):
        typed.write_typed_load(records, f"{root}/typed", f"{root}/quarantine")
    typed.write_typed_load(records, f"{root}/typed", f"{root}/quarantine", mode="overwrite")
    ads.write_ad_requests(ad_requests(spark, f"{data_dir}/sf0.001"), f"{root}/ads")
    with pytest.raises(AnalysisException):
        ads.write_ad_requests(ad_requests(spark, f"{data_dir}/sf0.001"), f"{root}/ads")
    os.makedirs(f"{root}/geo")
    marker = f"{root}/geo/keep.txt"
    with open(marker, "w") as fh:
        fh.write("existing")
    with pytest.raises(AnalysisException):
        csv_sink(jobs.geo_clusters_job(spark, f"{data_dir}/sf0.001"), f"{root}/geo")
    assert os.listdir(f"{root}/geo") == ["keep.txt"]


def test_workday_export_writes_beside_input(spark, data_dir):
    root = tempfile.mkdtemp(prefix="cdrscope-export-")
    source = f"{root}/calls"
    call_records(spark, f"{data_dir}/sf0.001").write.parquet(source)
    records = spark.read.parquet(source)
    target = jobs.write_workday_export(records, source)
    assert target == source + "-workdays"
    back = csv_scan(spark, target, delivery_columns=False)
    assert back.count() == jobs.workday_export_rows(records).count()
    with pytest.raises(AnalysisException):
        jobs.write_workday_export(records, source)


def test_dedup_law(spark, data_dir):
    records = call_records(spark, f"{data_dir}/odd")
    out = first_arrivals(records)
    assert out.count() == out.select(*DELIVERED_COLUMNS).distinct().count()
    assert out.count() == records.select(*DELIVERED_COLUMNS).distinct().count()
    once = ads.ad_requests_once(ad_requests(spark, f"{data_dir}/odd"))
    assert once.count() == once.select("request_id").distinct().count()


def test_feature_jobs_from_delivered_csv(spark, data_dir):
    root = tempfile.mkdtemp(prefix="cdrscope-cli-")
    source = f"{root}/delivered"
    call_records(spark, f"{data_dir}/sf0.001").write.options(
        header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(source)
    jobs.write_geo_clusters(spark, source, f"{root}/geo")
    back = csv_scan(spark, f"{root}/geo", delivery_columns=False)
    want = jobs.geo_clusters_job(spark, f"{data_dir}/sf0.001")
    assert back.count() == want.count()
    assert back.columns == ["hash_number_A", "number_geo_clusters", "geo_cluster_error"]
    jobs.write_behaviour_clusters(spark, f"{data_dir}/sf0.001/call_records.parquet", f"{root}/beh",
                                  input_format="parquet")
    with pytest.raises(AnalysisException):
        jobs.write_behaviour_clusters(spark, source, f"{root}/beh")


def test_feature_table_writer(spark, data_dir):
    from cdrscope.plans.clusters import subscriber_features, write_subscriber_features

    records = call_records(spark, f"{data_dir}/sf0.001")
    path = tempfile.mkdtemp(prefix="cdrscope-features-") + "/table"
    write_subscriber_features(records, path)
    back = spark.read.parquet(path)
    assert back.count() == subscriber_features(records).count()
    with pytest.raises(AnalysisException):
        write_subscriber_features(records, path)


def test_csv_scan_takes_delivery_columns_from_the_files(spark, data_dir):
    from cdrscope.sources.csv_io import WRITE_OPTIONS
    from cdrscope.sources.tables import DELIVERED_COLUMNS

    root = tempfile.mkdtemp(prefix="cdrscope-delivery-")
    records = call_records(spark, f"{data_dir}/sf0.001").select(*DELIVERED_COLUMNS)
    records.coalesce(2).write.options(**WRITE_OPTIONS).csv(f"{root}/in")
    scanned = csv_scan(spark, f"{root}/in")
    assert scanned.columns == DELIVERED_COLUMNS + ["file_name", "received_at"]
    names = {r[0] for r in scanned.select("file_name").distinct().collect()}
    assert names == {n for n in os.listdir(f"{root}/in") if n.endswith(".csv")}
    assert scanned.where(F.col("received_at").isNull()).count() == 0
    assert scanned.select(*DELIVERED_COLUMNS).exceptAll(records).count() == 0


def test_other_writers_refuse_existing_paths(spark, data_dir):
    from cdrscope.operators.dedup import write_first_arrivals
    from cdrscope.sources.tables import seed_rows

    folder = f"{data_dir}/odd"
    root = tempfile.mkdtemp(prefix="cdrscope-writers-")
    records = call_records(spark, folder)
    seeds.write_seed_labels(seed_rows(spark, folder), f"{root}/labels", f"{root}/rejected")
    typed.write_time_quarantine(records, f"{root}/no-time")
    write_first_arrivals(records, f"{root}/records")
    assert spark.read.parquet(f"{root}/no-time").count() == typed.time_parse_quarantine(records).count()
    assert spark.read.parquet(f"{root}/records").count() == first_arrivals(records).count()
    labels = spark.read.parquet(f"{root}/labels")
    assert labels.count() == labels.select("hash_number_A").distinct().count()
    for write in (
        lambda: seeds.write_seed_labels(seed_rows(spark, folder), f"{root}/labels", f"{root}/other"),
        lambda: typed.write_time_quarantine(records, f"{root}/no-time"),
        lambda: write_first_arrivals(records, f"{root}/records"),
    ):
        with pytest.raises(AnalysisException):
            write()


def test_command_line(spark, data_dir):
    from cdrscope.__main__ import main

    out = tempfile.mkdtemp(prefix="cdrscope-cmd-") + "/beh"
    main(["behaviour", "-i", f"{data_dir}/sf0.001/call_records.parquet", "-o", out, "--input-format", "parquet"])
    back = csv_scan(spark, out, delivery_columns=False)
    assert back.columns == ["hash_number_A", "number_beh_clusters", "beh_cluster_error"]
    assert back.count() == jobs.behaviour_clusters_job(spark, f"{data_dir}/sf0.001").count()


def test_coordinates_as_delivered_and_as_degrees_fit_in_one_file(spark, tmp_path):
    # Made-up coordinates.
    spark.createDataFrame([("50,45", "-0.5"), ("x", None)], "LAT string, LON string").write.parquet(
        f"{tmp_path}/call_records.parquet")
    former = spark.conf.get("spark.sql.caseSensitive")
    try:
        jobs.parse_coordinates_job(spark, str(tmp_path)).write.parquet(f"{tmp_path}/degrees")
        written = spark.read.parquet(f"{tmp_path}/degrees")
        assert written.columns == ["LAT", "LON", "lat", "lon"]
        assert set(map(tuple, written.collect())) == {("50,45", "-0.5", 50.45, -0.5), ("x", None, None, None)}
    finally:
        spark.conf.set("spark.sql.caseSensitive", former)


def test_known_records_are_left_out_in_one_shuffle(spark, data_dir):
    records = first_arrivals(call_records(spark, f"{data_dir}/odd"))
    known = records.where(F.coalesce(F.col("event") == "call", F.lit(False)))
    new = first_arrivals(records.unionByName(records), known)
    want = records.exceptAll(known)
    assert known.count() and want.count()
    assert new.exceptAll(want).count() == 0 and want.exceptAll(new).count() == 0
    rows = call_records(spark, f"{data_dir}/odd")
    plan = first_arrivals(rows, rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
