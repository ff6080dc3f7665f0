"""Ranks in the contact graph, traffic peaks and survival, on small cases."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cdrscope.operators.anomalies import hourly_anomalies
from cdrscope.operators.graph import contact_triangles
from cdrscope.plans import jobs
from cdrscope.sources.tables import call_records


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_ranks_equal_a_dense_solution(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    pairs = {tuple(r) for r in call_records(spark, folder).select("hash_number_A", "hash_number_B").distinct().collect()}
    names = sorted({n for pair in pairs for n in pair if n is not None})
    place = {n: i for i, n in enumerate(names)}
    size = len(names)
    step = np.zeros((size, size))
    for a, b in pairs:
        if a is not None and b is not None and a != b:
            step[place[b], place[a]] = 1
    contacts = step.sum(axis=0)
    step = np.where(contacts > 0, step / np.maximum(contacts, 1), 1 / size)
    expected = np.linalg.solve(np.eye(size) - 0.85 * step, np.full(size, 0.15 / size))
    found = {r["hash_number"]: r for r in jobs.contact_rank_job(spark, folder).collect()}
    assert sorted(found) == names
    assert [found[n]["contacts"] for n in names] == contacts.astype(int).tolist()
    assert np.allclose([found[n]["rank"] for n in names], expected, rtol=1e-4, atol=0)
    assert abs(sum(r["rank"] for r in found.values()) - 1) < 1e-6


def test_planted_peaks_are_found_and_normal_weeks_give_none(spark):
    # Invented traffic: ten calls an hour for six weeks, with one full and one silent hour.
    rows = spark.range(6 * 7 * 24).select(F.expr("timestamp_seconds(1512345600 + id * 3600)").alias("t"), "id")
    many = F.when(F.col("id") == 500, 90).when(F.col("id") == 800, 0).otherwise(40 + F.col("id") % 3)
    records = rows.where(many > 0).select(F.explode(F.sequence(F.lit(1), many)), "t").select(
        F.lit("CALL").alias("event"), F.upper(F.date_format("t", "ddMMMyy:HH:mm:ss")).alias("event_start_date"))
    found = hourly_anomalies(records).where("is_anomaly").select("event", "events").collect()
    assert sorted(map(tuple, found)) == [("call", 0), ("call", 90)]


def test_triangles_do_not_move_a_row_per_pair_of_contacts(spark):
    # Made-up links: 60 callers who all reach the same 60 numbers, two of which know each other.
    known = spark.range(3600).select(F.format_string("a%02d", F.expr("id div 60")).alias("hash_number_A"),
                                     F.format_string("b%02d", F.col("id") % 60).alias("hash_number_B"))
    records = known.unionByName(spark.createDataFrame([("b00", "b01")], known.schema))
    former = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result = contact_triangles(records)
        found = {r["hash_number"]: (r["links"], r["triangles"]) for r in result.collect()}
        formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        plan = result._jdf.queryExecution().explainString(formatted)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", former)
    moved = [float(n) for n in re.findall(r"ShuffleQueryStage.*rowCount=([0-9.E+]+)", plan)]
    assert found == {f"a{i:02d}": (60, 1) for i in range(60)} | {f"b{i:02d}": (60, 0) for i in range(2, 60)} | {
        "b00": (61, 60), "b01": (61, 60)}
    assert moved and max(moved) <= 2 * 3601
