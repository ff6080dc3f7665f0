"""Properties of the jobs: order and partitioning independence, locality, plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cdrscope.operators.activity import weekly_profile
from cdrscope.operators.movement import movement_validation
from cdrscope.plans import clusters
from cdrscope.sources.tables import call_records
from tests.compare import assert_same_rows, spark_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_results_ignore_row_order_and_partitioning(spark, data_dir):
    records = call_records(spark, f"{data_dir}/sf0.01")
    shuffled = records.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    for job in (weekly_profile, movement_validation, clusters.geo_clusters):
        a, b = job(records), job(shuffled)
        cols = a.columns
        assert_same_rows(spark_rows(a, cols), spark_rows(b.select(*cols), cols))


def test_adding_a_subscriber_changes_no_other_result(spark, data_dir):
    records = call_records(spark, f"{data_dir}/sf0.01")
    # A made-up subscriber with a few positions far from everyone else.
    extra = records.limit(40).withColumn("hash_number_A", F.lit("ffffffffffffffffffffffffffffffff")) \
        .withColumn("LAT", F.concat(F.lit("1"), F.col("LAT")))
    before = {r[0]: (r[1], r[2]) for r in clusters.geo_clusters(records).collect()}
    after = {r[0]: (r[1], r[2]) for r in clusters.geo_clusters(records.unionByName(extra)).collect()}
    assert set(after) - set(before) == {"ffffffffffffffffffffffffffffffff"}
    for k, v in before.items():
        assert after[k][0] == v[0] and after[k][1] == pytest.approx(v[1], rel=1e-12)


def test_scan_reads_only_needed_columns(spark, data_dir):
    records = call_records(spark, f"{data_dir}/sf0.001")
    plan = _plan(weekly_profile(records))
    schema = plan[plan.index("ReadSchema: "):].split("\n")[0] if "ReadSchema: " in plan else plan
    for unused in ("hash_tariff", "interest_5", "cost", "received_at"):
        assert unused not in schema
