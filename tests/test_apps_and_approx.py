"""App usage, chi-square selection and the error bounds of the approximate jobs."""

from __future__ import annotations

import math

import pytest

from pyspark.sql import functions as F

from cdrscope.functions import parse_event_time, week_fields
from cdrscope.operators import apps, approx
from cdrscope.operators.activity import weekly_profile
from cdrscope.operators.outliers import mark_outliers
from cdrscope.plans import clusters, jobs
from cdrscope.sources.tables import ad_requests, call_records


def test_tfidf_law(spark):
    rows = [("s1", "A", 1), ("s1", "b", 2), ("s2", "a", 3), ("s2", "c", 4), ("s1", "A", 1)]
    req = spark.createDataFrame(rows, "hash_number_A string, app_bundle string, request_id long")
    counts = apps.app_usage_counts(req)
    got = {(r[0], r[1]): (r["tf"], r["idf"]) for r in apps.app_usage_tfidf(counts).collect()}
    assert got[("s1", "a")] == (1, 0.0)
    assert got[("s1", "b")][1] == math.log(3 / 2)


def test_chi_square_hand_table(spark):
    labels = spark.createDataFrame([("u1", 1), ("u2", 1), ("u3", 0), ("u4", 0)], "hash_number_A string, label int")
    counts = spark.createDataFrame(
        [("u1", "x", 1), ("u2", "x", 1), ("u3", "y", 1), ("u1", "y", 1), ("zz", "x", 3)],
        "hash_number_A string, app_bundle string, requests long")
    got = [tuple(r) for r in apps.chi_square_top_apps(counts, labels).collect()]
    # x: used by both staff, no one else -> perfect dependence, chi-square 4.
    assert got[0] == ("x", 4.0, 1)
    assert got[1][0] == "y" and abs(got[1][1] - 0.0) < 1e-12 and got[1][2] == 2


def test_approx_counts_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    est = approx.app_users(ad_requests(spark, folder))
    exact = ad_requests(spark, folder).where(F.col("hash_number_A").isNotNull()).groupBy(
        F.lower("app_bundle").alias("app_bundle")).agg(F.count_distinct("hash_number_A").alias("n"))
    worst = est.join(exact, "app_bundle").select(
        F.max(F.abs(F.col("users_estimate") - F.col("n")) / F.col("n"))).first()[0]
    assert worst <= 0.05
    year, week = week_fields(parse_event_time("event_start_date"), 1, 4)
    active = call_records(spark, folder).select(year.alias("y"), week.alias("w"), "hash_number_A")
    exact = {(r["y"], r["w"]): r["n"] for r in active.dropna().groupBy("y", "w").agg(
        F.count_distinct("hash_number_A").alias("n")).collect()}
    weekly = {(r["week_year"], r["year_week"]): r["subscribers_estimate"]
              for r in jobs.approx_weekly_subscribers_job(spark, folder).collect()}
    assert weekly.keys() == exact.keys() and len(weekly) > 50
    assert all(abs(weekly[k] - n) <= 0.05 * n for k, n in exact.items())


def test_quantiles_law(spark, data_dir):
    prof = weekly_profile(call_records(spark, f"{data_dir}/sf0.01"))
    q = approx.total_quantiles(prof).orderBy("q").collect()
    totals = sorted(r["total"] for r in prof.select("total").collect())
    n = len(totals)
    values = [r["total_quantile"] for r in q]
    assert values == sorted(values)
    for r in q:
        ranks = [i + 1 for i, v in enumerate(totals) if v == r["total_quantile"]]
        target = math.ceil(r["q"] * n)
        assert min(abs(x - target) for x in ranks) <= 0.01 * n


def test_outlier_law(spark, data_dir):
    marked = mark_outliers(clusters.valid_positions(call_records(spark, f"{data_dir}/odd")))
    per = marked.groupBy("hash_number_A").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_outlier").alias("o"))
    assert per.where(F.col("o") > F.floor(F.col("n") / 10)).count() == 0


def test_mixture_weights(spark, data_dir):
    from cdrscope.operators.mixture import subscriber_mixtures

    positions = clusters.valid_positions(call_records(spark, f"{data_dir}/sf0.001"))
    fits = {}
    for limit in (200_000, 100):
        mix = subscriber_mixtures(positions, max_group_points=limit)
        sums = mix.groupBy("hash_number_A").agg(F.sum("weight").alias("w")).collect()
        assert sums and all(abs(r["w"] - 1.0) < 1e-6 for r in sums)
        assert mix.where((F.col("var_lat") < 0) | (F.col("var_lon") < 0)).count() == 0
        fits[limit] = {(r[0], r[1]): r for r in mix.collect()}
    # Subscribers over 100 distinct positions took the distributed path.
    assert fits[200_000].keys() == fits[100].keys()
    for k, row in fits[200_000].items():
        for c in ("weight", "mean_lat", "mean_lon", "var_lat", "var_lon", "log_likelihood"):
            assert fits[100][k][c] == pytest.approx(row[c], rel=1e-6, abs=1e-9)


def test_outlier_threshold_does_not_depend_on_bins(spark, data_dir):
    positions = clusters.valid_positions(call_records(spark, f"{data_dir}/odd"))
    cols = ["hash_number_A", "lat", "lon", "score", "is_outlier"]
    coarse = mark_outliers(positions, bins=3).select(*cols)
    fine = mark_outliers(positions).select(*cols)
    assert coarse.exceptAll(fine).count() == 0 and fine.exceptAll(coarse).count() == 0


def test_hashed_tf_keeps_every_request(spark, data_dir):
    counts = apps.app_usage_counts(ad_requests(spark, f"{data_dir}/odd"))
    hashed = apps.app_usage_hashed_tfidf(counts)
    per_sub = counts.groupBy("hash_number_A").agg(F.sum("requests").alias("n"))
    hashed_sub = hashed.groupBy("hash_number_A").agg(F.sum("tf").alias("n"))
    assert per_sub.exceptAll(hashed_sub).count() == 0
    assert hashed.where((F.col("bucket") < 0) | (F.col("bucket") >= apps.HASH_BUCKETS)).count() == 0
    n = counts.select("hash_number_A").distinct().count()
    for r in hashed.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"), F.first("idf").alias("idf")).collect():
        assert r["idf"] == pytest.approx(math.log((n + 1) / (r["df"] + 1)))


def test_tied_outlier_scores_share_the_flag(spark):
    # Eight rows in the middle and one on either side, equally far: the ninth score is theirs.
    rows = [("a", 50.0, 30.0)] * 8 + [("a", 50.1, 30.0), ("a", 49.9, 30.0)]
    # One far row among twenty; nineteen of the same place.
    rows += [("b", 1.0, 2.0)] * 19 + [("b", 3.0, 2.0)]
    positions = spark.createDataFrame(rows, "hash_number_A string, lat double, lon double")
    for joint in (False, True):
        marked = mark_outliers(positions, joint=joint)
        assert marked.count() == len(rows)
        far = marked.where("is_outlier").collect()
        assert [(r["hash_number_A"], r["lat"]) for r in far] == [("b", 3.0)]
        assert abs(far[0]["score"] - 19) < 1e-9


def test_more_rounds_of_a_mixture_do_not_add_tasks(spark):
    from cdrscope.operators.mixture import subscriber_mixtures

    points = spark.range(400).select(
        F.lit("a").alias("hash_number_A"), (F.col("id") % 20 + F.col("id") % 3 * 7).cast("double").alias("lat"),
        (F.col("id") * F.col("id") % 31).cast("double").alias("lon"))
    tasks = [subscriber_mixtures(points, max_iter=rounds, max_group_points=0).rdd.getNumPartitions() for rounds in (1, 6)]
    assert tasks[0] == tasks[1]
