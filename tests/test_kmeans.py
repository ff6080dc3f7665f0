"""Grouped k-means: hand cases, an independent plain-Python fit, and both paths."""

from __future__ import annotations

import random

import pytest

from cdrscope.operators import kmeans
from cdrscope.plans import clusters
from cdrscope.sources.tables import call_records


def _python_costs(points, ks=(2, 3, 4, 5, 6), rounds=50):
    """The rules written out with lists: sorted distinct points, weights, farthest-first, Lloyd."""
    weights = {}
    for p in points:
        weights[p] = weights.get(p, 0) + 1
    pts = sorted(weights)
    w = [weights[p] for p in pts]

    def d2(a, b):
        total = 0.0
        for x, y in zip(a, b):
            total += (x - y) * (x - y)
        return total

    def nearest(p, cs):
        best, bi = None, None
        for i, c in enumerate(cs):
            v = d2(p, c)
            if best is None or v < best:
                best, bi = v, i
        return bi

    costs = []
    for k in ks:
        if k >= len(pts):
            costs.append(0.0)
            continue
        centres = [pts[0]]
        while len(centres) < k:
            far = max(range(len(pts)), key=lambda i: (min(d2(pts[i], c) for c in centres), -i))
            centres.append(pts[far])
        assign = [nearest(p, centres) for p in pts]
        for _ in range(rounds):
            new = []
            for j, c in enumerate(centres):
                members = [i for i, a in enumerate(assign) if a == j]
                if not members:
                    new.append(c)
                    continue
                tw = sum(w[i] for i in members)
                new.append(tuple(sum(w[i] * pts[i][d] for i in members) / tw for d in range(len(c))))
            centres = new
            again = [nearest(p, centres) for p in pts]
            if again == assign:
                break
            assign = again
        costs.append(sum(w[i] * min(d2(p, c) for c in centres) for i, p in enumerate(pts)))
    return costs


CASES = {
    "a": [(0.0, 0.0), (1.0, 0.0), (10.0, 0.0)],
    "b": [(0.0, 0.0)] * 3 + [(1.0, 0.0), (10.0, 0.0)],
    "c": [(0.0, 0.0), (0.0, 2.0), (100.0, 0.0), (100.0, 2.0), (300.0, 0.0), (300.0, 2.0)],
    "d": [(5.0, 5.0)] * 4,
    "e": [(1.0, 1.0), (2.0, 2.0), (1.0, 1.0)],
}
EXPECTED = {
    "a": ([0.5, 0, 0, 0, 0], (3, 0.0)),
    "b": ([0.75, 0, 0, 0, 0], (3, 0.0)),
    "c": ([10006, 6, 4, 2, 0], (3, 6.0)),
    "d": ([0, 0, 0, 0, 0], (6, 0.0)),
    "e": ([0, 0, 0, 0, 0], (6, 0.0)),
}


@pytest.mark.parametrize("max_group_points", [200_000, 0])
def test_closed_form_cases(spark, max_group_points):
    rows = [(g, x, y) for g, pts in CASES.items() for x, y in pts] + [(None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    pts = kmeans.weighted_points(df, "g", ["x", "y"])
    costs = kmeans.group_costs(pts, "g", ["x", "y"], max_group_points=max_group_points)
    got = {}
    for r in costs.collect():
        got.setdefault(r["g"], {})[r["k"]] = r["cost"]
    assert set(got) == set(CASES)
    for g, (curve, _) in EXPECTED.items():
        assert [round(got[g][k], 9) for k in range(2, 7)] == curve
    chosen = {r["g"]: (r["k"], r["cost"]) for r in kmeans.elbow_select(kmeans.cost_curve(costs, "g"), "g").collect()}
    assert chosen == {g: e[1] for g, e in EXPECTED.items()}


def test_unit_vector_tie(spark):
    rows = [("u", *[1.0 if i == j else 0.0 for i in range(4)]) for j in range(4)]
    df = spark.createDataFrame(rows, "g string, a double, b double, c double, d double")
    pts = kmeans.weighted_points(df, "g", ["a", "b", "c", "d"])
    curve = kmeans.cost_curve(kmeans.group_costs(pts, "g", ["a", "b", "c", "d"]), "g")
    assert [round(r["cost"], 9) for r in curve.orderBy("k").collect()] == [2, 1, 0, 0, 0]
    best = kmeans.elbow_select(curve, "g").first()
    assert (best["k"], round(best["cost"], 9)) == (4, 0)


@pytest.mark.parametrize("elbow_rows", [
    ([100, 40, 30, 25, 22], (3, 40, 60)),
    ([100, 90, 30, 25, 22], (4, 30, 60)),
    ([40, 30, 20, 10, 0], (6, 0, 10)),
    ([10, 12, 5, 4, 4], (4, 5, 7)),
    ([0, 0, 0, 0, 0], (6, 0, 0)),
])
def test_elbow_rule(spark, elbow_rows):
    costs, want = elbow_rows
    df = spark.createDataFrame([("s", k, float(c)) for k, c in zip(range(2, 7), costs)], "s string, k int, cost double")
    best = kmeans.elbow_select(kmeans.cost_curve(df, "s"), "s").first()
    assert (best["k"], best["cost"], best["cost_drop"]) == want


def test_random_groups_against_python(spark):
    rng = random.Random(7)
    rows = []
    for g in range(12):
        centres = [(rng.uniform(-50, 50), rng.uniform(-50, 50)) for _ in range(rng.randint(1, 5))]
        for _ in range(rng.randint(1, 40)):
            cx, cy = rng.choice(centres)
            rows.append((f"g{g}", round(cx + rng.gauss(0, 2), 1), round(cy + rng.gauss(0, 2), 1)))
    df = spark.createDataFrame(rows, "g string, x double, y double")
    pts = kmeans.weighted_points(df, "g", ["x", "y"])
    for limit in (200_000, 0):
        got = {}
        for r in kmeans.group_costs(pts, "g", ["x", "y"], max_group_points=limit).collect():
            got.setdefault(r["g"], {})[r["k"]] = r["cost"]
        for g in {r[0] for r in rows}:
            want = _python_costs([(x, y) for gg, x, y in rows if gg == g])
            assert [got[g][k] for k in range(2, 7)] == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_geo_paths_agree(spark, data_dir):
    records = call_records(spark, f"{data_dir}/sf0.001")
    small = {r[0]: (r[1], r[2]) for r in clusters.geo_clusters(records).collect()}
    large = {r[0]: (r[1], r[2]) for r in clusters.geo_clusters(records, max_group_points=0).collect()}
    assert small.keys() == large.keys()
    for k in small:
        assert small[k][0] == large[k][0]
        assert small[k][1] == pytest.approx(large[k][1], rel=1e-9, abs=1e-9)
    assert all(3 <= v[0] <= 6 for v in small.values())


def test_kmeans_cost_matches_python(spark, data_dir):
    records = call_records(spark, f"{data_dir}/sf0.001")
    got = clusters.kmeans_cost(records, k=4).first()
    pts = [(r["lat"], r["lon"]) for r in clusters.geo_positions(records).collect()]
    assert got["k"] == 4
    assert got["cost"] == pytest.approx(_python_costs(pts, ks=(4,))[0], rel=1e-9, abs=1e-9)


def test_cost_curves_on_tables_match_python(spark, data_dir):
    from cdrscope.operators.activity import PROFILE_COLUMNS, weekly_profile

    records = call_records(spark, f"{data_dir}/sf0.001")
    geo = clusters.geo_positions(records).collect()
    curve = {(r[0], r["k"]): r["cost"] for r in clusters.geo_cost_curve(clusters.geo_positions(records)).collect()}
    keys = sorted({r[0] for r in geo})
    for key in keys:
        want = _python_costs([(r["lat"], r["lon"]) for r in geo if r[0] == key])
        assert [curve[(key, k)] for k in range(2, 7)] == pytest.approx(want, rel=1e-9, abs=1e-9)
    prof = weekly_profile(records).where("hash_number_A is not null").collect()
    beh = {(r[0], r["k"]): r["cost"] for r in clusters.behaviour_cost_curves(records).collect()}
    for key in sorted({r[0] for r in prof}):
        pts = [tuple(float(r[c]) for c in PROFILE_COLUMNS) for r in prof if r[0] == key]
        assert [beh[(key, k)] for k in range(2, 7)] == pytest.approx(_python_costs(pts), rel=1e-9, abs=1e-9)


def test_cluster_laws_on_odd_rows(spark, data_dir):
    from pyspark.sql import functions as F

    records = call_records(spark, f"{data_dir}/odd")
    geo = clusters.geo_clusters(records)
    rows = geo.collect()
    keys = [r[0] for r in rows]
    assert None not in keys and len(keys) == len(set(keys))
    assert all(3 <= r["number_geo_clusters"] <= 6 for r in rows)
    distinct = clusters.position_weights(clusters.geo_positions(records)).groupBy("hash_number_A").agg(
        F.count(F.lit(1)).alias("n"))
    few = {r[0] for r in distinct.where("n <= 2").collect()}
    for r in rows:
        if r[0] in few:
            assert (r["number_geo_clusters"], r["geo_cluster_error"]) == (6, 0.0)
    beh = clusters.behaviour_clusters(records).collect()
    assert all(3 <= r["number_beh_clusters"] <= 6 and r["beh_cluster_error"] >= 0 for r in beh)
    feats = clusters.subscriber_features(records)
    assert feats.count() == feats.select("hash_number_A").distinct().count()
    assert feats.count() >= max(len(rows), len(beh))


def test_mixed_paths_equal_single_path(spark, data_dir):
    records = call_records(spark, f"{data_dir}/sf0.01")
    sizes = clusters.position_weights(clusters.geo_positions(records)).groupBy("hash_number_A").count()
    limit = sorted(r["count"] for r in sizes.collect())[-5]
    one = {r[0]: (r[1], r[2]) for r in clusters.geo_clusters(records).collect()}
    mixed = {r[0]: (r[1], r[2]) for r in clusters.geo_clusters(records, max_group_points=limit - 1).collect()}
    assert one.keys() == mixed.keys()
    for k in one:
        assert one[k][0] == mixed[k][0]
        assert one[k][1] == pytest.approx(mixed[k][1], rel=1e-9, abs=1e-9)


def test_groups_stay_whole_and_are_fitted_together():
    """Made-up groups of 1 to 9 rows, in frames that cut through them."""
    import pandas as pd

    from cdrscope.operators import lloyd

    rows = pd.DataFrame({"g": [f"g{n}" for n in range(1, 10) for _ in range(n)]})
    frames = list(lloyd.whole_groups((rows[i:i + 4] for i in range(0, len(rows), 4)), "g", 10))
    assert pd.concat(frames)["g"].tolist() == rows["g"].tolist()
    groups = [sorted(set(frame["g"])) for frame in frames]
    assert groups == [["g1", "g2", "g3", "g4"], ["g5"], ["g6"], ["g7"], ["g8"], ["g9"]]


def test_large_group_is_fitted_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "CHUNK_POINTS", 10)
    rng = random.Random(3)
    points = [(round(rng.gauss(20 * (i % 3), 3), 1), round(rng.gauss(0, 3), 1)) for i in range(150)]
    df = spark.createDataFrame([("g", *p) for p in points], "g string, x double, y double")
    weighted = kmeans.weighted_points(df, "g", ["x", "y"])
    assert kmeans.in_chunks(weighted, "g", ["x", "y"], "weight").count() > 5
    got = {r["k"]: r["cost"] for r in kmeans.group_costs(weighted, "g", ["x", "y"], max_group_points=20).collect()}
    assert [got[k] for k in range(2, 7)] == pytest.approx(_python_costs(points), rel=1e-9, abs=1e-9)
