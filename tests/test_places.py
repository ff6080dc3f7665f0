"""Centres of position clusters, and the places of home and work."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cdrscope.operators import kmeans
from cdrscope.operators.movement import timed_positions
from cdrscope.operators.neighbours import neighbour_counts, neighbour_groups
from cdrscope.plans import clusters, jobs


@pytest.mark.parametrize("max_group_points", [200_000, 0])
def test_centres_of_closed_form_cases(spark, max_group_points):
    rows = [("c", float(x), float(y)) for x in (0, 100, 300) for y in (0, 2)] + [("d", 5.0, 5.0)] * 4
    points = kmeans.weighted_points(spark.createDataFrame(rows, "g string, x double, y double"), "g", ["x", "y"])
    found = kmeans.cluster_summary(points, "g", ["x", "y"], max_group_points=max_group_points)
    assert sorted(map(tuple, found.collect())) == [
        ("c", 1, [0.0, 1.0], 2), ("c", 2, [100.0, 1.0], 2), ("c", 3, [300.0, 1.0], 2), ("d", 1, [5.0, 5.0], 4)]


def test_weights_and_costs_add_up(spark, data_dir):
    folder = f"{data_dir}/odd"
    centres = jobs.position_cluster_centres_job(spark, folder).cache()
    points = clusters.position_weights(clusters.valid_positions(spark.read.parquet(f"{folder}/call_records.parquet")))
    total = centres.groupBy("hash_number_A").agg(F.sum("weight").alias("a")).join(
        points.groupBy("hash_number_A").agg(F.sum("weight").alias("b")), "hash_number_A", "full")
    assert total.where("not a <=> b").isEmpty()
    near = (
        points.join(centres.drop("weight").toDF("hash_number_A", "cluster", "x", "y"), "hash_number_A")
        .withColumn("d", F.expr("(lat-x)*(lat-x)+(lon-y)*(lon-y)"))
        .groupBy("hash_number_A", "lat", "lon", "weight").agg(F.min("d").alias("d")))
    costs = near.groupBy("hash_number_A").agg(F.sum(F.col("d") * F.col("weight")).alias("mine")).join(
        jobs.grouped_auto_kmeans_job(spark, folder), "hash_number_A", "full")
    assert costs.where("mine is null or cost is null or abs(mine - cost) > 1e-6 * (1 + cost)").isEmpty()


def test_home_and_work(spark):
    # Invented records: 4 December 2017 is a Monday, the 9th a Saturday.
    home, work = ("50.000001", "30.000001"), ("51.000001", "31.000001")
    rows = [("a", *home, "04DEC17:20:00:00"), ("a", *home, "05DEC17:06:59:59"), ("a", *work, "05DEC17:07:00:00"),
            ("a", *work, "05DEC17:09:00:00"), ("a", *work, "05DEC17:17:59:59"), ("a", *home, "05DEC17:18:00:00"),
            ("b", *home, "04DEC17:12:00:00"), ("b", *work, "04DEC17:12:00:00"), ("b", *work, None),
            ("c", *home, "09DEC17:12:00:00"), (None, *home, "04DEC17:12:00:00")]
    records = spark.createDataFrame(rows, "hash_number_A string, LAT string, LON string, event_start_date string")
    found = sorted(map(tuple, clusters.home_work_locations(records).collect()))
    assert found == [("a", 1, 50.000001, 30.000001, 2, 2, 51.000001, 31.000001, 2),
                     ("b", None, None, None, 0, 1, 50.000001, 30.000001, 1)]


def invented_places():
    """Rows of a crowded spot, a pole, and both sides of the 180th meridian."""
    draw = np.random.default_rng(7)
    centres, spread = [(50.45, 30.52), (89.999, 0.0), (10.0, 180.0)], [0.006, 0.004, 0.004]
    rows = []
    for number in range(600):
        (lat, lon), width = centres[number % 3], spread[number % 3]
        lat, lon = lat + draw.uniform(-width, width) * (number % 3 != 1), lon + draw.uniform(-width, width) * (1 + 9999 * (number % 3 == 1))
        rows.append((number, lat, lon - 360 if lon > 180 else lon, int(number % 2), int(number % 4 == 1)))
    return rows + [(1000 + i, 50.45, 30.52, 1, 0) for i in range(40)]


def neighbours(lat, lon, metres):
    """Matrix of places at most ``metres`` apart, each its own neighbour."""
    phi, lam = np.radians(lat), np.radians(lon)
    half = (np.sin((phi[:, None] - phi) / 2) ** 2
            + np.cos(phi[:, None]) * np.cos(phi) * np.sin((lam[:, None] - lam) / 2) ** 2)
    return 2 * 6371000.0 * np.arcsin(np.sqrt(half)) <= metres


def groups_of(ids, near):
    """id to the smallest id reachable, by plain flooding."""
    found = {}
    for start in np.argsort(ids):
        reached = [start] if ids[start] not in found else []
        while reached:
            at = reached.pop()
            if ids[at] not in found:
                found[ids[at]] = ids[start]
                reached += np.flatnonzero(near[at]).tolist()
    return found


@pytest.mark.parametrize("block_places", [1000, 3])
def test_neighbours_equal_a_comparison_of_all_pairs(spark, block_places):
    rows = invented_places()
    places = spark.createDataFrame(rows, "id long, lat double, lon double, known long, staff long")
    found = {r["id"]: (r["known"], r["staff"]) for r in neighbour_counts(
        places, "id", ["known", "staff"], block_places=block_places).collect()}
    ids, lat, lon, known, staff = (np.array(c) for c in zip(*rows))
    near = neighbours(lat, lon, 500) & ~np.eye(len(ids), dtype=bool)
    assert found == dict(zip(ids.tolist(), zip((near @ known).tolist(), (near @ staff).tolist())))


@pytest.mark.parametrize("metres", [20, 60, 500])
@pytest.mark.parametrize("block_places", [1000, 3])
def test_groups_equal_plain_flooding(spark, metres, block_places):
    rows = [r[:3] for r in invented_places()]
    places = spark.createDataFrame(rows, "id long, lat double, lon double")
    found = dict(map(tuple, neighbour_groups(places, "id", metres, block_places=block_places).collect()))
    ids, lat, lon = (np.array(c) for c in zip(*rows))
    assert found == groups_of(ids, neighbours(lat, lon, metres))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_workplace_sites(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    labels = {r["hash_number_A"]: r["label"] for r in jobs.seed_labels_load_job(spark, folder).collect()}
    work = jobs.home_work_locations_job(spark, folder).where("work_cluster is not null").collect()
    ids, lat, lon = (np.array([r[c] for r in work]) for c in ("hash_number_A", "work_lat", "work_lon"))
    sites = {}
    for key, site in groups_of(ids, neighbours(lat, lon, 500)).items():
        sites.setdefault(site, []).append(key)
    at = dict(zip(ids, zip(lat, lon)))
    found = {r["site"]: tuple(r)[1:] for r in jobs.workplace_sites_job(spark, folder).collect()}
    assert found.keys() == sites.keys()
    for site, keys in sites.items():
        known = [labels[k] for k in keys if k in labels]
        assert found[site][:2] == pytest.approx(np.mean([at[k] for k in keys], axis=0))
        assert found[site][2:] == (len(keys), len(known), known.count(1))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_workplace_neighbours_of_subscribers(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    labels = {r["hash_number_A"]: r["label"] for r in jobs.seed_labels_load_job(spark, folder).collect()}
    work = {r["hash_number_A"]: (r["work_lat"], r["work_lon"])
            for r in jobs.home_work_locations_job(spark, folder).where("work_cluster is not null").collect()}

    def metres(a, b):
        (p, q), (r, s) = ([math.radians(v) for v in x] for x in (a, b))
        h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return 2 * 6371000.0 * math.asin(math.sqrt(h))

    near = {k: [labels[o] for o in work if o != k and o in labels and metres(work[k], work[o]) <= 500] for k in work}
    found = {r[0]: tuple(r)[1:] for r in jobs.staff_workplace_neighbours_job(spark, folder).collect()}
    assert found == {k: (len(v), v.count(1)) for k, v in near.items()}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_dwell_times_equal_a_plain_loop(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    records = spark.read.parquet(f"{folder}/call_records.parquet")
    centres = {}
    for r in jobs.position_cluster_centres_job(spark, folder).collect():
        centres.setdefault(r["hash_number_A"], []).append((r["cluster"], r["lat"], r["lon"]))
    stays, last = {}, {}
    events = timed_positions(records).collect()
    for key, time, lat, lon in sorted(map(tuple, events)):
        near = min((((lat - y) ** 2 + (lon - x) ** 2, c, y, x) for c, y, x in centres[key]))
        place = (key, near[1])
        stay = stays.setdefault(place, [near[2], near[3], 0, 0])
        if last.get(key, (None,))[0] == place:
            stay[3] += int((time - last[key][1]).total_seconds())
        else:
            stay[2] += 1
        last[key] = place, time
    found = {(r[0], r[1]): list(r)[2:] for r in jobs.cell_dwell_times_job(spark, folder).collect()}
    assert found == stays
