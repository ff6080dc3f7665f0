"""Devices matched to subscribers, against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest

from cdrscope.operators.meetings import match_devices
from cdrscope.operators.movement import timed_positions
from cdrscope.plans import jobs


def plain_matches(requests, positions, seconds=21_600, metres=3_000.0):
    """device to (key, located, met, next met), by comparing each request with every position."""
    owned, located, met = set(), defaultdict(set), defaultdict(Counter)
    positions = [p for p in positions if abs(p[2]) <= 90 and abs(p[3]) <= 180]
    keys = np.array([p[0] for p in positions])
    times = np.array([np.datetime64(p[1].replace(tzinfo=None), "us").astype(np.int64) for p in positions])
    phi, lam = (np.radians(np.array([p[i] for p in positions])) for i in (2, 3))
    for number, device, owner, time, lat, lon in set(requests):
        located[device]
        if owner is not None:
            owned.add(device)
        if lat is None or lon is None:
            continue
        located[device].add(number)
        if abs(lat) > 90 or abs(lon) > 180:
            continue
        p, q = np.radians(lat), np.radians(lon)
        half = np.sin((phi - p) / 2) ** 2 + np.cos(phi) * np.cos(p) * np.sin((lam - q) / 2) ** 2
        apart = np.abs(times - np.datetime64(time.replace(tzinfo=None), "us").astype(np.int64))
        near = (2 * 6371000.0 * np.arcsin(np.sqrt(half)) <= metres) & (apart <= seconds * 1_000_000)
        met[device].update(set(keys[near].tolist()))
    found = {}
    for device in located.keys() - owned:
        best = sorted((-n, k) for k, n in met[device].items())[:2] + [(0, None)] * 2
        found[device] = best[0][1], len(located[device]), -best[0][0], -best[1][0]
    return found


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_matches_equal_a_comparison_of_all_pairs(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    requests = spark.read.parquet(f"{folder}/ad_requests.parquet").select(
        "request_id", "device_ifa", "hash_number_A", "request_ts", "lat", "lon")
    positions = timed_positions(spark.read.parquet(f"{folder}/call_records.parquet"))
    expected = plain_matches(map(tuple, requests.collect()), list(map(tuple, positions.collect())))
    found = {r[0]: tuple(r)[1:] for r in jobs.device_subscriber_match_job(spark, folder).collect()}
    assert found == expected


def test_limits_and_crowds(spark):
    """Invented rows: a crowd within a few kilometres and hours, and places out of range."""
    draw = np.random.default_rng(5)
    start = dt.datetime(2018, 1, 1)
    when = lambda: start + dt.timedelta(seconds=int(draw.integers(0, 172_800)))
    place = lambda: (50 + draw.uniform(-0.05, 0.05), 30 + draw.uniform(-0.05, 0.05))
    positions = [(f"s{min(i % 40, 9)}", when(), *place()) for i in range(3000)]
    positions += [("edge", start - dt.timedelta(days=30), 10.0, 180.0), ("wild", start, 95.0, 30.0)]
    requests = [(i, f"d{i % 15}", None, when(), *place()) for i in range(300)]
    requests += [(900, "east", None, start - dt.timedelta(days=30, seconds=21_600), 10.0, -179.99),
                 (901, "late", None, start - dt.timedelta(days=30, seconds=21_601), 10.0, -179.99),
                 (902, "wild", None, start, 95.0, 30.0), (903, "lost", None, start, None, 30.0),
                 (904, "d1", "s1", start, 50.0, 30.0)]
    asked = spark.createDataFrame(
        requests, "request_id long, device_ifa string, hash_number_A string, request_ts timestamp_ntz, lat double, lon double")
    seen = spark.createDataFrame(positions, "hash_number_A string, datetime timestamp, lat double, lon double")
    for seconds, metres in ((21_600, 3_000.0), (1_000, 700.0)):
        found = {r[0]: tuple(r)[1:] for r in match_devices(asked, seen, seconds, metres).collect()}
        assert found == plain_matches(requests, positions, seconds, metres)
    assert "d1" not in found and found["wild"] == (None, 1, 0, 0) and found["lost"] == (None, 0, 0, 0)
