"""Traffic totals against exact counts, and frequent app sets against plain ones."""

from __future__ import annotations

from collections import defaultdict

import duckdb
import pytest

from cdrscope.operators import cube
from cdrscope.operators.apps import app_usage_counts
from cdrscope.operators.baskets import frequent_app_sets
from cdrscope.plans.expected_sql import PARSE_EVENT_TIME_SQL
from cdrscope.session import fresh_folder
from cdrscope.sources.tables import ad_requests, call_records

EVENT_TIME = PARSE_EVENT_TIME_SQL.split("event_start_date,", 1)[1].split(" AS event_time")[0]
EXACT = f"""
SELECT date_trunc('month', t)::DATE AS month, hash_tariff, event, count(*) AS events, count(DISTINCT who) AS who
FROM (SELECT {EVENT_TIME} AS t, hash_tariff, lower(event) AS event, lower(trim(hash_number_A, ' ')) AS who
      FROM read_parquet('$folder/call_records.parquet'))
WHERE t IS NOT NULL GROUP BY CUBE (month, hash_tariff, event)
"""


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_totals_stay_close_when_days_come_in_parts(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    records, path = call_records(spark, folder), fresh_folder(spark, "test-cube")
    middle = "received_at < timestamp '2018-03-01'"
    cube.add_days(records.where(middle), path)
    cube.add_days(records, path)  # known days are passed over
    cube.add_days(records, path)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in cube.traffic_cube(spark.read.parquet(path)).collect()}
    expected = {r[:3]: r[3:] for r in duckdb.sql(EXACT.replace("$folder", folder)).fetchall()}
    assert found.keys() == expected.keys()
    for level, (events, who) in expected.items():
        assert found[level][0] == events and abs(found[level][1] - who) <= 0.05 * who


def test_frequent_sets_equal_plain_counts(spark, data_dir):
    usage = app_usage_counts(ad_requests(spark, f"{data_dir}/sf0.01"))
    sets, rules = frequent_app_sets(usage)
    users = defaultdict(set)
    for r in usage.collect():
        users[r["app_bundle"]].add(r["hash_number_A"])
    total = len(set().union(*users.values()))
    level = {(app,): who for app, who in users.items() if 10 * len(who) >= 3 * total}
    single, expected = dict(level), {}
    while level:
        expected |= {apps: len(who) for apps, who in level.items()}
        level = {(*apps, app): both for apps, who in level.items() for (app,), others in single.items()
                 if app > apps[-1] and 10 * len(both := who & others) >= 3 * total}
    assert {tuple(r["apps"]): r["subscribers"] for r in sets.collect()} == expected
    found = {(tuple(r["antecedent"]), r["consequent"]): (r["confidence"], r["lift"]) for r in rules.collect()}
    assert len(found) == sum(len(apps) for apps in expected if len(apps) > 1) > 0
    for (others, app), (confidence, lift) in found.items():
        share = expected[tuple(sorted((*others, app)))] / expected[others]
        assert confidence == pytest.approx(share) and lift == pytest.approx(share / (expected[app,] / total))


def test_no_usage_gives_no_sets(spark):
    empty = spark.createDataFrame([], "hash_number_A string, app_bundle string")
    assert [table.count() for table in frequent_app_sets(empty)] == [0, 0]
