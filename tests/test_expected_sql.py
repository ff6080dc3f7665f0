"""Each job against an independent DuckDB statement of its rules."""

from __future__ import annotations

import duckdb
import pytest

from cdrscope.plans import jobs
from cdrscope.plans.expected_sql import EXPECTED_SQL
from tests.compare import assert_same_rows, duck_rows, spark_rows

TABLES = ["call_records", "ad_requests", "seed_rows"]


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_sql(spark, data_dir, folder_name, name):
    folder = f"{data_dir}/{folder_name}"
    job = getattr(jobs, f"{name}_job")
    df = job(spark, folder)
    columns = df.columns
    expected = duck_rows(_duck(folder).sql(EXPECTED_SQL[name]), columns)
    assert_same_rows(spark_rows(df, columns), expected)
