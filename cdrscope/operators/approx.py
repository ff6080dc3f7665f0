"""Approximate counts and quantiles, for dashboards over very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrscope.functions import parse_event_time, week_fields
from cdrscope.sources.tables import KEY

# The sketch keeps 2**14 registers: about 1% error per count, far less for small groups.
SKETCH_BITS = 14
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000
QUANTILES = [0.5, 0.9, 0.99]


def distinct_estimate(rows: DataFrame, groups: list[str], key: str, alias: str) -> DataFrame:
    """Distinct ``key`` values per group, from one HyperLogLog sketch each."""
    sketch = F.hll_sketch_agg(key, SKETCH_BITS)
    return rows.groupBy(*groups).agg(F.hll_sketch_estimate(sketch).cast("double").alias(alias))


def weekly_subscribers(records: DataFrame, key: str = KEY) -> DataFrame:
    """Approximate distinct subscribers per ISO week-based year and week."""
    ts = parse_event_time("event_start_date")
    year, week = week_fields(ts, 1, 4)
    rows = records.where(F.col(key).isNotNull() & ts.isNotNull()).select(
        year.alias("week_year"), week.alias("year_week"), key
    )
    return distinct_estimate(rows, ["week_year", "year_week"], key, "subscribers_estimate")


def app_users(requests: DataFrame, key: str = KEY) -> DataFrame:
    """Approximate distinct subscribers per app (bundle in lower case)."""
    rows = requests.where(F.col(key).isNotNull()).select(
        F.lower("app_bundle").alias("app_bundle"), key
    )
    return distinct_estimate(rows, ["app_bundle"], key, "users_estimate")


def total_quantiles(profile: DataFrame, column: str = "total") -> DataFrame:
    """Approximate quantiles of a column: one row per q in 0.5, 0.9, 0.99."""
    qs = F.percentile_approx(F.col(column), QUANTILES, QUANTILE_ACCURACY).alias("_v")
    arr = profile.agg(qs)
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("_v").alias("v"))
    exploded = arr.select(F.explode(pairs).alias("_p"))
    return exploded.select(
        F.col("_p.q").cast("double").alias("q"),
        F.col("_p.v").cast("double").alias("total_quantile"),
    )
