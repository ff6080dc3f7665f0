"""App usage from the ad-exchange log, as text-mining style features.

Subscribers are documents and the apps they use are terms: request counts
are term frequencies, and inverse document frequency down-weights apps
everybody uses. All steps are grouped aggregations and joins; no
subscriber's apps are gathered into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdrscope.sources.tables import KEY

HASH_BUCKETS = 16384
MIN_REQUESTS = 50
TOP_APPS = 50


def app_usage_counts(requests: DataFrame, key: str = KEY) -> DataFrame:
    """Per subscriber and app (bundle in lower case): distinct requests."""
    rows = requests.where(F.col(key).isNotNull()).select(
        key, F.lower("app_bundle").alias("app_bundle"), "request_id"
    )
    return rows.groupBy(key, "app_bundle").agg(
        F.count_distinct("request_id").alias("requests")
    )


def _scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate."""
    return df.first()[0]


def app_usage_tfidf(counts: DataFrame, key: str = KEY) -> DataFrame:
    """tf = requests, idf = ln((N + 1) / (df + 1)), tfidf = tf * idf."""
    n_docs = _scalar(counts.select(F.count_distinct(key)))
    doc_freq = counts.groupBy("app_bundle").agg(F.count_distinct(key).alias("_df"))
    idf = F.log((F.lit(n_docs) + 1) / (F.col("_df") + 1))
    out = counts.join(doc_freq, "app_bundle").select(
        key, "app_bundle", F.col("requests").alias("tf"), idf.alias("idf")
    )
    return out.withColumn("tfidf", F.col("tf") * F.col("idf"))


def app_usage_hashed_tfidf(counts: DataFrame, key: str = KEY, buckets: int = HASH_BUCKETS) -> DataFrame:
    """Term frequencies hashed into ``buckets`` buckets, then IDF-weighted.

    One row per subscriber and non-empty bucket: the bucket index, its
    summed requests (tf), idf = ln((N + 1) / (df + 1)) over buckets, and
    tf * idf. Hashing bounds the feature space however many apps appear.
    """
    hashed = counts.withColumn("bucket", F.pmod(F.hash("app_bundle"), F.lit(buckets)))
    tf = hashed.groupBy(key, "bucket").agg(F.sum("requests").alias("tf"))
    n_docs = _scalar(tf.select(F.count_distinct(key)))
    doc_freq = tf.groupBy("bucket").agg(F.count(F.lit(1)).alias("_df"))
    idf = F.log((F.lit(n_docs) + 1) / (F.col("_df") + 1))
    out = tf.join(doc_freq, "bucket").select(key, "bucket", "tf", idf.alias("idf"))
    return out.withColumn("tfidf", F.col("tf") * F.col("idf"))


def active_devices(requests: DataFrame, min_requests: int = MIN_REQUESTS) -> DataFrame:
    """Devices (exact advertising id) with at least ``min_requests`` requests."""
    per_device = requests.groupBy("device_ifa").agg(
        F.count_distinct("request_id").alias("requests")
    )
    return per_device.where(F.col("requests") >= min_requests)


def active_subscribers(requests: DataFrame, key: str = KEY, min_requests: int = MIN_REQUESTS) -> DataFrame:
    """Subscribers with at least ``min_requests`` distinct requests."""
    per_key = requests.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count_distinct("request_id").alias("requests")
    )
    return per_key.where(F.col("requests") >= min_requests).select(key)


def chi_square_top_apps(counts: DataFrame, labels: DataFrame, key: str = KEY,
                        top: int = TOP_APPS) -> DataFrame:
    """The ``top`` apps whose use depends most on the label, by chi-square.

    For each app used by a labelled subscriber the 2x2 table (uses the app:
    yes/no) x (label: 1/0) over the labelled subscribers is tested; a cell
    with expected count 0 adds nothing. Ties rank by app name.
    """
    totals = labels.agg(F.count(F.lit(1)), F.sum("label")).first()
    n = int(totals[0])
    n1 = int(totals[1] or 0)
    n0 = n - n1
    used = counts.select(key, "app_bundle").join(labels, key)
    per_app = used.groupBy("app_bundle").agg(
        F.count_if(F.col("label") == 1).alias("a"),
        F.count_if(F.col("label") == 0).alias("b"),
    )
    a, b = F.col("a").cast("double"), F.col("b").cast("double")
    users = a + b
    cells = [
        (a, users, n1), (b, users, n0),
        (F.lit(n1) - a, F.lit(n) - users, n1), (F.lit(n0) - b, F.lit(n) - users, n0),
    ]
    chi = F.lit(0.0)
    for observed, row_total, col_total in cells:
        expected = row_total * F.lit(float(col_total)) / F.lit(float(n))
        term = (observed - expected) * (observed - expected) / expected
        chi = chi + F.when(expected > 0, term).otherwise(F.lit(0.0))
    scored = per_app.select("app_bundle", chi.alias("chi_square"))
    best = scored.orderBy(F.col("chi_square").desc(), F.col("app_bundle").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("chi_square").desc(), F.col("app_bundle").asc()))
    return best.select("app_bundle", "chi_square", rank.cast("int").alias("rank"))
