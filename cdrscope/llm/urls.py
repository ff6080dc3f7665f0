"""Judge URLs by allow and block rules, and by a learned model where no rule fits.

The model is gradient-boosted trees on lexical features of the URL, trained
on labelled URLs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdrscope.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ["length", "host_length", "depth", "labels", "digits", "hyphens", "parameters", "entropy",
            "suffix_share"]


def host_of(url: Column) -> Column:
    """Host in lower case: from the first ``://`` to ``/``, ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path after the host, without query and fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits; null if none does.

    A rule fits its host and all subdomains if the path starts with its own.
    """
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def lexical_features(pages: DataFrame) -> DataFrame:
    """Add the URL's features; ``pages`` has url, host and path. Null counts as empty."""
    url = F.coalesce("url", F.lit(""))
    length = F.length(url)
    divisor = F.greatest(length, F.lit(1))
    share = lambda c: (length - F.length(F.replace(url, c, F.lit("")))) / divisor
    entropy = F.aggregate(
        F.array_distinct(F.split(url, "")), F.lit(0.0),
        lambda total, c: total - F.when(c != "", share(c) * F.log2(share(c))).otherwise(0.0))
    labels = F.split("host", r"\.")
    return pages.withColumns({
        "length": length.cast("double"),
        "host_length": F.length("host").cast("double"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda p: p != "")).cast("double"),
        "labels": F.size(labels).cast("double"),
        "digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / divisor,
        "hyphens": F.length(F.regexp_replace("host", "[^-]", "")).cast("double"),
        "parameters": F.size(F.filter(F.split(F.regexp_extract(url, r"\?([^#]*)", 1), "&"),
                                      lambda p: p != "")).cast("double"),
        "entropy": entropy,
        "suffix": F.element_at(labels, -1)})


class UrlModel:
    """Trees and the share of bad URLs per host suffix, from a labelled sample."""

    def __init__(self, trees: PipelineModel | None, suffixes: DataFrame | None, prior: float):
        self.trees, self.suffixes, self.prior = trees, suffixes, prior

    def predict(self, pages: DataFrame) -> DataFrame:
        """Add ``prediction``: 1.0 for a bad URL; ``pages`` has url, host and path."""
        if self.trees is None:
            return pages.withColumn("prediction", F.lit(float(self.prior >= 0.5)))
        rows = _with_suffix_share(lexical_features(pages), self.suffixes, self.prior)
        return self.trees.transform(rows).select(*pages.columns, "prediction")


def _with_suffix_share(rows: DataFrame, suffixes: DataFrame, prior: float) -> DataFrame:
    # No more suffixes than rows in the training sample.
    return rows.join(F.broadcast(suffixes), "suffix", "left").withColumn(
        "suffix_share", F.coalesce("suffix_share", F.lit(prior)))


def train_url_model(labelled: DataFrame, max_rows: int = 20_000, rounds: int = 10, depth: int = 4) -> UrlModel:
    """Learn from ``labelled`` (url, host, path, label: 1.0 bad, 0.0 good).

    At most about ``max_rows`` rows are used, chosen by a hash of the URL.
    With one label only, or no rows, the model always answers that label, or good.
    """
    count = labelled.count()
    keep = min(1.0, max_rows / max(count, 1))
    picked = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(keep * 1_000_000)
    sample = cut_lineage(lexical_features(labelled.where(picked)).repartition(4))
    prior = sample.agg(F.avg("label")).first()[0] or 0.0
    if prior in (0.0, 1.0):
        return UrlModel(None, None, prior)
    # Ten rows of the average keep rare suffixes near it.
    suffixes = cut_lineage(sample.groupBy("suffix").agg(
        ((F.sum("label") + 10 * prior) / (F.count("*") + 10)).alias("suffix_share")))
    trees = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTClassifier(labelCol="label", maxIter=rounds, maxDepth=depth, seed=7),
    ]).fit(_with_suffix_share(sample, suffixes, prior))
    return UrlModel(trees, suffixes, prior)


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """page_id, host, path, rule and verdict for every page (page_id, url).

    ``rules`` maps ``host/path`` to allow or block. URLs that a rule decides
    are the labelled examples for the others. A null URL, or one without
    ``://``, has an empty host and path, fits no rule and is left to the
    model. Repeated rows each give a row.
    """
    rows = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocked = F.col("rule").isin([r for r, verdict in rules.items() if verdict == "block"])
    labelled = rows.where("rule is not null").select("url", "host", "path", blocked.cast("double").alias("label"))
    judged = train_url_model(labelled).predict(rows)
    block = F.when(F.col("rule").isNotNull(), blocked).otherwise(F.col("prediction") == 1.0)
    return judged.select("page_id", "host", "path", "rule",
                         F.when(block, "block").otherwise("allow").alias("verdict"))
