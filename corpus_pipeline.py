"""Clean and pack a document corpus for language-model training.

Stages run in order, each on the rows its predecessor kept. Every stage but
the last returns documents with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrscope.llm import decontaminate, language, near_duplicates, packing, secret_scan
from cdrscope.session import cut_lineage, fresh_folder
from cdrscope.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, or unlike every language that has labels."""
    return language.keep_known_languages(docs, language.learn_prototypes(docs))


def name_rows(docs: DataFrame) -> DataFrame:
    """Add _row: the doc_id, or a hash of id and text where several rows, or null, share an id.

    Of rows with the same id and text one is kept.
    """
    shared = cut_lineage(docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(
        F.col("doc_id").alias("_shared")))
    named = docs.withColumn("_row", F.col("doc_id").cast("long"))
    if shared.isEmpty():
        return named
    same = F.col("doc_id").eqNullSafe(F.col("_shared"))
    again = docs.join(shared, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return named.join(shared, same, "left_anti").union(again.withColumn("_row", F.xxhash64("doc_id", "text")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group; every row is judged by its own text."""
    rows = name_rows(docs)
    groups = near_duplicates.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    copies = groups.where("not kept").select(F.col("doc_id").alias("_row"))
    return rows.join(copies, "_row", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; every row is judged by its own text."""
    rows = name_rows(docs)
    leaks = decontaminate.find_leaks(
        rows.select(F.col("_row").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    leaks = leaks.select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(leaks, "_row", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; no document goes."""
    return secret_scan.redact_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_folder(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
