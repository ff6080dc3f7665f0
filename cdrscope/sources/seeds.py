"""Staff labels from the pipe-delimited, headerless seed file.

A line is ``hash|label``. It is well formed when it has exactly two fields,
the trimmed first field is 32 hexadecimal digits and the trimmed second is
'0' or '1' (1 = staff member of the client company). Keys are lower-cased.
Repeated lines collapse; a key seen with both labels is dropped. Malformed
lines and dropped keys go to a quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLANKS = r"^\s+|\s+$"


def _parsed(lines: DataFrame, value: str = "value") -> DataFrame:
    fields = F.split(F.col(value), r"\|", -1)
    first = F.regexp_replace(F.element_at(fields, 1), _BLANKS, "")
    second = F.regexp_replace(F.try_element_at(fields, F.lit(2)), _BLANKS, "")
    well_formed = (
        (F.size(fields) == 2)
        & first.rlike(r"^[0-9A-Fa-f]{32}\z")
        & second.isin("0", "1")
    )
    return lines.select(
        F.col(value).alias("value"),
        F.when(well_formed, F.lower(first)).alias("hash_number_A"),
        F.when(well_formed, second.cast("int")).alias("label"),
    )


def seed_labels(lines: DataFrame, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """(labels, quarantine): one label per consistent key; rejected lines."""
    parsed = _parsed(lines, value)
    good = parsed.where(F.col("hash_number_A").isNotNull())
    per_key = good.groupBy("hash_number_A").agg(
        F.min("label").alias("_lo"), F.max("label").alias("_hi")
    )
    labels = per_key.where(F.col("_lo") == F.col("_hi")).select(
        "hash_number_A", F.col("_lo").cast("int").alias("label")
    )
    conflicting = per_key.where(F.col("_lo") != F.col("_hi")).select("hash_number_A")
    malformed = parsed.where(F.col("hash_number_A").isNull()).select(
        "value", F.lit("malformed line").alias("reason")
    )
    conflicts = good.join(conflicting, "hash_number_A", "left_semi").select(
        "value", F.lit("conflicting labels").alias("reason")
    )
    return labels, malformed.unionByName(conflicts)


def write_seed_labels(lines: DataFrame, labels_path: str, quarantine_path: str,
                      mode: str = "errorifexists") -> None:
    """Write the labels table and the quarantine of rejected lines."""
    labels, quarantine = seed_labels(lines)
    labels.write.mode(mode).parquet(labels_path)
    quarantine.write.mode(mode).parquet(quarantine_path)
