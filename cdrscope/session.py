"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Delivered event times carry no zone and are read as UTC wall-clock
    times; timestamp display and date extraction follow the session zone,
    so every job pins it.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def tell_case(spark: SparkSession) -> SparkSession:
    """Let column names of the session differ in case only.

    Spark otherwise takes LAT and lat for one column, and neither writes nor
    reads files that hold both.
    """
    spark.conf.set("spark.sql.caseSensitive", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there, and streaming jobs keep their
    progress and tables there when the caller passes no explicit folder.
    The folder must be on storage every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a shared folder "
                "(HDFS, object store or a network file system)"
            )
        # A single-machine session: its own disk is the shared storage.
        root = tempfile.mkdtemp(prefix="cdrscope-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Checkpoint ``df`` to the checkpoint folder, computing it only once.

    A reliable checkpoint runs its plan once to count and once more to write
    the files; persisting first makes the second run read the first run's
    blocks. The persisted copy is released once the files are written.
    """
    checkpoint_root(df.sparkSession)
    kept = df.persist()
    out = kept.checkpoint()
    kept.unpersist()
    return out
