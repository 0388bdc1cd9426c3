"""Session settings and the shared working folder.

Intermediate tables (model stores, stage outputs, streaming state) are written under
the folder the cluster names in ``spark.checkpoint.dir``; nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators rely on (AQE, UTC, Arrow)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, read from ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique path under the working folder for one run's table."""
    return "/".join([work_dir(spark), "demandlens", *parts, uuid.uuid4().hex])


def materialize(df):
    """Save ``df`` reliably under the checkpoint folder and cut its lineage.

    Used for the small aggregated stages that many later steps read (monthly panel,
    targets, prepared panels): the raw feed is scanned once per job, and a lost
    executor does not force recomputation from the feed.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df, *keys: str):
    """Hash-partition ``df`` on ``keys`` into a fixed number of partitions.

    For grouped pandas stages, whose cost is CPU per group rather than bytes:
    adaptive execution sizes shuffle partitions by bytes and would merge a few
    megabytes of small groups into one task. A repartition with an explicit count is
    kept as is, and it already satisfies the grouping on the same keys, so the
    grouped stage adds no second shuffle. The count is the session's shuffle
    partitions, at least the cluster's default parallelism.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(n, *keys)
