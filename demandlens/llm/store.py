"""Tables kept between the steps of one job, in the folder all executors share."""

from __future__ import annotations

from collections.abc import Callable
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from demandlens.session import scratch_path


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and return it read back.

    The result no longer depends on earlier steps, so a lost executor costs only the
    reading of files.
    """
    path = scratch_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def apart(docs: DataFrame, known: list[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` done on ``docs``, whose other columns than ``known`` cannot clash with its own.

    They have other names meanwhile, whatever they are called.
    """
    others = {c: f"_c{i}" for i, c in enumerate(docs.columns) if c not in known}
    return work(docs.withColumnsRenamed(others)).withColumnsRenamed({new: c for c, new in others.items()})


def small_batches(spark: SparkSession, rows: int = 1000) -> SparkSession:
    """Send long texts to Python in batches of few rows, which bounds a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    return spark


def partitions(spark: SparkSession) -> int:
    """How many partitions a stage bound by CPU should have."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def grouped_rows(batches, *columns: str):
    """Rows of a partition sorted by its first column, as (value, rows as tuples)."""
    rows = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in columns)))
    return groupby(rows, key=lambda row: row[0])
