"""Spread records over weighted shards so that few move when shards are added."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.llm.store import keep


def _distance(key: Column, shard: int, weight: float) -> Column:
    """The key's distance to a shard: exponentially distributed with rate ``weight``."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / F.lit(float(weight))


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard nearest to ``key`` (rendezvous hashing), from 0.

    A shard gets keys in proportion to its weight. Only the key and the weights decide.
    With one more shard, each key stays or moves to the new one. A null key is a key like
    any other. Weights must be positive.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    return F.array_min(
        F.array(*(F.struct(_distance(key, i, w).alias("far"), F.lit(i).alias("shard")) for i, w in enumerate(weights)))
    )["shard"]


def with_slots(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of each shard without gaps, from 0, in a new column ``slot``.

    The rows are stored first. Each input partition then numbers its own rows, after an
    offset for the partitions before it, so no task sees a whole shard and repeated keys
    do no harm. A null shard is numbered like a shard.
    """
    rows = keep(rows.withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()), "shards")
    sizes = rows.groupBy(F.col("_part").alias("_p"), F.col(shard).alias("_s")).agg(F.count("*").alias("_n"))
    before = F.expr("coalesce(sum(_n) OVER (PARTITION BY _s ORDER BY _p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)")
    sizes = sizes.select("_p", "_s", before.alias("_before"))
    own = F.expr(f"row_number() OVER (PARTITION BY _part, `{shard}` ORDER BY _at) - 1")
    return (
        rows.withColumn("_own", own)
        .join(sizes, (F.col("_part") == F.col("_p")) & F.col(shard).eqNullSafe(F.col("_s")))
        .withColumn(slot, (F.col("_before") + F.col("_own")).cast("long"))
        .drop("_part", "_at", "_own", "_p", "_s", "_before")
    )


def shard_manifest(docs: DataFrame, weights: list[float]) -> DataFrame:
    """Where each document of ``docs`` (doc_id, text) goes, by its doc_id.

    Returns doc_id; size, the text's UTF-8 bytes plus 8 for the id; text_crc32 (0 for null
    or empty); law, always ``key``; shard; slot, gapless from 0 within the shard;
    grown_shard, the shard once another of average weight is added. Rows with equal ids share
    a shard. Other columns are ignored.
    """
    more = [*weights, sum(weights) / len(weights)]
    return with_slots(
        docs.select(
            "doc_id",
            (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
            F.crc32(F.coalesce(F.col("text"), F.lit(""))).alias("text_crc32"),
            F.lit("key").alias("law"),
            rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
            rendezvous_shard(F.col("doc_id"), more).alias("grown_shard"),
        )
    ).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
