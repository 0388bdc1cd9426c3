"""Merge batches of demand releases into a current-value demand table.

Per (market_id, series_code, month) the table holds the release with the latest
``published_at`` (ties to the larger ``demand_id``) and the number of revisions. A
batch stores its distinct releases, then recomputes the keys it touches from every
stored release of those keys' months. Re-merging a batch, under the same or another
batch id, leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandlens.operators.monthly import month_start
from demandlens.sources.tables import DEMAND_FEED
from demandlens.streaming.versioned import current_rows, read_batches, write_batch, year_month

KEYS = ["market_id", "series_code", "date"]
COLUMNS = ["market_id", "series_code", "date", "value", "published_at", "demand_id", "revisions"]


def merge_demand_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table: str) -> None:
    """Upsert one batch of releases into the demand table at ``table``."""
    rel_table, cur_table = f"{table}/releases", f"{table}/current"
    rel = batch.dropDuplicates(["demand_id"]).select(
        "demand_id", "market_id", "series_code", month_start(F.col("period")).alias("date"), "value", "published_at"
    ).withColumn("ym", year_month(F.col("date")))
    if rel.isEmpty():
        return
    write_batch(rel, rel_table, batch_id, ["ym"])
    mine = spark.read.parquet(f"{rel_table}/batch_id={int(batch_id)}")
    keys = mine.select(*KEYS).distinct()
    yms = [r[0] for r in mine.select("ym").distinct().collect()]
    stored = read_batches(spark, rel_table, batch_id).filter(F.col("ym").isin(yms)).join(keys, KEYS, "left_semi")
    cur = stored.dropDuplicates(["demand_id"]).groupBy(*KEYS).agg(
        F.max(F.struct("published_at", "demand_id", "value")).alias("w"),
        (F.count_distinct("demand_id") - 1).alias("revisions"),
    ).select(*KEYS, "w.value", "w.published_at", "w.demand_id", F.col("revisions").cast("long"))
    write_batch(cur.withColumn("ym", year_month(F.col("date"))), cur_table, batch_id, ["ym"])


def start_demand_stream(spark: SparkSession, source_dir: str, table: str, checkpoint: str, max_files_per_trigger: int = 1) -> StreamingQuery:
    """Merge every release file arriving in ``source_dir``; progress lives in ``checkpoint``."""
    stream = spark.readStream.schema(DEMAND_FEED).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    return (
        stream.writeStream.foreachBatch(lambda df, bid: merge_demand_batch(spark, df, bid, table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_demand(spark: SparkSession, table: str) -> DataFrame:
    """The current value of every (market, series code, month)."""
    return current_rows(read_batches(spark, f"{table}/current").drop("ym"), KEYS).select(*COLUMNS)
