"""Corpus jobs over a folder of tables: (spark, folder) to a DataFrame.

Each applies one operator with production settings to its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm import (
    decontaminate, html_text, jaccard_join, line_dedup, mixing, quality, sharding, token_files, topk_search, toxicity, whitening,
)

SHARDS = 24


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """A tokenizer that drops white space and letter case, from the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _fold(of: int) -> Column:
    """A fixed fold of each document, to hold some labels out."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def toxic_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity labels to learn from; a fourth of the documents is held out."""
    return table(spark, folder, "labels").where(_fold(4) != 2).select("doc_id", F.col("toxic").alias("label"))


def _predicted(scores: DataFrame, held_out: Column, least: float) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document."""
    return sharding.shard_manifest(table(spark, folder, "documents"), [1.0] * SHARDS)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labels."""
    labels = table(spark, folder, "labels").where(_fold(3) != 1).select("doc_id", F.col("quality").alias("label"))
    return _predicted(quality.quality_scores(table(spark, folder, "documents"), labels), _fold(3) == 1, 0.5)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document occurs in the benchmark items."""
    return decontaminate.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids in the order of their ids, and read them back."""
    docs = table(spark, folder, "documents")
    files = token_files.write_token_files(docs, tokenizer_path(), ["doc_id"])
    return token_files.read_documents(files, docs.schema["doc_id"].dataType.simpleString())


def similarity_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share at least 85 % of their runs of four words."""
    classes = jaccard_join.similarity_classes(table(spark, folder, "documents"), words=4, percent=85)
    return classes.select("doc_id", "n_shingles", "component_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, among all."""
    vectors = table(spark, folder, "embeddings")
    return topk_search.nearest(vectors, vectors.where("vec_id % 100 = 0"), 10)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document."""
    scores = toxicity.toxicity_scores(table(spark, folder, "documents"), toxic_labels(spark, folder))
    return _predicted(scores, _fold(4) == 2, toxicity.AT_THRESHOLD)


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(table(spark, folder, "pages"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages that an earlier one holds."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mixture that favours small sources."""
    docs = table(spark, folder, "documents")
    return mixing.mix(docs, mixing.tempered_weights(docs)).select("doc_id", "source", "slot", "place")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the four strongest components. A deviation beyond 64 bits is null."""
    found = whitening.whiten(table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS long)"))
