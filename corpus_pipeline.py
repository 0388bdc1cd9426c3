"""From raw documents to token files: the stages of a training corpus, in order.

Each stage gets what the one before kept, as a Parquet table with the columns of
``documents``. Only the last returns something else: an index of the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm import decontaminate, jaccard_join, jobs, mixing, token_files, toxicity
from demandlens.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity classifier rejects."""
    return toxicity.without_toxic(docs, jobs.toxic_labels(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word runs."""
    return jaccard_join.without_near_copies(docs, words=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold ten consecutive words of a benchmark item."""
    return decontaminate.remove_contaminated(docs, jobs.table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sort the documents so that every stretch keeps the sources' target weights."""
    return mixing.in_mixed_order(docs, mixing.tempered_weights(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files in the order of the stored table, and return what they hold."""
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    ordered = docs.select("doc_id", "text", part.alias("file"), F.col("_metadata.row_index").alias("row"))
    files = token_files.write_token_files(ordered, jobs.tokenizer_path(), ["file", "row"])
    return token_files.read_documents(files, docs.schema["doc_id"].dataType.simpleString())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_passages),
    ("mixture", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, "corpus", name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
