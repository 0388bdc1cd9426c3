"""Load the result of a warehouse query as a DataFrame over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_sql(
    spark: SparkSession,
    url: str,
    query: str,
    *,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
    **properties: str,
) -> DataFrame:
    """Run ``query`` on the database at ``url``.

    With ``partition_column`` and bounds the read is split into ``num_partitions``
    parallel range queries, one per task, instead of one connection pulling the whole
    result. The query is wrapped as a derived table so Spark can still push projections
    and filters into it.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"({query}) AS src")
        .option("fetchsize", str(fetch_size))
    )
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    for key, value in properties.items():
        reader = reader.option(key, value)
    return reader.load()
