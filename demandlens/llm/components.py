"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.llm.store import keep


def _towards_smallest(pairs: DataFrame) -> DataFrame:
    """Each node a of (a, b) with its neighbours and the smallest node around it."""
    lowest = pairs.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return pairs.join(lowest, "a")


def components(edges: DataFrame) -> DataFrame:
    """The component of every node that ``edges`` (a, b) mention, as (node, component).

    A component is named by its smallest node. Edges may repeat, run both ways or join a
    node with itself. Rows with a null end are ignored.

    Alternates two steps until nothing changes: every node points its larger neighbours
    at the smallest node around it, then its smaller ones. Each step is an aggregate and
    a join, so neither the driver nor one task ever holds a component.
    """
    edges = edges.where("a IS NOT NULL AND b IS NOT NULL")
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    links = keep(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        large = _towards_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = large.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        small = _towards_smallest(down)
        links = keep(
            small.select("b", "low").union(small.select("a", "low")).toDF("a", "b").where("a <> b").distinct(), "links"
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return nodes.join(links.toDF("node", "low"), "node", "left").select("node", F.coalesce("low", "node").alias("component"))
