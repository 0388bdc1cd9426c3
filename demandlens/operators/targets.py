"""Monthly demand targets per market from demand releases and target definitions.

A target is the sum of its series codes within one definition; the primary definition
is used when the market reports any of its codes, else the fallback. The definition
table is fixed-size and broadcast; releases are reduced to one winning row per
(market, code, month) with a map-side partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.operators.monthly import month_start

MAX_DEFINITION_ROWS = 100_000


def small(df: DataFrame, max_rows: int = MAX_DEFINITION_ROWS) -> DataFrame:
    """Broadcast a table whose size is bounded by construction, after checking it.

    Used only for user-authored tables (definitions, coefficients, scenarios) whose row
    count does not grow with the data; a larger table is joined by shuffle instead.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def fits_broadcast(df: DataFrame, max_rows: int = MAX_DEFINITION_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts no further than that)."""
    return df.limit(max_rows + 1).count() <= max_rows


def latest_releases(demand: DataFrame) -> DataFrame:
    """One row per (market_id, series_code, date): the latest release, ties to larger id.

    Copies share ``demand_id`` and every column, so they do not change the winner.
    The winning value is kept as released (possibly null).
    """
    ranked = demand.groupBy("market_id", "series_code", month_start(F.col("period")).alias("date")).agg(
        F.max(F.struct("published_at", "demand_id", "value")).alias("w"),
        F.count_distinct("demand_id").alias("ids"),
    )
    return ranked.select(
        "market_id",
        "series_code",
        "date",
        F.col("w.value").alias("value"),
        F.col("w.published_at").alias("published_at"),
        F.col("w.demand_id").alias("demand_id"),
        (F.col("ids") - 1).cast("long").alias("revisions"),
    )


def build_targets(demand: DataFrame, target_defs: DataFrame) -> DataFrame:
    """(market_id, target, date, value, definition) for every market and target present.

    Dates are the months on which the market has a winning row for any defined code;
    a code without a row on a date adds 0, and a null release counts as 0.
    """
    defs = small(target_defs.select("target", "priority", "series_code"))
    codes = defs.select("series_code").distinct()
    wins = (
        latest_releases(demand)
        .join(codes, "series_code", "left_semi")
        .select("market_id", "series_code", "date", F.coalesce("value", F.lit(0.0)).alias("value"))
    )
    contrib = wins.join(defs, "series_code")
    sums = contrib.groupBy("market_id", "target", "priority", "date").agg(F.sum("value").alias("value"))
    chosen = contrib.groupBy("market_id", "target").agg(F.min("priority").alias("definition"))
    dates = wins.select("market_id", "date").distinct()
    grid = dates.join(chosen, "market_id")
    out = grid.join(
        sums.withColumnRenamed("priority", "definition"),
        ["market_id", "target", "definition", "date"],
        "left",
    )
    return out.select(
        "market_id",
        "target",
        "date",
        F.coalesce("value", F.lit(0.0)).alias("value"),
        F.col("definition").cast("int"),
    )


def target_definition_usage(targets: DataFrame) -> DataFrame:
    """Per market and target: the definition used and the months it yields."""
    return targets.groupBy("market_id", "target").agg(
        F.first("definition").cast("int").alias("definition"),
        F.count(F.lit(1)).alias("n_months"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum(F.when(F.col("value") == 0, 1).otherwise(0)).cast("long").alias("n_zero"),
    )
