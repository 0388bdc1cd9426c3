"""Per-series gap filling and scaling of feature panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlens.operators.panels import FEATURE, select_mode


def impute_median(values: DataFrame, keys: tuple[str, ...] = ("market_id", "series")) -> DataFrame:
    """Fill null ``value`` with the exact median of the series' non-null values.

    A series with no value at all is dropped. The median window holds one series'
    months, bounded by the time span.
    """
    w = Window.partitionBy(*keys)
    filled = values.withColumn("_m", F.median("value").over(w))
    return filled.filter(F.col("_m").isNotNull()).withColumn("value", F.coalesce("value", "_m")).drop("_m")


def median_imputed_panel(panels: DataFrame, mode: str = "pct") -> DataFrame:
    """Feature rows of ``mode`` with gaps filled by each series' median."""
    feats = select_mode(panels.filter(F.col("role") == FEATURE), mode).select("market_id", "series", "date", "value")
    return impute_median(feats)


def standardize(values: DataFrame, keys: tuple[str, ...] = ("market_id", "series"), out: str = "z") -> DataFrame:
    """Z-score ``value`` with the series' mean and population std; 0 where std is 0."""
    w = Window.partitionBy(*keys)
    mean, std = F.avg("value").over(w), F.stddev_pop("value").over(w)
    z = F.when(std > 0, (F.col("value") - mean) / std).otherwise(F.lit(0.0))
    return values.withColumn(out, z)
