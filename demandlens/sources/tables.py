"""Explicit schemas for the raw inputs and a reader that applies them.

Reading with a declared schema keeps types stable across files and lets the Parquet
scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INDICATOR_FEED = T.StructType(
    [
        T.StructField("obs_id", T.LongType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("market_id", T.LongType()),
        T.StructField("obs_ts", T.TimestampNTZType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("frequency", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("remark", T.StringType()),
    ]
)

SERIES_CATALOG = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("series_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("market_id", T.LongType()),
        T.StructField("unit", T.StringType()),
        T.StructField("listed_frequency", T.StringType()),
    ]
)

MARKETS = T.StructType(
    [
        T.StructField("market_id", T.LongType()),
        T.StructField("market_code", T.StringType()),
        T.StructField("market_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("reporting_since", T.DateType()),
    ]
)

DEMAND_FEED = T.StructType(
    [
        T.StructField("demand_id", T.LongType()),
        T.StructField("market_id", T.LongType()),
        T.StructField("series_code", T.StringType()),
        T.StructField("period", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("published_at", T.TimestampNTZType()),
    ]
)

MODEL_TERMS = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("product", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("variable", T.StringType()),
        T.StructField("coef", T.DoubleType()),
        T.StructField("scaling", T.DoubleType()),
        T.StructField("lag", T.IntegerType()),
    ]
)

TARGET_DEFS = T.StructType(
    [
        T.StructField("def_id", T.IntegerType()),
        T.StructField("target", T.StringType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("series_code", T.StringType()),
    ]
)

SCENARIOS = T.StructType(
    [
        T.StructField("scenario_id", T.StringType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("target", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

SCHEMAS = {
    "indicator_feed": INDICATOR_FEED,
    "series_catalog": SERIES_CATALOG,
    "markets": MARKETS,
    "demand_feed": DEMAND_FEED,
    "model_terms": MODEL_TERMS,
    "target_defs": TARGET_DEFS,
    "scenarios": SCENARIOS,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a header CSV with a declared schema (dates and timestamps parsed by type)."""
    return spark.read.schema(schema).option("header", True).csv(path)


def catalog_from_nested(nested: DataFrame) -> DataFrame:
    """Flatten a nested catalog to one row per series.

    ``nested`` has a ``category`` column and a ``series`` column of
    ``array<struct<series_name: string, series_id: string>>``, the shape in which
    a user may keep a category → [(name, ticker)] mapping.
    """
    from pyspark.sql import functions as F

    return nested.select("category", F.inline("series")).select("series_id", "series_name", "category")
