"""Round trips through the writers and readers, on small rows built here (values invented)."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from demandlens.sources.tables import SERIES_CATALOG, catalog_from_nested, read_table

PANEL = T.StructType(
    [
        T.StructField("market_id", T.LongType()),
        T.StructField("series", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("level", T.DoubleType()),
    ]
)

# Odd rows on purpose: a null market, a null level, a repeated row, a comma and a quote in
# a name, and an empty string (which CSV cannot tell from null, so it is kept out here).
ROWS = [
    (1, "a", dt.date(2019, 12, 1), 1.5),
    (1, "a", dt.date(2020, 1, 1), None),
    (None, "global, \"x\"", dt.date(2020, 2, 1), -3.25),
    (2, "b", dt.date(2021, 7, 1), 1e-12),
    (2, "b", dt.date(2021, 7, 1), 1e-12),
]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_nested_catalog_flattens_back_to_the_table(spark, data_dir):
    catalog = read_table(spark, os.path.join(data_dir, "odd"), "series_catalog")
    nested = catalog.groupBy("category").agg(
        F.collect_list(F.struct("series_name", "series_id")).alias("series")
    )
    flat = catalog_from_nested(nested)
    assert _same(flat, catalog.select("series_id", "series_name", "category"))
    assert flat.count() == catalog.count()


def test_table_schemas_are_declared(spark, data_dir):
    cat = read_table(spark, os.path.join(data_dir, "sf0.001"), "series_catalog")
    assert cat.schema == SERIES_CATALOG


def test_spread_keeps_one_shuffle_and_its_partition_count(spark):
    import pandas as pd

    from demandlens.session import spread

    df = spark.range(200).select((F.col("id") % 7).alias("k"), F.col("id").cast("double").alias("v")).coalesce(1)
    out = spread(df, "k").groupBy("k").applyInPandas(
        lambda pdf: pd.DataFrame({"k": [pdf["k"].iloc[0]], "n": [len(pdf)]}), "k long, n long"
    )
    rows = {r.k: r.n for r in out.collect()}
    assert rows == {k: len(range(k, 200, 7)) for k in range(7)}
    final = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("Exchange") == 1 and "REPARTITION_BY_NUM" in final
    want = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    assert out.rdd.getNumPartitions() == want
