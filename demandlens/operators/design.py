"""Modelling tables: design matrix, holdout split and expanding validation folds.

The design stays long, ``(market_id, target, date, name, value)`` with ``name`` a
column name or 'label'; models pivot one (market, target) group at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlens.operators.panels import TARGET

LABEL = "label"


def seasonal_names(quarters: bool = True, months: bool = True) -> list[str]:
    """Dummy column names: q1..q4 and m2..m12."""
    return ([f"q{q}" for q in range(1, 5)] if quarters else []) + ([f"m{m}" for m in range(2, 13)] if months else [])


def _dummies(quarters: bool, months: bool) -> list:
    d = []
    if quarters:
        d += [F.struct(F.lit(f"q{q}").alias("name"), (F.quarter("date") == q).cast("double").alias("value")) for q in range(1, 5)]
    if months:
        d += [F.struct(F.lit(f"m{m}").alias("name"), (F.month("date") == m).cast("double").alias("value")) for m in range(2, 13)]
    return d


def design_matrix(
    imputed: DataFrame, panels: DataFrame, mode: str = "pct", max_lag: int = 3, seasonality: bool = True,
    chosen: DataFrame | None = None,
) -> DataFrame:
    """Features, their lags, the target's lags and seasonal dummies per market and target.

    ``imputed`` is the median-filled feature panel of ``mode``. Rows are the feature
    dates where the label and every column are non-null. Lags count feature-grid rows.
    ``chosen`` (market_id, series) leaves only those series and their lags as columns; the
    rows are the same with any choice.
    """
    w = Window.partitionBy("market_id", "series").orderBy("date")
    lagged = imputed.select(
        "market_id", "series", "date", "value", *[F.lag("value", k).over(w).alias(f"_l{k}") for k in range(1, max_lag + 1)]
    )
    cols = [F.struct(F.col("series").alias("name"), F.col("value").alias("value"))] + [
        F.struct(F.concat(F.col("series"), F.lit(f"_lag{k}")).alias("name"), F.col(f"_l{k}").alias("value"))
        for k in range(1, max_lag + 1)
    ]
    feats = lagged.select("market_id", "series", "date", F.inline(F.array(*cols)))
    n_names = imputed.groupBy("market_id").agg((F.count_distinct("series") * (max_lag + 1)).alias("expected"))
    complete = (
        feats.groupBy("market_id", "date")
        .agg(F.count("value").alias("nn"))
        .join(n_names, "market_id")
        .filter(F.col("nn") == F.col("expected"))
        .select("market_id", "date")
    )
    fdates = imputed.select("market_id", "date").distinct()
    names = panels.filter(F.col("role") == TARGET).select("market_id", F.col("series").alias("target")).distinct()
    tvals = panels.filter(F.col("role") == TARGET).select(
        "market_id", F.col("series").alias("target"), "date", F.col(mode).alias("y")
    )
    tw = Window.partitionBy("market_id", "target").orderBy("date")
    tgrid = fdates.join(names, "market_id").join(tvals, ["market_id", "target", "date"], "left")
    tgrid = tgrid.select("*", *[F.lag("y", k).over(tw).alias(f"_l{k}") for k in range(1, max_lag + 1)])
    tcols = [F.struct(F.lit(LABEL).alias("name"), F.col("y").alias("value"))] + [
        F.struct(F.concat(F.col("target"), F.lit(f"_lag{k}")).alias("name"), F.col(f"_l{k}").alias("value"))
        for k in range(1, max_lag + 1)
    ]
    if seasonality:
        tcols += _dummies(True, True)
    tpart = tgrid.select("market_id", "target", "date", F.inline(F.array(*tcols)))
    tok = (
        tpart.groupBy("market_id", "target", "date")
        .agg(F.count("value").alias("nn"), F.count(F.lit(1)).alias("n"))
        .filter(F.col("nn") == F.col("n"))
        .select("market_id", "target", "date")
        .join(complete, ["market_id", "date"], "left_semi")
    )
    tkept = tpart.join(tok, ["market_id", "target", "date"], "left_semi")
    if chosen is not None:
        feats = feats.join(chosen, ["market_id", "series"], "left_semi")
    fkept = feats.join(tok, ["market_id", "date"]).select("market_id", "target", "date", "name", "value")
    return fkept.unionByName(tkept).select("market_id", "target", "date", "name", "value")


def design_dates(design: DataFrame) -> DataFrame:
    return design.filter(F.col("name") == LABEL).select("market_id", "target", "date")


def design_columns(design: DataFrame) -> DataFrame:
    """The columns of each design, without the label, as (market_id, target, feature)."""
    return design.filter(F.col("name") != LABEL).select("market_id", "target", F.col("name").alias("feature")).distinct()


def holdout_split(design: DataFrame, test_size: int = 12) -> DataFrame:
    """The last ``test_size`` dates of each (market, target) are 'test', the rest 'train'.

    Groups with ``test_size`` dates or fewer are omitted.
    """
    d = design_dates(design)
    w = Window.partitionBy("market_id", "target").orderBy(F.col("date").desc())
    n = Window.partitionBy("market_id", "target")
    r = d.withColumn("_r", F.row_number().over(w)).withColumn("_n", F.count(F.lit(1)).over(n))
    return r.filter(F.col("_n") > test_size).select(
        "market_id", "target", "date", F.when(F.col("_r") <= test_size, "test").otherwise("train").alias("split")
    )


def expanding_folds(dates: DataFrame, n_splits: int = 5, keys: tuple[str, ...] = ("market_id", "target")) -> DataFrame:
    """Time-ordered expanding folds: fold i tests t dates and trains on all earlier ones.

    With n dates, ``t = n // (n_splits + 1)``; fold i (from 0) tests positions
    ``n − (n_splits − i)·t`` to that plus ``t − 1``. Groups with t = 0 are omitted.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    n = Window.partitionBy(*keys)
    pos = dates.select(*keys, "date", (F.row_number().over(w) - 1).alias("p"), F.count(F.lit(1)).over(n).alias("n"))
    pos = pos.withColumn("t", F.floor(F.col("n") / (n_splits + 1))).filter(F.col("t") > 0)
    f = pos.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))))
    start = F.col("n") - (F.lit(n_splits) - F.col("fold")) * F.col("t")
    role = F.when(F.col("p") < start, "train").when(F.col("p") < start + F.col("t"), "test")
    return f.withColumn("role", role).filter(F.col("role").isNotNull()).select(
        *keys, F.col("fold").cast("int"), "date", "role"
    )
