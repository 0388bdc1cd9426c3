"""Static, rolling and lagged correlations between indicators and demand targets.

Features and targets are paired by an equi-join on (market_id, date); the number of
targets per market is small and fixed, so the join grows linearly with features.
Correlations are the null-safe ``safe_corr`` aggregate, computed map-side per group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlens.functions.stats import pair_count, safe_corr
from demandlens.operators.ingest import UNKNOWN
from demandlens.operators.panels import FEATURE, TARGET
from demandlens.session import spread

MODES = ("level", "pct")


def _features(panels: DataFrame) -> DataFrame:
    return panels.filter(F.col("role") == FEATURE).select(
        "market_id", "series", "date", F.col("level").alias("f_level"), F.col("pct").alias("f_pct")
    )


def _targets(panels: DataFrame) -> DataFrame:
    return panels.filter(F.col("role") == TARGET).select(
        "market_id", F.col("series").alias("target"), "date", F.col("level").alias("t_level"), F.col("pct").alias("t_pct")
    )


def with_category(df: DataFrame, categories: DataFrame, col: str = "series") -> DataFrame:
    """Attach ``category`` by series id; a series missing from the map is 'Unknown'."""
    cats = categories.select(F.col("series").alias(col), F.col("category").alias("_c"))
    return df.join(cats, col, "left").withColumn("category", F.coalesce("_c", F.lit(UNKNOWN))).drop("_c")


def target_correlations(panels: DataFrame, categories: DataFrame) -> DataFrame:
    """Pearson r of every feature with every target per market, for levels and percent."""
    pairs = _features(panels).join(_targets(panels), ["market_id", "date"])
    agg = pairs.groupBy("market_id", "target", "series").agg(
        pair_count("t_level", "f_level").alias("n_level"),
        safe_corr("t_level", "f_level").alias("r_level"),
        pair_count("t_pct", "f_pct").alias("n_pct"),
        safe_corr("t_pct", "f_pct").alias("r_pct"),
    )
    long = agg.select(
        "market_id",
        "target",
        "series",
        F.inline(
            F.array(
                F.struct(F.lit("level").alias("mode"), F.col("n_level").alias("n_pairs"), F.col("r_level").alias("r")),
                F.struct(F.lit("pct").alias("mode"), F.col("n_pct").alias("n_pairs"), F.col("r_pct").alias("r")),
            )
        ),
    )
    return with_category(long, categories).select(
        "market_id", "target", "series", "mode", "category", F.col("n_pairs").cast("long"), "r"
    )


def ranked_sides(df: DataFrame, by: list[str], score: str, name: str, k: int) -> DataFrame:
    """The k highest ('high') and k lowest ('low') rows by signed ``score`` per group.

    Ties go to the smaller ``name``. The rank filter is planned as a window group limit,
    which trims each group before the window's sort.
    """
    hi = Window.partitionBy(*by).orderBy(F.col(score).desc(), F.col(name).asc())
    lo = Window.partitionBy(*by).orderBy(F.col(score).asc(), F.col(name).asc())
    high = df.withColumn("rank", F.row_number().over(hi)).filter(F.col("rank") <= k).withColumn("side", F.lit("high"))
    low = df.withColumn("rank", F.row_number().over(lo)).filter(F.col("rank") <= k).withColumn("side", F.lit("low"))
    return high.unionByName(low).withColumn("rank", F.col("rank").cast("int"))


def top_correlations(corr: DataFrame, k: int = 10) -> DataFrame:
    """The k most positively and k most negatively correlated series per target and mode."""
    rows = corr.filter(F.col("r").isNotNull()).select("market_id", "target", "mode", "series", "r")
    return ranked_sides(rows, ["market_id", "target", "mode"], "r", "series", k).select(
        "market_id", "target", "mode", "side", "rank", "series", "r"
    )


def feature_shortlist(corr: DataFrame, head: int = 15, tail: int = 5) -> DataFrame:
    """Distinct series within the first ``head`` by r or the last ``tail`` for any target."""
    rows = corr.filter((F.col("mode") == "level") & F.col("r").isNotNull())
    hi = Window.partitionBy("market_id", "target").orderBy(F.col("r").desc(), F.col("series").asc())
    lo = Window.partitionBy("market_id", "target").orderBy(F.col("r").asc(), F.col("series").asc())
    a = rows.withColumn("_k", F.row_number().over(hi)).filter(F.col("_k") <= head).select("market_id", "series")
    b = rows.withColumn("_k", F.row_number().over(lo)).filter(F.col("_k") <= tail).select("market_id", "series")
    return a.union(b).distinct()


_MATRIX_SCHEMA = T.StructType(
    [
        T.StructField("market_id", T.LongType()),
        T.StructField("a", T.StringType()),
        T.StructField("b", T.StringType()),
        T.StructField("n_pairs", T.LongType()),
        T.StructField("r", T.DoubleType()),
    ]
)


def _pairwise_matrix(pdf: pd.DataFrame) -> pd.DataFrame:
    """Pairwise-complete Pearson r among the columns of one market's wide matrix."""
    wide = pdf.pivot(index="date", columns="member", values="level")
    names = sorted(pdf["member"].unique())
    wide = wide.reindex(columns=names)
    x = wide.to_numpy(dtype=float)
    m = ~np.isnan(x)
    n = m.T.astype(float) @ m
    r = np.full(n.shape, np.nan)
    for i in range(len(names)):
        both = m[:, [i]] & m
        mine, other = np.where(both, x[:, [i]], np.nan), np.where(both, x, np.nan)
        use = n[i] > 1
        use[use] = (np.nanmin(mine[:, use], 0) < np.nanmax(mine[:, use], 0)) & (np.nanmin(other[:, use], 0) < np.nanmax(other[:, use], 0))
        # Centred and scaled over the dates of each pair, so neither offsets nor tiny values matter.
        a, b = (v[:, use] - np.nanmean(v[:, use], 0) for v in (mine, other))
        a, b = (v / np.nanmax(np.abs(v), 0) for v in (a, b))
        r[i, use] = np.clip(np.nansum(a * b, 0) / np.sqrt(np.nansum(a * a, 0) * np.nansum(b * b, 0)), -1, 1)
    iu = np.triu_indices(len(names), k=1)
    out = pd.DataFrame(
        {
            "market_id": pdf["market_id"].iloc[0],
            "a": np.array(names, dtype=object)[iu[0]],
            "b": np.array(names, dtype=object)[iu[1]],
            "n_pairs": n[iu].astype("int64"),
            "r": r[iu],
        }
    )
    return out.astype({"market_id": "int64"}).replace({np.nan: None})


def correlation_matrix(panels: DataFrame, shortlist: DataFrame) -> DataFrame:
    """Pairwise r among shortlisted features and all targets, ``a < b``, per market.

    Each market's member set is bounded by the shortlist (at most 20 per target plus
    the targets), so one market's matrix is one small group: dates by members. The
    pair statistics come from matrix products inside the group rather than from a
    self-join that would emit every pair on every date.
    """
    feats = panels.filter(F.col("role") == FEATURE).join(shortlist, ["market_id", "series"], "left_semi")
    tgts = panels.filter(F.col("role") == TARGET)
    members = feats.unionByName(tgts).select("market_id", F.col("series").alias("member"), "date", "level")
    return spread(members, "market_id").groupBy("market_id").applyInPandas(_pairwise_matrix, _MATRIX_SCHEMA)


_ROLLING_SCHEMA = T.StructType(
    [
        T.StructField("market_id", T.LongType()),
        T.StructField("target", T.StringType()),
        T.StructField("series", T.StringType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("r", T.DoubleType()),
    ]
)


def _rolling_r(window: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        order = np.argsort(pdf["day"].to_numpy(), kind="stable")
        day = pdf["day"].to_numpy()[order]
        y = pdf["t_level"].to_numpy(dtype=float)[order]
        x = pdf["f_level"].to_numpy(dtype=float)[order]
        r = np.full(y.size, np.nan)
        if y.size >= window:
            xs = np.lib.stride_tricks.sliding_window_view(x, window)
            ys = np.lib.stride_tricks.sliding_window_view(y, window)
            # A full window has every pair present; a constant side has max == min exactly.
            ok = ~(np.isnan(xs).any(axis=1) | np.isnan(ys).any(axis=1))
            ok &= (xs.max(axis=1) > xs.min(axis=1)) & (ys.max(axis=1) > ys.min(axis=1))
            xc = xs[ok] - xs[ok].mean(axis=1, keepdims=True)
            yc = ys[ok] - ys[ok].mean(axis=1, keepdims=True)
            sxx, syy = np.einsum("ij,ij->i", xc, xc), np.einsum("ij,ij->i", yc, yc)
            with np.errstate(invalid="ignore", divide="ignore"):
                rr = np.einsum("ij,ij->i", xc, yc) / np.sqrt(sxx * syy)
            tail = r[window - 1 :]
            tail[ok] = np.where(sxx * syy > 0, np.clip(rr, -1.0, 1.0), np.nan)
        head = pdf.iloc[0]
        return pd.DataFrame(
            {"market_id": head["market_id"], "target": head["target"], "series": head["series"], "day": day, "r": r}
        )

    return run


def rolling_correlation(panels: DataFrame, window: int = 72) -> DataFrame:
    """Trailing-window r of each feature with each target on the target's grid dates.

    r is null unless the window holds ``window`` dates, all with both values present,
    and neither side is constant in it.

    One group is one (market, target, series) history, so a group holds at most the
    months of the span whatever the data volume. Inside it every window is summed
    directly (centred, two-pass), which is exact where Spark's sliding frames would
    re-aggregate all ``window`` rows for each output row. Dates travel as day numbers.
    """
    keys = ["market_id", "target", "series"]
    tg = _targets(panels).select("market_id", "target", "date", "t_level")
    fs = panels.filter(F.col("role") == FEATURE).select("market_id", "series").distinct()
    rows = tg.join(fs, "market_id").join(
        _features(panels).select("market_id", "series", "date", "f_level"), ["market_id", "series", "date"], "left"
    )
    r = (
        spread(rows.select(*keys, F.unix_date("date").alias("day"), "t_level", "f_level"), *keys)
        .groupBy(*keys)
        .applyInPandas(_rolling_r(window), _ROLLING_SCHEMA)
    )
    return r.select(*keys, F.date_from_unix_date("day").alias("date"), "r")


def correlation_stability(rolling: DataFrame, corr: DataFrame) -> DataFrame:
    """Spread of rolling r per series and target against the overall level r."""
    stats = rolling.groupBy("market_id", "target", "series").agg(
        F.max("r").alias("max_r"), F.min("r").alias("min_r"), F.stddev_samp("r").alias("std_r")
    )
    overall = corr.filter(F.col("mode") == "level").select(
        "market_id", "target", "series", "category", F.col("r").alias("overall_r")
    )
    j = overall.join(stats, ["market_id", "target", "series"], "left")
    return j.select(
        "market_id",
        "target",
        "series",
        "category",
        "overall_r",
        "max_r",
        "min_r",
        "std_r",
        F.when(F.col("overall_r") != 0, F.col("std_r") / F.abs("overall_r")).alias("volatility"),
    )


def correlation_evolution(rolling: DataFrame, top: DataFrame) -> DataFrame:
    """Rolling r of the top and bottom series; ``complete`` marks dates on which all have one.

    ``top`` is ``top_correlations`` (level mode) with the chosen k; a series on both
    sides is listed on both.
    """
    chosen = top.filter(F.col("mode") == "level").select("market_id", "target", "side", "series")
    distinct = chosen.select("market_id", "target", "series").distinct()
    n_chosen = distinct.groupBy("market_id", "target").agg(F.count(F.lit(1)).alias("n"))
    r = rolling.filter(F.col("r").isNotNull()).join(distinct, ["market_id", "target", "series"], "left_semi")
    on_date = F.count("r").over(Window.partitionBy("market_id", "target", "date"))
    r = r.withColumn("n_r", on_date).join(n_chosen, ["market_id", "target"])
    return chosen.join(r, ["market_id", "target", "series"]).select(
        "market_id", "target", "side", "series", "date", "r", (F.col("n_r") == F.col("n")).alias("complete")
    )


def _lagged_pairs(panels: DataFrame, max_lag: int) -> DataFrame:
    """Target pct ``y`` with each feature's pct ``x`` of 0..max_lag feature-grid rows earlier.

    A date's lags travel as one row and are laid out after the join, so that the join sorts
    and ships each feature value once.
    """
    w = Window.partitionBy("market_id", "series").orderBy("date")
    lags = F.array(F.col("f_pct"), *[F.lag("f_pct", k).over(w) for k in range(1, max_lag + 1)])
    x = _features(panels).select("market_id", "series", "date", lags.alias("_x"))
    y = _targets(panels).select("market_id", "target", "date", F.col("t_pct").alias("y")).filter(F.col("y").isNotNull())
    return (
        x.join(y, ["market_id", "date"])
        .select("market_id", "target", "series", "date", "y", F.posexplode("_x").alias("lag", "x"))
        .filter(F.col("x").isNotNull())
    )


def cross_correlation(panels: DataFrame, max_lag: int = 12, min_pairs: int = 11) -> DataFrame:
    """r of feature pct k grid rows earlier with target pct, k = 0..max_lag.

    One equi-join on (market, date) and one aggregate cover all lags; r is 0 below
    ``min_pairs`` pairs.
    """
    agg = _lagged_pairs(panels, max_lag).groupBy("market_id", "target", "series", "lag").agg(
        F.count(F.lit(1)).alias("n_pairs"), safe_corr("y", "x").alias("r")
    )
    every = (
        panels.filter(F.col("role") == FEATURE).select("market_id", "series").distinct()
        .join(_targets(panels).select("market_id", "target").distinct(), "market_id")
        .select("market_id", "target", "series", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag"))
    )
    out = every.join(agg, ["market_id", "target", "series", "lag"], "left")
    n = F.coalesce(F.col("n_pairs"), F.lit(0))
    return out.select(
        "market_id",
        "target",
        "series",
        F.col("lag").cast("int"),
        n.cast("long").alias("n_pairs"),
        F.when(n < min_pairs, F.lit(0.0)).otherwise(F.col("r")).alias("r"),
    )


def leading_indicators(xcorr: DataFrame, categories: DataFrame) -> DataFrame:
    """Per series, the lag with the largest abs(r) (ties to the smaller lag) and a ranking."""
    best = (
        xcorr.filter(F.col("r").isNotNull())
        .groupBy("market_id", "target", "series")
        .agg(F.max_by(F.struct("lag", "r"), F.struct(F.abs("r"), -F.col("lag"))).alias("b"))
        .select(
            "market_id",
            "target",
            "series",
            F.col("b.lag").cast("int").alias("best_lag"),
            F.col("b.r").alias("max_r"),
            F.abs(F.col("b.r")).alias("abs_r"),
        )
    )
    w = Window.partitionBy("market_id", "target").orderBy(F.col("abs_r").desc(), F.col("series").asc())
    ranked = best.withColumn("rank", F.row_number().over(w).cast("int"))
    return with_category(ranked, categories).select(
        "market_id", "target", "series", "category", "best_lag", "max_r", "abs_r", "rank"
    )


def pair_fit(panels: DataFrame, lag: int = 0) -> DataFrame:
    """Points, r, slope and intercept of target pct on feature pct ``lag`` rows earlier.

    All but the count are null with fewer than two points or a constant feature; r is also
    null for a constant target, whose slope is 0.
    """
    agg = _lagged_pairs(panels, lag).filter(F.col("lag") == lag).groupBy("market_id", "target", "series").agg(
        F.count(F.lit(1)).alias("n"),
        safe_corr("y", "x").alias("r"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        (F.min("x") < F.max("x")).alias("x_moves"),
        (F.min("y") < F.max("y")).alias("y_moves"),
    )
    every = (
        panels.filter(F.col("role") == FEATURE).select("market_id", "series").distinct()
        .join(_targets(panels).select("market_id", "target").distinct(), "market_id")
    )
    out = every.join(agg, ["market_id", "target", "series"], "left")
    slope = F.when(F.col("x_moves"), F.when(F.col("y_moves"), F.try_divide("sxy", "sxx")).otherwise(F.lit(0.0)))
    return out.select(
        "market_id",
        "target",
        "series",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_points"),
        F.when(F.col("x_moves") & F.col("y_moves"), F.col("r")).alias("r"),
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
    )


def driver_ranking(leading: DataFrame, names: DataFrame) -> DataFrame:
    """Rank indicators per target by their mean abs(r) over all markets.

    ``leading`` is ``leading_indicators``; ``names`` (series, series_name) tells which series
    of different markets are the same indicator. A series without a name is one of its own.
    """
    named = leading.join(names, "series", "left").withColumn("driver", F.coalesce("series_name", "series"))
    drivers = named.groupBy("target", "driver").agg(
        F.count_distinct("market_id").alias("n_markets"),
        F.count_if(F.col("max_r") > 0).alias("n_positive"),
        F.avg("abs_r").alias("mean_abs_r"),
        F.median("best_lag").alias("median_lag"),
    )
    w = Window.partitionBy("target").orderBy(F.col("mean_abs_r").desc(), F.col("driver").asc())
    return drivers.withColumn("rank", F.row_number().over(w).cast("int"))


def category_evolution(rolling: DataFrame, panels: DataFrame, categories: DataFrame) -> DataFrame:
    """How closely each category's series move with a target, per date with any rolling r."""
    features = panels.filter(F.col("role") == FEATURE).select("market_id", "series").distinct()
    sizes = with_category(features, categories).groupBy("market_id", "category").agg(F.count("*").alias("n_series"))
    keys = ["market_id", "target", "category", "date"]
    defined = with_category(rolling.filter(F.col("r").isNotNull()), categories).groupBy(*keys).agg(
        F.count("*").alias("n_defined"), F.avg("r").alias("mean_r"), F.min("r").alias("min_r"), F.max("r").alias("max_r"),
        F.min_by("series", F.struct(-F.abs("r"), "series")).alias("strongest"),
    )
    return defined.join(sizes, ["market_id", "category"]).select(
        *keys, "n_series", "n_defined", "mean_r", "min_r", "max_r", "strongest"
    )
