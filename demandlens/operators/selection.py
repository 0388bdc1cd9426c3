"""Time-ordered validation, family choice, tuning, ensembles and prediction calendars."""

from __future__ import annotations

import itertools
import json
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlens.operators.backtest import regression_metrics
from demandlens.operators.design import LABEL, design_columns, expanding_folds, holdout_split
from demandlens.operators.learners import predict_trees
from demandlens.operators.models import (
    DEFAULT_PARAMS, FAMILIES, fit_chosen, fit_groups, fit_models, predict, predictions, save_store, with_split,
)
from demandlens.session import materialize, spread

BOOSTED = ("gbt", "sampled_gbt")
SIDE_BY_SIDE = ("rate", "subsample")  # parameters in which boosted models that grow together may differ
FAMILY_ORDER = {f: i for i, f in enumerate(FAMILIES)}

# Candidate grids per family; tree depth None means unlimited.
DEFAULT_GRIDS: dict[str, dict[str, list]] = {
    "elastic_net": {"alpha": [0.001, 0.01, 0.1, 0.5, 1.0], "l1_ratio": [0.1, 0.3, 0.5, 0.7, 0.9]},
    "random_forest": {"n_trees": [50, 100, 200], "max_depth": [None, 10, 20, 30], "min_split": [2, 5, 10], "min_leaf": [1, 2, 4]},
    "gbt": {"n_trees": [50, 100, 200], "rate": [0.01, 0.05, 0.1], "max_depth": [3, 5, 7], "subsample": [0.8, 1.0]},
    "sampled_gbt": {
        "n_trees": [50, 100, 200], "rate": [0.01, 0.05, 0.1], "max_depth": [3, 5, 7], "subsample": [0.8, 1.0],
        "feature_fraction": [0.8, 1.0],
    },
}


def cv_metrics(store_preds: DataFrame) -> DataFrame:
    """n, RMSE, MAE and R² per (market, target, model, fold, role) from fold predictions."""
    m = regression_metrics(store_preds, ["market_id", "target", "model", "fold", "role"], "label", "prediction")
    return m.select("market_id", "target", "model", "fold", "role", "n", "rmse", "mae", "r2")


def cv_summary(folds: DataFrame) -> DataFrame:
    """Mean RMSE, population std of RMSE, mean MAE and R² over folds; marks the best family.

    The best family has the highest mean test R² per (market, target); ties go to the
    earlier family in the fixed family order.
    """
    s = folds.groupBy("market_id", "target", "model", "role").agg(
        F.avg("rmse").alias("rmse_mean"), F.stddev_pop("rmse").alias("rmse_std"),
        F.avg("mae").alias("mae_mean"), F.avg("r2").alias("r2_mean"),
    )
    order = F.create_map(*itertools.chain.from_iterable((F.lit(k), F.lit(v)) for k, v in FAMILY_ORDER.items()))
    test = s.filter((F.col("role") == "test") & F.col("r2_mean").isNotNull())
    best = test.groupBy("market_id", "target").agg(
        F.max_by("model", F.struct(F.col("r2_mean"), -order[F.col("model")])).alias("_best")
    )
    return s.join(best, ["market_id", "target"], "left").select(
        "market_id", "target", "model", "role", "rmse_mean", "rmse_std", "mae_mean", "r2_mean",
        ((F.col("role") == "test") & (F.col("model") == F.col("_best"))).alias("best"),
    ).fillna({"best": False})


def tuned_family(best_family: str) -> str:
    """A linear winner is tuned as an elastic net."""
    return "elastic_net" if best_family == "ols" else best_family


def candidates(grid: dict[str, list]) -> list[dict]:
    keys = sorted(grid)
    return [dict(zip(keys, vals)) for vals in itertools.product(*(grid[k] for k in keys))]


def shared_fits(family: str, grid: dict[str, list]) -> list[list[tuple[int, dict]]]:
    """The grid's (candidate id, parameters), grouped by what one fit can answer.

    With one seed, a smaller ensemble is the start of a larger one. A forest that tries
    every column at each split also holds all its shallower trees. Boosted models that try
    every column and differ in rate and row sampling alone grow side by side.
    """
    free = {"n_trees"} if "n_trees" in DEFAULT_PARAMS[family] else set()
    if family == "random_forest" and set(grid.get("feature_fraction", [1.0])) == {1.0}:
        free |= {"max_depth", "min_split"}
    fits: dict[str, list[tuple[int, dict]]] = {}
    for i, params in enumerate(candidates(grid)):
        every = family in BOOSTED and {**DEFAULT_PARAMS[family], **params}["feature_fraction"] == 1.0
        shared = free.union(SIDE_BY_SIDE if every else ())
        fits.setdefault(json.dumps({k: v for k, v in params.items() if k not in shared}), []).append((i, params))
    return list(fits.values())


def candidate_predictions(family: str, params: list[dict], x: np.ndarray, y: np.ndarray, x_new: np.ndarray) -> list[np.ndarray]:
    """Predictions for ``x_new`` of candidates that ``shared_fits`` put together, from one fit."""
    return [found for found, in fold_predictions(family, params, x, y, np.ones((1, y.size), dtype=bool), [x_new])]


def fold_predictions(
    family: str, params: list[dict], x: np.ndarray, y: np.ndarray, train: np.ndarray, x_new: list[np.ndarray]
) -> list[list[np.ndarray]]:
    """For each candidate of one shared fit and each line of ``train`` (which rows to use), predictions for its part of ``x_new``."""
    whole = [{**DEFAULT_PARAMS[family], **p} for p in params]
    if "n_trees" not in whole[0]:
        return [[predict(m, new) for m, new in zip(fit_models(family, x, y, train, p), x_new)] for p in whole]
    loosest = {**whole[0], "n_trees": max(p["n_trees"] for p in whole)}
    limited = family == "random_forest" and loosest["feature_fraction"] == 1.0
    if limited:
        depths = [p["max_depth"] for p in whole]
        loosest |= {"max_depth": None if None in depths else max(depths), "min_split": min(p["min_split"] for p in whole)}
    own = [tuple(p[c] for c in SIDE_BY_SIDE) if family in BOOSTED else () for p in whole]
    kinds = list(dict.fromkeys(own))
    if family in BOOSTED:
        loosest |= {c: np.repeat([k[i] for k in kinds], len(train)) for i, c in enumerate(SIDE_BY_SIDE)}
    lines = np.tile(train, (len(kinds), 1))
    if family in BOOSTED and loosest["feature_fraction"] < 1.0:
        # Models that grow together share the drawing of columns, so these grow alone.
        models = [fit_models(family, x, y, line[None], {**loosest, **dict(zip(SIDE_BY_SIDE, kinds[0]))})[0] for line in lines]
    else:
        models = fit_models(family, x, y, lines, loosest)
    outputs: dict[tuple, list[np.ndarray]] = {}
    found = []
    for p, kind in zip(whole, own):
        first = kinds.index(kind) * len(train)
        mine = models[first : first + len(train)]
        limits = (p["max_depth"], p["min_split"]) if limited else ()
        if (kind, limits) not in outputs:
            outputs[kind, limits] = [predict_trees(m.trees, new, *limits) for m, new in zip(mine, x_new)]
        found.append([m.combine(out[: p["n_trees"]]) for m, out in zip(mine, outputs[kind, limits])])
    return found


def _fold_errors(pdf: pd.DataFrame) -> pd.DataFrame:
    """Mean squared test error of each candidate of one shared fit on each fold."""
    pdf = pdf.sort_values("date")
    family, group = pdf["family"].iloc[0], json.loads(pdf["candidates"].iloc[0])
    x, y = np.stack(pdf["x"].to_numpy()), pdf["label"].to_numpy()
    roles = pd.DataFrame([{f["fold"]: f["role"] for f in folds} for folds in pdf["folds"]]).sort_index(axis=1)
    train, test = (roles == "train").to_numpy().T, (roles == "test").to_numpy().T
    predicted = fold_predictions(family, [p for _, p in group], x, y, train, [x[rows] for rows in test])
    return pd.DataFrame([
        (pdf["market_id"].iloc[0], pdf["target"].iloc[0], fold, i, float(np.mean((p - y[rows]) ** 2)))
        for (i, _), found in zip(group, predicted) for fold, rows, p in zip(roles.columns, test, found)
    ], columns=["market_id", "target", "fold", "candidate", "mse"])


def score_grid(rows: DataFrame, best: DataFrame, grids: dict[str, dict[str, list]] | None = None, n_splits: int = 5) -> DataFrame:
    """Mean error of every candidate of each design's family over folds of its train rows.

    Returns market_id, target, family, candidate, params, cv_mse and selected (the lowest
    error, ties to the lower id). A design too short for folds has null errors and none
    selected. Each (design, shared fit) is a group of its own, so a grid spreads over the
    cluster; its folds come together. Store the result before using it twice.
    """
    grids = grids or DEFAULT_GRIDS
    spark, keys = rows.sparkSession, ["market_id", "target"]
    family = F.when(F.col("family") == "ols", F.lit("elastic_net")).otherwise(F.col("family"))
    best = best.select(*keys, family.alias("family"))
    known = F.col("family").isin(list(grids))
    best = best.filter(F.when(known, F.lit(True)).otherwise(F.raise_error(F.concat(F.lit("no parameter grid for model family "), F.col("family")))))
    fits = spark.createDataFrame(
        [(f, i, json.dumps(group)) for f, grid in grids.items() for i, group in enumerate(shared_fits(f, grid))],
        "family string, fit int, candidates string",
    )
    column = F.when(F.col("name") != LABEL, F.struct("name", "value"))
    dense = rows.filter(F.col("role") == "train").groupBy(*keys, "date").agg(
        F.max(F.when(F.col("name") == LABEL, F.col("value"))).alias("label"),
        F.transform(F.sort_array(F.collect_list(column)), lambda c: c["value"]).alias("x"),
    )
    folds = expanding_folds(dense.select(*keys, "date"), n_splits).groupBy(*keys, "date").agg(
        F.collect_list(F.struct("fold", "role")).alias("folds")
    )
    jobs = dense.join(folds, [*keys, "date"]).join(best, keys).join(F.broadcast(fits), "family")
    groups = [*keys, "fit"]
    errors = spread(jobs, *groups).groupBy(*groups).applyInPandas(
        _fold_errors, "market_id long, target string, fold int, candidate int, mse double"
    )
    # Summed in the order of the folds, so that equal candidates tie exactly.
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("fold", "mse"))), lambda e: e["mse"])
    mean = F.aggregate(in_order, F.lit(0.0), lambda a, e: a + e) / F.count("*")
    errors = errors.groupBy(*keys, "candidate").agg(mean.alias("cv_mse"))
    scored = best.join(F.broadcast(candidate_table(spark, grids)), "family").join(errors, [*keys, "candidate"], "left")
    w = Window.partitionBy(*keys).orderBy(F.col("cv_mse").asc_nulls_last(), F.col("candidate").asc())
    first = (F.row_number().over(w) == 1) & F.col("cv_mse").isNotNull()
    return scored.select(*keys, "family", "candidate", "params", "cv_mse", first.alias("selected"))


def fit_selected(rows: DataFrame, scores: DataFrame) -> DataFrame:
    """A model store with each design's selected candidate, fitted on all its train rows."""
    return fit_chosen(rows, scores.filter("selected").select("market_id", "target", "family", "params"))


def with_holdout(scores: DataFrame, tuned: DataFrame) -> DataFrame:
    """``scores`` with the holdout error of the selected candidates, from their stored models."""
    test = predictions(tuned).filter(F.col("role") == "test")
    m = regression_metrics(test, ["market_id", "target"], "label", "prediction").select(
        "market_id", "target", F.lit(True).alias("selected"), F.col("rmse").alias("holdout_rmse"), F.col("r2").alias("holdout_r2")
    )
    return scores.join(m, ["market_id", "target", "selected"], "left").select(*scores.columns, "holdout_rmse", "holdout_r2")


def candidate_table(spark, grids: dict[str, dict[str, list]]) -> DataFrame:
    """One row per (family, candidate id, parameters as JSON); a small, fixed-size table."""
    rows = [(fam, ci, json.dumps(c, sort_keys=True)) for fam, grid in grids.items() for ci, c in enumerate(candidates(grid))]
    return spark.createDataFrame(rows, "family string, candidate int, params string")


def grid_search(rows: DataFrame, best: DataFrame, grids: dict[str, dict[str, list]] | None = None, n_splits: int = 5) -> DataFrame:
    """Tune each design's best family over its grid on expanding folds of its train rows.

    ``rows`` is the design with its holdout split as ``role``; ``best`` is (market_id,
    target, family), a linear winner being tuned as an elastic net. The selected candidate
    is refit on all train rows and scored on the holdout. Columns are used unscaled. An
    unknown family is an error.
    """
    scores = materialize(score_grid(rows, best, grids, n_splits))
    return with_holdout(scores, save_store(fit_selected(rows, scores)))


def with_tuned(preds: DataFrame, tuned: DataFrame) -> DataFrame:
    """Members' predictions, with those of each design's tuned family from its tuned model."""
    own = predictions(tuned)
    replaced = own.select("market_id", "target", "model").distinct()
    return preds.join(replaced, ["market_id", "target", "model"], "left_anti").unionByName(own)


def ensemble(preds: DataFrame, members: list[str]) -> DataFrame:
    """Equal-weight mean of member predictions on the test split, with a member count check."""
    t = preds.filter((F.col("role") == "test") & F.col("model").isin(members))
    e = t.groupBy("market_id", "target", "date").agg(
        F.first("label").alias("label"), F.avg("prediction").alias("prediction"), F.count(F.lit(1)).cast("int").alias("n_members")
    )
    msg = F.concat(F.lit("ensemble member missing for market_id="), F.col("market_id").cast("string"), F.lit(", target="), F.col("target"))
    return e.filter(F.when(F.col("n_members") != len(members), F.raise_error(msg)).otherwise(F.lit(True)))


def ensemble_metrics(preds: DataFrame, ens: DataFrame, members: list[str]) -> DataFrame:
    """Holdout error of each member and of the ensemble."""
    m = preds.filter((F.col("role") == "test") & F.col("model").isin(members)).select(
        "market_id", "target", "model", "date", "label", "prediction"
    )
    e = ens.select("market_id", "target", F.lit("ensemble").alias("model"), "date", "label", "prediction")
    return regression_metrics(m.unionByName(e), ["market_id", "target", "model"], "label", "prediction")


def prediction_calendar(preds: DataFrame, start: str | None = None) -> DataFrame:
    """Every model's predictions on a full monthly calendar from start to the last design date."""
    span = preds.groupBy("market_id", "target", "model").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    lo = F.col("lo") if start is None else F.to_date(F.lit(start))
    cal = span.select(
        "market_id", "target", "model",
        F.explode(F.when(lo <= F.col("hi"), F.sequence(lo, F.greatest(lo, F.col("hi")), F.expr("INTERVAL 1 MONTH")))).alias("date"),
    )
    p = preds.select("market_id", "target", "model", "date", F.col("role").alias("split"), "prediction")
    return cal.join(p, ["market_id", "target", "model", "date"], "left").select(
        "market_id", "target", "model", "date", "split", "prediction"
    )


def compare_designs(designs: dict[str, DataFrame], families: tuple[str, ...] = ("ols", "elastic_net")) -> DataFrame:
    """Holdout error of linear models on several designs with the same rows, by the design's name.

    Returns market_id, target, features (the name), model, n_columns, n, rmse, mae and r2.
    """
    found = []
    for name, design in designs.items():
        rows = with_split(design, holdout_split(design))
        preds = predictions(save_store(fit_groups(rows, [(f, f, {}) for f in families], True, False))).filter(F.col("role") == "test")
        columns = design_columns(design).groupBy("market_id", "target").agg(F.count("*").alias("n_columns"))
        errors = regression_metrics(preds, ["market_id", "target", "model"], "label", "prediction").join(columns, ["market_id", "target"])
        found.append(errors.select("market_id", "target", F.lit(name).alias("features"), "model", "n_columns", "n", "rmse", "mae", "r2"))
    return reduce(DataFrame.unionByName, found)
