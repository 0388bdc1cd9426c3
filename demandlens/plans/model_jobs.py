"""Modelling jobs: design, splits, fits, validation, tuning, ensembles and scenarios.

Fits are stored once per job in a model store under the checkpoint folder and every
report is computed from the stored predictions, terms and tree nodes.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.operators import backtest as B
from demandlens.operators import correlation as C
from demandlens.operators import design as D
from demandlens.operators import gaps as G
from demandlens.operators import horizon as H
from demandlens.operators import models as M
from demandlens.operators import pooled as P
from demandlens.operators import pooled_trees as T
from demandlens.operators import scenario as S
from demandlens.operators import selection as V
from demandlens.operators import transform as X
from demandlens.plans.inputs import Inputs
from demandlens.session import materialize, work_dir
from demandlens.sources.report_set import write_reports

MODE = "pct"
TREE_MEMBERS = ["random_forest", "gbt", "sampled_gbt"]
ENSEMBLE_MEMBERS = ["elastic_net", "random_forest", "gbt", "sampled_gbt"]


def _design(i: Inputs, mode: str = MODE) -> DataFrame:
    return materialize(D.design_matrix(X.median_imputed_panel(i.panels, mode), i.panels, mode))


def _split_rows(i: Inputs, mode: str = MODE) -> tuple[DataFrame, DataFrame]:
    d = _design(i, mode)
    return d, M.with_split(d, D.holdout_split(d))


def _fams(names: list[str]) -> list[tuple[str, str, dict]]:
    return [(n, n, {}) for n in names]


def design_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Features, lags, target lags and seasonal dummies per market and target (growth)."""
    return _design(Inputs(spark, root))


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """The last twelve design dates as test, the rest as train."""
    return D.holdout_split(_design(Inputs(spark, root)))


def expanding_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five expanding validation folds over design dates."""
    return D.expanding_folds(D.design_dates(_design(Inputs(spark, root))))


def _linear_fit(spark: SparkSession, root: str, family: str) -> DataFrame:
    _, rows = _split_rows(Inputs(spark, root))
    store = M.save_store(M.fit_groups(rows, _fams([family]), standardize=True))
    return M.linear_terms(store).select("market_id", "target", "term", "coef")


def fit_ols(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares coefficients on standardized design columns (saved per design)."""
    return _linear_fit(spark, root, "ols")


def fit_elastic_net(spark: SparkSession, root: str) -> DataFrame:
    """Elastic-net coefficients (α = 1, ρ = 0.5) on standardized design columns."""
    return _linear_fit(spark, root, "elastic_net")


def _tree_store(spark: SparkSession, root: str, families: list[str]) -> DataFrame:
    _, rows = _split_rows(Inputs(spark, root))
    return M.save_store(M.fit_groups(rows, _fams(families), standardize=False))


def fit_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Random-forest predictions for every design date, with split and label."""
    p = M.predictions(_tree_store(spark, root, ["random_forest"]))
    return p.select("market_id", "target", "date", F.col("role").alias("split"), "label", "prediction")


def fit_gradient_boosting(spark: SparkSession, root: str) -> DataFrame:
    """Boosted-tree predictions ('gbt' and the sampled variant) for every design date."""
    p = M.predictions(_tree_store(spark, root, ["gbt", "sampled_gbt"]))
    return p.select("market_id", "target", "model", "date", F.col("role").alias("split"), "label", "prediction")


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Impurity-based importance of every design column in each tree model."""
    i = Inputs(spark, root)
    d, rows = _split_rows(i)
    store = M.save_store(M.fit_groups(rows, _fams(TREE_MEMBERS), standardize=False))
    return M.feature_importance(store, D.design_columns(d))


def _cv(i: Inputs) -> DataFrame:
    return _validation(_design(i))


def _validation(d: DataFrame) -> DataFrame:
    folds = D.expanding_folds(D.design_dates(d))
    rows = d.join(folds, ["market_id", "target", "date"])
    store = M.save_store(M.fit_groups(rows, _fams(list(M.FAMILIES)), standardize=True, keep_models=False, by_fold=True))
    return V.cv_metrics(M.predictions(store))


def cross_validate(spark: SparkSession, root: str) -> DataFrame:
    """Train and test error of every family on each expanding fold."""
    return _cv(Inputs(spark, root))


def cv_summary(spark: SparkSession, root: str) -> DataFrame:
    """Fold-averaged error per family and the best family per design."""
    return V.cv_summary(_cv(Inputs(spark, root)))


def grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Tune the best family's parameters on expanding folds of the train rows."""
    i = Inputs(spark, root)
    summary = V.cv_summary(_cv(i))
    best = summary.filter("best").select("market_id", "target", F.col("model").alias("family"))
    _, rows = _split_rows(i)
    return V.grid_search(rows, best)


def _members(i: Inputs) -> DataFrame:
    _, rows = _split_rows(i)
    return M.predictions(M.save_store(M.fit_groups(rows, _fams(ENSEMBLE_MEMBERS), standardize=False)))


def ensemble_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Equal-weight mean of the four members' holdout predictions."""
    return V.ensemble(_members(Inputs(spark, root)), ENSEMBLE_MEMBERS)


def ensemble_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Holdout error of the ensemble and each member."""
    p = _members(Inputs(spark, root))
    return V.ensemble_metrics(p, V.ensemble(p, ENSEMBLE_MEMBERS), ENSEMBLE_MEMBERS)


def prediction_calendar(spark: SparkSession, root: str) -> DataFrame:
    """OLS and tree predictions on a full monthly calendar with a split marker."""
    _, rows = _split_rows(Inputs(spark, root))
    store = M.save_store(M.fit_groups(rows, _fams(["ols", *TREE_MEMBERS]), standardize=True, keep_models=False))
    return V.prediction_calendar(M.predictions(store))


def horizon_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Every target 1 to 12 months past its last known month; models and forecasts are stored."""
    return H.forecasts(M.save_table(H.fit_horizons(_design(Inputs(spark, root), "level")), "forecasts"))


def horizon_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The error of forecasts made 1 to 12 months ahead of each target's last twelve months."""
    return H.backtest_errors(M.save_table(H.backtest(_design(Inputs(spark, root), "level")), "past_forecasts"))


def model_store(spark: SparkSession, root: str) -> DataFrame:
    """Predictions, linear terms and tree nodes of the default models of every design."""
    _, rows = _split_rows(Inputs(spark, root))
    linear = M.save_store(M.fit_groups(rows, _fams(["ols", "elastic_net"]), standardize=True))
    trees = M.save_store(M.fit_groups(rows, _fams(TREE_MEMBERS), standardize=False))
    return M.stored_items(linear.unionByName(trees))


def _release_months(i: Inputs) -> DataFrame:
    return materialize(G.release_months(i.demand, i.target_defs, i.targets, i.panels))


def _filled(i: Inputs) -> DataFrame:
    months = _release_months(i)
    return M.save_table(G.fill_gaps(months, M.save_store(G.fit_gaps(months, i.panels))), "gap_free_demand")


def gap_free_demand(spark: SparkSession, root: str) -> DataFrame:
    """Every month's demand per market and target, estimated where releases are missing or incomplete."""
    return _filled(Inputs(spark, root))


def regional_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Demand per region as one series of releases, estimates and forecasts."""
    i = Inputs(spark, root)
    ahead = H.forecasts(M.save_table(H.fit_horizons(_design(i, "level")), "forecasts"))
    return M.save_table(G.regional_outlook(_filled(i), ahead, i.table("markets")), "regional_outlook")


def _pooled(i: Inputs) -> DataFrame:
    _, rows = _split_rows(i)
    names = i.catalog.select(F.col("series_id").alias("series"), "series_name")
    return materialize(P.pooled_rows(rows, names, _release_months(i)))


def pooled_linear_models(spark: SparkSession, root: str) -> DataFrame:
    """One linear model per target on all markets' history; models and scores are stored."""
    rows = _pooled(Inputs(spark, root))
    medians = P.column_medians(rows)
    train = rows.filter(F.col("role") == "train").withColumn("stretch", F.lit(0))
    terms = M.save_table(P.fit_pooled(P.products(train, medians), medians), "pooled_models")
    M.save_table(P.score_pooled(rows, terms, medians), "pooled_scores")
    return terms


def pooled_tuning(spark: SparkSession, root: str) -> DataFrame:
    """The best penalty per target for linear models over all markets, by expanding folds in time."""
    rows = _pooled(Inputs(spark, root))
    errors = P.tune_pooled(rows, P.column_medians(rows), V.DEFAULT_GRIDS["elastic_net"])
    return P.tuning_summary(M.save_table(errors, "pooled_errors"))


def _pooled_trees(rows: DataFrame, medians: dict[str, dict[str, float]]) -> DataFrame:
    scores, importance = T.fit_pooled_trees(rows, medians)
    M.save_table(importance, "pooled_importance")
    return M.save_table(scores, "pooled_tree_scores")


def pooled_tree_models(spark: SparkSession, root: str) -> DataFrame:
    """A forest and a boosted model per target on all markets' history; models, scores and importances are stored."""
    rows = _pooled(Inputs(spark, root))
    return _pooled_trees(rows, P.column_medians(rows)).select(
        "market_id", "target", "model", "date", F.col("role").alias("split"), "label", "prediction"
    )


def pooled_or_own(spark: SparkSession, root: str) -> DataFrame:
    """Per market and target, the holdout error of models trained on all markets and on that market alone."""
    rows = _pooled(Inputs(spark, root))
    medians = P.column_medians(rows)
    train = rows.filter(F.col("role") == "train").withColumn("stretch", F.lit(0))
    terms = M.save_table(P.fit_pooled(P.products(train, medians), medians), "pooled_models")
    pooled = P.score_pooled(rows, terms, medians).unionByName(_pooled_trees(rows, medians))
    own = M.predictions(M.save_store(M.fit_groups(rows, _fams(T.MODELS), standardize=True))).drop("fold")
    return T.compare_scopes(own, M.save_table(pooled, "pooled_scores"))


def shortlist_models(spark: SparkSession, root: str) -> DataFrame:
    """Holdout error of linear models on all indicators and on the shortlisted ones alone."""
    i = Inputs(spark, root)
    imputed = X.median_imputed_panel(i.panels, MODE)
    short = C.feature_shortlist(C.target_correlations(i.panels, i.categories)).select("market_id", "series").distinct()
    return V.compare_designs({
        "all": _design(i), "shortlist": materialize(D.design_matrix(imputed, i.panels, MODE, chosen=short)),
    })


def report_run(spark: SparkSession, root: str) -> DataFrame:
    """Write the backtest, validation, importance and calendar reports as one set and list them."""
    i = Inputs(spark, root)
    backtest = materialize(B.backtest_rows(i.panels, i.names, B.linear_spec_terms(i.model_terms)))
    design, rows = _split_rows(i)
    members = M.save_store(M.fit_groups(rows, _fams(ENSEMBLE_MEMBERS), standardize=False))
    scaled = M.save_store(M.fit_groups(rows, _fams(["ols", *TREE_MEMBERS]), standardize=True, keep_models=False))
    found = M.predictions(members)
    path = f"{work_dir(spark)}/demandlens/reports/{hashlib.sha1(root.encode()).hexdigest()[:16]}"
    return write_reports(spark, path, {
        "backtest_rows": backtest,
        "regression_metrics": B.regression_metrics(backtest, ["product"]),
        "residual_histogram": B.residual_histogram(backtest, 30),
        "residual_density": B.residual_density(backtest, 200),
        "cv_summary": V.cv_summary(_validation(design)),
        "feature_importance": M.feature_importance(members, D.design_columns(design)),
        "prediction_calendar": V.prediction_calendar(M.predictions(scaled)),
        "ensemble_metrics": V.ensemble_metrics(found, V.ensemble(found, ENSEMBLE_MEMBERS), ENSEMBLE_MEMBERS),
    }).select("report", "n_rows")


def _ols_terms(i: Inputs) -> tuple[DataFrame, DataFrame]:
    d, rows = _split_rows(i)
    return d, M.linear_terms(M.save_store(M.fit_groups(rows, _fams(["ols"]), standardize=True)))


def scenario_predictions(spark: SparkSession, root: str) -> DataFrame:
    """OLS predictions of the latest design row under each what-if scenario."""
    i = Inputs(spark, root)
    d, terms = _ols_terms(i)
    return S.predict_scenarios(d, terms, i.scenarios, i.catalog.select(F.col("series_id").alias("series"), "series_name"))


def feature_sweep(spark: SparkSession, root: str) -> DataFrame:
    """OLS prediction as each design column sweeps its range, others fixed."""
    d, terms = _ols_terms(Inputs(spark, root))
    return S.feature_sweep(d, terms)


def elasticity(spark: SparkSession, root: str) -> DataFrame:
    """Elasticity of the OLS prediction to each column at its latest value."""
    d, terms = _ols_terms(Inputs(spark, root))
    return S.elasticity(S.feature_sweep(d, terms), d)
