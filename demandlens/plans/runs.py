"""End-to-end runs that write every stage and report as a table and can resume.

A run folder lives under the checkpoint folder, one per ``run_id`` (by default a hash
of the input files' names, sizes and times), shared by the three runs. Each stage writes its table and then
a ``_SUCCESS`` marker (Spark's committer writes it last); a later run with the same
``run_id`` reads finished stages back instead of recomputing them, so a run stopped
mid-way resumes at the first unfinished stage and a full refresh reuses the stages an
exploration or training run already wrote. Changed inputs start a new run. Each function returns one row per
stage or report: its name, whether it was computed or resumed, path and row count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.operators import backtest as B
from demandlens.operators import correlation as C
from demandlens.operators import decompose as Dc
from demandlens.operators import design as D
from demandlens.operators import ingest
from demandlens.operators import models as M
from demandlens.operators import panels as P
from demandlens.operators import profile as Pr
from demandlens.operators import regression as R
from demandlens.operators import selection as V
from demandlens.operators import stored as St
from demandlens.operators import transform as X
from demandlens.operators.design import LABEL
from demandlens.operators.scenario import elasticity, scenario_rows
from demandlens.plans.inputs import Inputs
from demandlens.session import work_dir
from demandlens.sources.sinks import write_by_year, write_table

INPUTS = ["indicator_feed", "series_catalog", "demand_feed", "target_defs", "model_terms"]
ROLLING_WINDOW = 72
ENSEMBLE_MEMBERS = ["elastic_net", "random_forest", "gbt", "sampled_gbt"]


class Run:
    """A resumable sequence of named table writes under one run folder."""

    def __init__(self, spark: SparkSession, name: str, run_id: str):
        self.spark = spark
        self.name = name
        self.base = f"{work_dir(spark)}/demandlens/runs/{run_id}"
        self.log: list[tuple[str, str, str, int]] = []

    def _done(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath))

    def stage(self, name: str, build: Callable[[], DataFrame], by_year: bool = False) -> DataFrame:
        path = f"{self.base}/{name}"
        status = "resumed"
        if not self._done(path):
            df = build()
            if by_year:
                write_by_year(df, path)
            else:
                write_table(df, path)
            status = "computed"
        out = self.spark.read.parquet(path)
        if by_year:
            out = out.drop("year")
        self.log.append((name, status, path, out.count()))
        return out

    def report(self) -> DataFrame:
        return self.spark.createDataFrame(self.log, "stage string, status string, path string, rows long")


def input_fingerprint(spark: SparkSession, root: str) -> str:
    """A stable id of the input files, so that a run resumes only while they are unchanged."""
    context, found = spark.sparkContext, []
    for name in INPUTS:
        path = context._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}.parquet")
        files = path.getFileSystem(context._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:16]


def _ingest_stages(run: Run, i: Inputs) -> tuple[DataFrame, DataFrame, DataFrame]:
    cleaned = ingest.clean(i.feed, i.catalog)
    i.observations = run.stage("clean_observations", lambda: cleaned.clean)
    run.stage("quarantine", lambda: cleaned.quarantine)
    run.stage("cleaning_counts", lambda: cleaned.counts)
    monthly = run.stage("monthly_panel", lambda: i.monthly, by_year=True)
    targets = run.stage("demand_targets", lambda: i.targets)
    i.market_series = run.stage("market_series", lambda: i.market_series, by_year=True)
    panels = run.stage("prepared_panels", lambda: P.prepare_panels(i.market_series, targets, i.target_defs), by_year=True)
    i.panels = panels
    run.stage("percent_panel", lambda: P.percent_panel(panels), by_year=True)
    categories = run.stage("category_map", lambda: P.category_map(monthly))
    run.stage("category_counts", lambda: Pr.category_counts(categories))
    return monthly, targets, panels


def _exploration_stages(run: Run, monthly: DataFrame, targets: DataFrame, panels: DataFrame) -> None:
    cats = P.series_categories(monthly)
    corr = run.stage("target_correlations", lambda: C.target_correlations(panels, cats))
    run.stage("top_correlations", lambda: C.top_correlations(corr, 10))
    short = run.stage("feature_shortlist", lambda: C.feature_shortlist(corr))
    run.stage("correlation_matrix", lambda: C.correlation_matrix(panels, short))
    rolling = run.stage("rolling_correlation", lambda: C.rolling_correlation(panels, ROLLING_WINDOW))
    run.stage("correlation_stability", lambda: C.correlation_stability(rolling, corr))
    run.stage("correlation_evolution", lambda: C.correlation_evolution(rolling, C.top_correlations(corr, 15)))
    xc = run.stage("cross_correlation", lambda: C.cross_correlation(panels))
    run.stage("leading_indicators", lambda: C.leading_indicators(xc, cats))
    run.stage("pair_fit", lambda: C.pair_fit(panels))
    z = run.stage("standardized_panel", lambda: X.standardize(X.median_imputed_panel(panels, "pct")))
    comps = run.stage("principal_components", lambda: Dc.principal_components(z, 3))
    run.stage("pca_variance", lambda: Dc.pca_variance(comps))
    load = run.stage("pca_loadings", lambda: Dc.pca_loadings(comps, cats))
    run.stage("top_loadings", lambda: Dc.top_loadings(load))
    run.stage("pca_scores", lambda: Dc.pca_scores(z, load))
    ols = run.stage("rolling_ols", lambda: R.rolling_ols(X.median_imputed_panel(panels, "level"), panels, ROLLING_WINDOW))
    ext = run.stage("extreme_coefficients", lambda: R.extreme_coefficients(ols, 5))
    run.stage("feature_stability", lambda: R.feature_stability(ext))
    run.stage("describe_series", lambda: Pr.describe_series(monthly))
    run.stage("panel_coverage", lambda: Pr.panel_coverage(monthly))
    run.stage("seasonal_profile", lambda: Pr.seasonal_profile(targets))
    run.stage("yoy_growth", lambda: P.yoy_growth(panels))
    run.stage("missing_counts", lambda: P.missing_counts(panels))


def _backtest_stages(run: Run, i: Inputs) -> None:
    rows = run.stage("backtest_rows", lambda: B.backtest_rows(i.panels, i.names, B.linear_spec_terms(i.model_terms)))
    run.stage("backtest_metrics", lambda: B.regression_metrics(rows, ["product"]))
    run.stage("residual_histogram", lambda: B.residual_histogram(rows))
    run.stage("residual_density", lambda: B.residual_density(rows))


def _validated(run: Run, panels: DataFrame, mode: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The design of one mode, its rows with their split, and the validation summary."""
    design = run.stage(f"design_{mode}", lambda: D.design_matrix(X.median_imputed_panel(panels, mode), panels, mode))
    rows = M.with_split(design, run.stage(f"holdout_{mode}", lambda: D.holdout_split(design)))
    fold_rows = design.join(D.expanding_folds(D.design_dates(design)), ["market_id", "target", "date"])
    fams = [(f, f, {}) for f in M.FAMILIES]
    cv_store = run.stage(f"cv_predictions_{mode}", lambda: M.fit_groups(fold_rows, fams, True, False, True))
    cvm = run.stage(f"cross_validate_{mode}", lambda: V.cv_metrics(M.predictions(cv_store)))
    return design, rows, run.stage(f"cv_summary_{mode}", lambda: V.cv_summary(cvm))


def _tuned(run: Run, rows: DataFrame, summary: DataFrame, grids: dict | None, ending: str = "") -> tuple[DataFrame, DataFrame]:
    """The ensemble's member models, and each design's best family tuned."""
    best = summary.filter("best").select("market_id", "target", F.col("model").alias("family"))
    scores = run.stage(f"grid_scores{ending}", lambda: V.score_grid(rows, best, grids))
    tuned = run.stage(f"tuned_models{ending}", lambda: V.fit_selected(rows, scores))
    run.stage(f"grid_search{ending}", lambda: V.with_holdout(scores, tuned))
    return run.stage(f"member_models{ending}", lambda: M.fit_groups(rows, [(m, m, {}) for m in ENSEMBLE_MEMBERS], False)), tuned


def _training_stages(run: Run, panels: DataFrame, grids: dict | None) -> None:
    for mode in ("level", "pct"):
        design, rows, summary = _validated(run, panels, mode)
        store = run.stage(f"models_{mode}", lambda r=rows: M.fit_groups(r, [(f, f, {}) for f in M.FAMILIES], True, True))
        columns = design.filter(F.col("name") != LABEL).select("market_id", "target", F.col("name").alias("feature")).distinct()
        run.stage(f"feature_importance_{mode}", lambda s=store, c=columns: M.feature_importance(s, c))
        run.stage(f"prediction_calendar_{mode}", lambda s=store: V.prediction_calendar(M.predictions(s)))
        if mode != "level":
            continue
        plain, tuned = _tuned(run, rows, summary, grids)
        members = run.stage("ensemble_members", lambda p=plain, t=tuned: V.with_tuned(M.predictions(p), t))
        ens = run.stage("ensemble_forecast", lambda p=members: V.ensemble(p, ENSEMBLE_MEMBERS))
        run.stage("ensemble_metrics", lambda p=members, e=ens: V.ensemble_metrics(p, e, ENSEMBLE_MEMBERS))


def full_refresh_run(spark: SparkSession, root: str, run_id: str | None = None, grids: dict | None = None) -> DataFrame:
    """Clean, harmonise, build targets, explore and train, resuming finished stages."""
    i = Inputs(spark, root)
    run = Run(spark, "full_refresh", run_id or input_fingerprint(spark, root))
    monthly, targets, panels = _ingest_stages(run, i)
    _exploration_stages(run, monthly, targets, panels)
    _backtest_stages(run, i)
    _training_stages(run, panels, grids)
    return run.report()


def exploration_run(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Every exploration report over the prepared panels, each written as a table."""
    i = Inputs(spark, root)
    run = Run(spark, "exploration", run_id or input_fingerprint(spark, root))
    _exploration_stages(run, *_ingest_stages(run, i))
    return run.report()


def model_training_run(spark: SparkSession, root: str, run_id: str | None = None, grids: dict | None = None) -> DataFrame:
    """Compare families, tune the winner, ensemble, and store models and reports."""
    i = Inputs(spark, root)
    run = Run(spark, "training", run_id or input_fingerprint(spark, root))
    _training_stages(run, _ingest_stages(run, i)[2], grids)
    return run.report()


def _stored_models(run: Run, i: Inputs, grids: dict | None) -> tuple[DataFrame, DataFrame]:
    """The growth design, and the run's member models with each design's winner tuned.

    What an earlier run over the same inputs stored is read back and not fitted again.
    """
    i.panels = run.stage("prepared_panels", lambda: i.panels, by_year=True)
    design, rows, summary = _validated(run, i.panels, "pct")
    return design, St.replace_models(*_tuned(run, rows, summary, grids, "_pct"))


def what_if_run(spark: SparkSession, root: str, run_id: str | None = None, grids: dict | None = None) -> DataFrame:
    """Every what-if scenario answered by each stored model of a run and by their mean."""
    i = Inputs(spark, root)
    design, models = _stored_models(Run(spark, "what_if", run_id or input_fingerprint(spark, root)), i, grids)
    names = i.catalog.select(F.col("series_id").alias("series"), "series_name")
    return St.answer_scenarios(scenario_rows(design, i.scenarios, names), models)


def feature_impact(spark: SparkSession, root: str, run_id: str | None = None, grids: dict | None = None) -> DataFrame:
    """How far each design column moves the prediction of every stored model and of their mean."""
    run = Run(spark, "feature_impact", run_id or input_fingerprint(spark, root))
    design, models = _stored_models(run, Inputs(spark, root), grids)
    sweep = run.stage("model_sweeps_pct", lambda: St.sweep_models(design, models))
    return St.feature_impact(sweep, elasticity(sweep, design))


def wide_feature_export(spark: SparkSession, root: str) -> DataFrame:
    """The aligned panel as a wide table per market and mode, a column per series name.

    Column names are the catalog display names (one set for all markets); the list is
    read from the series names present, which the catalog bounds.
    """
    i = Inputs(spark, root)
    names = i.names
    present = P.wide_names(i.panels, names).select("name").distinct().orderBy("name")
    columns = [r[0] for r in present.collect()]
    return P.wide_panel(i.panels, names, columns, "level").unionByName(P.wide_panel(i.panels, names, columns, "pct"))
