"""Exploration jobs: correlations, lead times, components and rolling regressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandlens.operators import correlation as C
from demandlens.operators import decompose as D
from demandlens.operators import profile as P
from demandlens.operators import regression as R
from demandlens.operators import transform as X
from demandlens.operators.models import save_table
from demandlens.operators.panels import category_map as _category_map
from demandlens.plans.inputs import Inputs

ROLLING_WINDOW = 72


def target_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of every indicator with every target per market, levels and percent."""
    i = Inputs(spark, root)
    return C.target_correlations(i.panels, i.categories)


def top_correlations(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest and ten lowest correlated indicators per market, target and mode."""
    return C.top_correlations(target_correlations(spark, root), 10)


def feature_shortlist(spark: SparkSession, root: str) -> DataFrame:
    """Indicators among the 15 highest or 5 lowest by level r for any target."""
    return C.feature_shortlist(target_correlations(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise r among shortlisted indicators and the targets per market."""
    i = Inputs(spark, root)
    return C.correlation_matrix(i.panels, C.feature_shortlist(C.target_correlations(i.panels, i.categories)))


def rolling_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 72-month r of every indicator with every target."""
    return C.rolling_correlation(Inputs(spark, root).panels, ROLLING_WINDOW)


def correlation_stability(spark: SparkSession, root: str) -> DataFrame:
    """Max, min and spread of rolling r against the overall r."""
    i = Inputs(spark, root)
    return C.correlation_stability(
        C.rolling_correlation(i.panels, ROLLING_WINDOW), C.target_correlations(i.panels, i.categories)
    )


def correlation_evolution(spark: SparkSession, root: str) -> DataFrame:
    """Rolling r of the 15 strongest and weakest indicators on dates all of them have."""
    i = Inputs(spark, root)
    top = C.top_correlations(C.target_correlations(i.panels, i.categories), 15)
    return C.correlation_evolution(C.rolling_correlation(i.panels, ROLLING_WINDOW), top)


def cross_correlation(spark: SparkSession, root: str) -> DataFrame:
    """r of indicator growth lagged 0..12 months with target growth."""
    return C.cross_correlation(Inputs(spark, root).panels)


def leading_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Best lead time per indicator and target, and the ranking by its r."""
    i = Inputs(spark, root)
    return C.leading_indicators(C.cross_correlation(i.panels), i.categories)


def pair_fit(spark: SparkSession, root: str) -> DataFrame:
    """r and least-squares line of target growth on indicator growth, same month."""
    return C.pair_fit(Inputs(spark, root).panels, 0)


def median_imputed_panel(spark: SparkSession, root: str) -> DataFrame:
    """Feature growth with gaps filled by each series' median."""
    return X.median_imputed_panel(Inputs(spark, root).panels, "pct")


def standardized_panel(spark: SparkSession, root: str) -> DataFrame:
    """Median-filled feature growth, z-scored per series."""
    return X.standardize(median_imputed_panel(spark, root)).select("market_id", "series", "date", "z")


def _components(spark: SparkSession, root: str, k: int = 3):
    i = Inputs(spark, root)
    z = X.standardize(X.median_imputed_panel(i.panels, "pct"))
    return i, z, D.principal_components(z, k)


def common_factors(spark: SparkSession, root: str) -> DataFrame:
    """The three factors that move all markets' indicators together; their monthly scores are stored."""
    factors, scores = D.common_factors(X.standardize(X.median_imputed_panel(Inputs(spark, root).panels, "pct")))
    save_table(scores, "factor_scores")
    return factors


def principal_components(spark: SparkSession, root: str) -> DataFrame:
    """Eigenvalue of every component and the unit loadings of the first three, per market."""
    return _components(spark, root)[2]


def pca_variance(spark: SparkSession, root: str) -> DataFrame:
    """Explained-variance ratio of each component per market."""
    return D.pca_variance(_components(spark, root)[2])


def pca_loadings(spark: SparkSession, root: str) -> DataFrame:
    """Loadings of every series on the first three components."""
    i, _, comps = _components(spark, root)
    return D.pca_loadings(comps, i.categories)


def top_loadings(spark: SparkSession, root: str) -> DataFrame:
    """Series with the largest absolute loadings per component and on PC1+PC2."""
    i, _, comps = _components(spark, root)
    return D.top_loadings(D.pca_loadings(comps, i.categories))


def pca_scores(spark: SparkSession, root: str) -> DataFrame:
    """Projection of each market date on the first three components."""
    i, z, comps = _components(spark, root)
    return D.pca_scores(z, D.pca_loadings(comps, i.categories))


def rolling_ols(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of each target on all features over trailing 72-month windows."""
    i = Inputs(spark, root)
    return R.rolling_ols(X.median_imputed_panel(i.panels, "level"), i.panels, ROLLING_WINDOW)


def extreme_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Five largest and smallest rolling coefficients per window."""
    return R.extreme_coefficients(rolling_ols(spark, root), 5)


def feature_stability(spark: SparkSession, root: str) -> DataFrame:
    """How often each feature is among the extreme rolling coefficients."""
    return R.feature_stability(extreme_coefficients(spark, root))


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Observed series per category."""
    return P.category_counts(_category_map(Inputs(spark, root).monthly))


def panel_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Span and size of each market's monthly panel."""
    return P.panel_coverage(Inputs(spark, root).monthly)


def describe_series(spark: SparkSession, root: str) -> DataFrame:
    """Descriptive statistics of every monthly series."""
    return P.describe_series(Inputs(spark, root).monthly)


def approximate_series_profile(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of raw observation values per series."""
    return P.approximate_series_profile(Inputs(spark, root).observations)


def seasonal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of each target by calendar month."""
    return P.seasonal_profile(Inputs(spark, root).targets)


def driver_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The indicators that best lead each target, ranked over all markets."""
    i = Inputs(spark, root)
    leading = C.leading_indicators(C.cross_correlation(i.panels), i.categories)
    return C.driver_ranking(leading, i.catalog.selectExpr("series_id AS series", "series_name"))


def category_evolution(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 72-month r of each category of indicators with every target, by date."""
    i = Inputs(spark, root)
    return C.category_evolution(C.rolling_correlation(i.panels, ROLLING_WINDOW), i.panels, i.categories)
