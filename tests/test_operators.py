"""Worked cases for the operators on small rows built here (all values invented)."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandlens.operators import backtest as B
from demandlens.operators import correlation as C
from demandlens.operators import design as D
from demandlens.operators import ingest, monthly, panels, targets
from demandlens.operators import learners as L
from demandlens.operators import transform as X
from demandlens.sources.tables import INDICATOR_FEED, SERIES_CATALOG


def months(n, start=(2020, 1)):
    y, m = start
    out = []
    for _ in range(n):
        out.append(dt.date(y, m, 1))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def ts(y, m, d, h=0):
    return dt.datetime(y, m, d, h)


def feed(spark, rows):
    """rows: (obs_id, series_id, market_id, obs_ts, value, frequency[, loaded_at])"""
    full = [
        (r[0], r[1], r[2], r[3], r[4], r[5], "historical", "px_last", r[6] if len(r) > 6 else r[3], None)
        for r in rows
    ]
    return spark.createDataFrame(full, INDICATOR_FEED)


def empty_catalog(spark):
    return spark.createDataFrame([], SERIES_CATALOG)


def test_monthly_mean_quarterly_and_dropped_labels(spark):
    f = feed(spark, [
        (1, "d", 1, ts(2020, 1, 5, 18), 10.0, "Daily"),
        (2, "d", 1, ts(2020, 1, 6, 18), 20.0, "Daily"),
        (3, "d", 1, ts(2020, 1, 7, 18), None, "Daily"),
        (4, "w", 1, ts(2020, 1, 10), 4.0, None),
        (5, "m", 1, ts(2020, 2, 29), 7.0, "Monthly"),
        (6, "y", 1, ts(2020, 12, 31), 9.0, "Yearly"),
        (7, "q", 1, ts(2020, 3, 31), 300.0, "Quarterly"),
        (8, "n", 1, ts(2020, 1, 8), float("nan"), "Daily"),
    ])
    obs = ingest.current_observations(f)
    out = {(r.series_id, r.date): r.value for r in monthly.monthly_panel(obs, empty_catalog(spark), "2015-01-01").collect()}
    assert out[("d", dt.date(2020, 1, 1))] == 15.0
    assert out[("w", dt.date(2020, 1, 1))] == 4.0
    assert out[("m", dt.date(2020, 2, 1))] == 7.0
    assert all(out[("q", dt.date(2020, m, 1))] == 300.0 for m in (3, 4, 5))
    assert ("y", dt.date(2020, 12, 1)) not in out
    assert out[("n", dt.date(2020, 1, 1))] is None


def test_duplicate_monthly_cell_fails_with_key(spark):
    f = feed(spark, [
        (1, "m", 1, ts(2020, 1, 30), 1.0, "Monthly"),
        (2, "m", 1, ts(2020, 1, 31), 2.0, "Monthly"),
    ])
    with pytest.raises(Exception, match="series_id=m"):
        monthly.monthly_panel(ingest.current_observations(f), empty_catalog(spark)).collect()


def test_corrections_copies_and_order(spark):
    rows = [
        (1, "s", 1, ts(2020, 1, 31), 1.0, "Monthly", ts(2020, 2, 1)),
        (2, "s", 1, ts(2020, 1, 31), 2.0, "Monthly", ts(2020, 5, 1)),
        (2, "s", 1, ts(2020, 1, 31), 2.0, "Monthly", ts(2020, 5, 1)),
        (3, "s", 1, ts(2020, 2, 29), 5.0, "daily", ts(2020, 3, 1)),
    ]
    a = ingest.current_observations(feed(spark, rows)).collect()
    b = ingest.current_observations(feed(spark, list(reversed(rows)))).collect()
    assert [(r.obs_id, r.value) for r in a] == [(2, 2.0)] == [(r.obs_id, r.value) for r in b]
    counts = ingest.cleaning_counts(feed(spark, rows)).first()
    assert (counts.duplicate, counts.quarantined, counts.superseded, counts.kept) == (1, 1, 1, 1)


def test_cleaning_counts_match_brute_force_on_odd_rows(spark, data_dir):
    import os

    from demandlens.sources.tables import read_table

    raw = read_table(spark, os.path.join(data_dir, "odd"), "indicator_feed")
    tagged = ingest.select_observations(raw).withColumn("usable", ingest.usable_label(F.col("frequency")))
    pdf = tagged.select("obs_id", "series_id", "obs_ts", "usable").toPandas()
    ids = pdf.drop_duplicates("obs_id")
    usable = ids[ids["usable"]]
    kept = len(usable.drop_duplicates(["series_id", "obs_ts"]))
    got = ingest.cleaning_counts(raw).first()
    assert got.selected == len(pdf)
    assert got.duplicate == len(pdf) - len(ids)
    assert got.quarantined == int((~ids["usable"]).sum())
    assert got.kept == kept == ingest.current_observations(raw).count()
    assert got.superseded == len(usable) - kept


def test_targets_sum_definitions_and_fallback(spark):
    defs = spark.createDataFrame(
        [(1, "d", 1, "s1"), (2, "d", 1, "s2"), (3, "g", 1, "s3"), (4, "x", 1, "p"), (5, "x", 2, "f1")],
        "def_id int, target string, priority int, series_code string",
    )
    rel = spark.createDataFrame(
        [
            (1, 7, "s1", dt.date(2020, 1, 1), 1.0, "kb/d", ts(2020, 2, 1)),
            (2, 7, "s2", dt.date(2020, 1, 15), 2.0, "kb/d", ts(2020, 2, 1)),
            (3, 7, "s3", dt.date(2020, 1, 1), 5.0, "kb/d", ts(2020, 2, 1)),
            (4, 7, "s3", dt.date(2020, 2, 1), 6.0, "kb/d", ts(2020, 3, 1)),
            (5, 7, "s3", dt.date(2020, 2, 1), 60.0, "kb/d", ts(2020, 2, 20)),
            (6, 7, "f1", dt.date(2020, 2, 1), None, "kb/d", ts(2020, 3, 1)),
        ],
        "demand_id long, market_id long, series_code string, period date, value double, unit string, published_at timestamp_ntz",
    )
    got = {(r.target, r.date): (r.value, r.definition) for r in targets.build_targets(rel, defs).collect()}
    assert got[("d", dt.date(2020, 1, 1))] == (3.0, 1)
    assert got[("d", dt.date(2020, 2, 1))] == (0.0, 1)
    assert got[("g", dt.date(2020, 2, 1))] == (6.0, 1)
    assert got[("x", dt.date(2020, 2, 1))] == (0.0, 2)


def _panel(spark, rows):
    return spark.createDataFrame(rows, "market_id long, role string, series string, date date, level double, pct double")


def test_pct_change_forward_fill_and_zero(spark):
    levels = [None, 100.0, None, 110.0, 0.0, 0.0, 5.0, None]
    rows = [(1, "feature", "a", d, v) for d, v in zip(months(8), levels)]
    df = spark.createDataFrame(rows, "market_id long, role string, series string, date date, level double")
    got = [r.pct for r in panels.with_pct(df).orderBy("date").collect()]
    want = [None, None, 0.0, 10.0, -100.0, None, None, 0.0]
    assert [None if g is None else round(g, 9) for g in got] == want


def test_prepare_panels_trims_to_overlap(spark):
    mp = spark.createDataFrame(
        [(1, "f", "F", "c", d, v) for d, v in zip(months(3), [100.0, 110.0, 121.0])],
        "market_id long, series_id string, series_name string, category string, date date, value double",
    )
    tg = spark.createDataFrame([(1, "t", d, v, 1) for d, v in zip(months(3, (2020, 2)), [10.0, 20.0, 30.0])],
                               "market_id long, target string, date date, value double, definition int")
    names = spark.createDataFrame([("t",)], "target string")
    got = panels.prepare_panels(mp, tg, names).orderBy("role", "date").collect()
    f = [(r.date, r.level, r.pct) for r in got if r.role == "feature"]
    t = [(r.date, r.level, r.pct) for r in got if r.role == "target"]
    assert [d for d, _, _ in f] == months(2, (2020, 2))
    assert [round(p, 9) for _, _, p in f] == [10.0, 10.0]
    assert t[0][2] is None and round(t[1][2], 9) == 100.0


def test_lags_count_grid_rows(spark):
    rows = [(1, "feature", "a", d, v, None) for d, v in zip(months(3), [1.0, 2.0, 3.0])]
    rows += [(1, "feature", "b", months(3)[0], 10.0, None), (1, "feature", "b", months(3)[1], None, None),
             (1, "feature", "b", months(3)[2], 30.0, None)]
    lag1 = {r.date: r.value for r in panels.lagged_panel(_panel(spark, rows), 1).filter("series = 'b'").collect()}
    assert [lag1[d] for d in months(3)] == [None, 10.0, None]


def test_median_imputation_and_standardize(spark):
    rows = [(1, "feature", "a", d, None, v) for d, v in zip(months(5), [1.0, 2.0, None, 3.0, 10.0])]
    rows += [(1, "feature", "z", d, None, None) for d in months(5)]
    imp = X.median_imputed_panel(_panel(spark, rows), "pct")
    vals = {r.date: r.value for r in imp.collect()}
    assert len(vals) == 5 and vals[months(5)[2]] == 2.5
    df = spark.createDataFrame([(1, "a", d, v) for d, v in zip(months(3), [1.0, 2.0, 3.0])],
                               "market_id long, series string, date date, value double")
    z = [round(r.z, 6) for r in X.standardize(df).orderBy("date").collect()]
    assert z == [-1.224745, 0.0, 1.224745]


def test_correlations_pairwise_and_constant(spark):
    x = [1.0, 2.0, None, 4.0, 7.0]
    y = [1.0, 5.0, 9.0, 3.0, None]
    rows = [(1, "feature", "x", d, v, v) for d, v in zip(months(5), x)]
    rows += [(1, "feature", "k", d, 3.0, 3.0) for d in months(5)]
    rows += [(1, "target", "y", d, v, v) for d, v in zip(months(5), y)]
    cats = spark.createDataFrame([("x", "c")], "series string, category string")
    got = {(r.series, r.mode): (r.n_pairs, r.r, r.category) for r in C.target_correlations(_panel(spark, rows), cats).collect()}
    assert got[("x", "level")][0] == 3 and round(got[("x", "level")][1], 6) == 0.327327
    assert got[("k", "level")][1] is None and got[("k", "pct")][2] == "Unknown"


def test_rolling_correlation_window(spark):
    x = [1.0, 2.0, None, 4.0, 5.0, 7.0]
    y = [2.0, 1.0, 4.0, 3.0, 6.0, 8.0]
    rows = [(1, "feature", "x", d, v, None) for d, v in zip(months(6), x)]
    rows += [(1, "target", "y", d, v, None) for d, v in zip(months(6), y)]
    got = [r.r for r in C.rolling_correlation(_panel(spark, rows), 3).orderBy("date").collect()]
    assert got[:5] == [None] * 5 and round(got[5], 6) == 0.953821


def test_rolling_correlation_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    n, w = 30, 6
    dates = months(n)
    y = rng.normal(size=n)
    a = rng.normal(size=n)
    a[[4, 17]] = np.nan  # gaps: every window holding them is undefined
    b = np.full(n, 0.1)  # constant 0.1: its window mean does not round back to 0.1
    b[20:] = rng.normal(size=n - 20)
    c = y * 2.0 + 1.0  # exact linear copy: r is 1
    rows = [(1, "target", "y", d, float(v), None) for d, v in zip(dates, y)]
    for name, vals in (("a", a), ("b", b), ("c", c)):
        rows += [(1, "feature", name, d, None if np.isnan(v) else float(v), None) for d, v in zip(dates, vals)]
    got = {(r.series, r.date): r.r for r in C.rolling_correlation(_panel(spark, rows), w).collect()}
    assert len(got) == 3 * n
    for name, vals in (("a", a), ("b", b), ("c", c)):
        for i, d in enumerate(dates):
            xs, ys = vals[max(0, i - w + 1) : i + 1], y[max(0, i - w + 1) : i + 1]
            if i < w - 1 or np.isnan(xs).any() or xs.max() == xs.min():
                assert got[(name, d)] is None, (name, i)
            else:
                assert got[(name, d)] == pytest.approx(np.corrcoef(xs, ys)[0, 1], abs=1e-12), (name, i)


def test_planted_lag_is_recovered(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=40)
    ds = months(40)
    rows = [(1, "feature", "x", d, None, float(v)) for d, v in zip(ds, x)]
    rows += [(1, "target", "y", d, None, (float(-2 * x[i - 3]) if i >= 3 else None)) for i, d in enumerate(ds)]
    cats = spark.createDataFrame([("x", "c")], "series string, category string")
    xc = C.cross_correlation(_panel(spark, rows))
    best = C.leading_indicators(xc, cats).first()
    assert best.best_lag == 3 and round(best.max_r, 9) == -1.0


def test_elastic_net_closed_form():
    b0, w = L.elastic_net(np.array([[-1.0], [1.0]]), np.array([-3.0, 3.0]), 1.0, 0.5)
    assert abs(w[0] - 2.5 / 1.5) < 1e-9 and abs(b0) < 1e-12


def test_regression_metrics(spark):
    df = spark.createDataFrame([("p", a, p) for a, p in zip([1.0, 2.0, 3.0, 4.0], [1.0, 2.0, 3.0, 6.0])],
                               "product string, actual double, predicted double")
    m = B.regression_metrics(df, ["product"]).first()
    assert (m.n, m.mse, m.rmse, m.mae, round(m.r2, 9)) == (4, 1.0, 1.0, 0.5, 0.2)


def test_backtest_worked_case(spark):
    terms = spark.createDataFrame(
        [(1, "t", "ALL", "Intercept", "(blank)", 10.0, 0.0, 0),
         (2, "t", "ALL", "X", "A", 2.0, 0.0, 1),
         (3, "t", "ALL", "X", "B", 3.0, 100.0, 0),
         (4, "t", "ALL", "Seasonality", "3", -5.0, 0.0, 0),
         (5, "t", "ALL", "X", "Nowhere", 1.0, 0.0, 0)],
        "position int, product string, market string, category string, variable string, coef double, scaling double, lag int",
    )
    rows = [(1, "feature", "a", d, v, None) for d, v in zip(months(3), [1.0, 2.0, 3.0])]
    rows += [(1, "feature", "b", d, v, None) for d, v in zip(months(3), [100.0, 200.0, 300.0])]
    rows += [(1, "target", "t", d, v, None) for d, v in zip(months(3), [0.0, 18.0, 18.0])]
    names = spark.createDataFrame([("a", "A"), ("b", "B")], "series string, series_name string")
    got = {r.date: r.predicted for r in B.backtest_rows(_panel(spark, rows), names, B.linear_spec_terms(terms)).collect()}
    assert sorted(got) == months(2, (2020, 2))
    assert [round(got[d], 9) for d in sorted(got)] == [18.0, 18.0]


def test_expanding_folds_sizes(spark):
    df = spark.createDataFrame([(1, "t", d) for d in months(20)], "market_id long, target string, date date")
    f = D.expanding_folds(df, 5)
    sizes = {r.fold: r.n for r in f.filter("role = 'train'").groupBy("fold").agg(F.count("*").alias("n")).collect()}
    assert [sizes[i] for i in range(5)] == [5, 8, 11, 14, 17]
    tests = f.filter("role = 'test'").groupBy("fold").count().collect()
    assert all(r["count"] == 3 for r in tests)
    last_train = {r.fold: r.d for r in f.filter("role='train'").groupBy("fold").agg(F.max("date").alias("d")).collect()}
    first_test = {r.fold: r.d for r in f.filter("role='test'").groupBy("fold").agg(F.min("date").alias("d")).collect()}
    assert all(last_train[i] < first_test[i] for i in range(5))


def test_residual_histogram_counts_all(spark):
    vals = [0.0, 1.0, 2.0, 3.0, 10.0]
    df = spark.createDataFrame([("p", v) for v in vals], "product string, residual double")
    h = B.residual_histogram(df, 4).orderBy("bin").collect()
    assert [r["count"] for r in h] == [3, 1, 0, 1] and sum(r["count"] for r in h) == len(vals)
    d = B.residual_density(df, 200).collect()
    assert len(d) == 200 and all(r.density >= 0 for r in d)
    xs = sorted(r.x for r in d)
    assert xs[0] == 0.0 and math.isclose(xs[-1], 10.0)


def test_correlation_matrix_agrees_with_numpy(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=30)
    series = {
        "a": base, "b": 1e9 + 100 * base, "c": 1e-7 * base, "flat": np.full(30, 0.1),
        "gaps": np.where(np.arange(30) % 3 == 0, np.nan, rng.normal(size=30)),
    }
    dates = months(30)
    rows = [(1, "feature", k, d, None if np.isnan(v) else float(v), None) for k, x in series.items() for d, v in zip(dates, x)]
    panel = spark.createDataFrame(rows, "market_id long, role string, series string, date date, level double, pct double")
    short = spark.createDataFrame([(1, k) for k in series], "market_id long, series string")
    got = {(r.a, r.b): r.r for r in C.correlation_matrix(panel, short).collect()}
    assert len(got) == 10
    for (a, b), r in got.items():
        use = ~(np.isnan(series[a]) | np.isnan(series[b]))
        if "flat" in (a, b):
            assert r is None
        else:
            assert r == pytest.approx(np.corrcoef(series[a][use], series[b][use])[0, 1], abs=1e-6)


def test_uncatalogued_series_keep_their_own_columns(spark):
    d = dt.date(2020, 1, 1)
    rows = [(m, "feature", f"{c}.MK{m}", d, float(v), None) for m, c, v in [(1, "X", 1), (1, "Y", 2), (2, "X", 3)]]
    panel = spark.createDataFrame(rows, "market_id long, role string, series string, date date, level double, pct double")
    names = panel.select("series", F.lit("Unknown").alias("series_name"))
    wide = {r.market_id: (r.X, r.Y) for r in panels.wide_panel(panel, names, ["X", "Y"], "level").collect()}
    assert wide == {1: (1.0, 2.0), 2: (3.0, None)}


def test_observations_without_a_market_count_for_the_owners_of_their_series(spark):
    rows = spark.createDataFrame(
        [(1, "own", ts(2020, 1, 6), 1.0, "Daily"), (None, "own", ts(2020, 1, 7), 4.0, "Daily"), (1, "own", ts(2020, 1, 8), None, "Daily"),
         (2, "own", ts(2020, 2, 7), 5.0, "Daily"), (None, "all", ts(2020, 1, 7), 9.0, "Weekly")],
        "market_id long, series_id string, obs_ts timestamp_ntz, value double, frequency string",
    )
    got = {(r.market_id, r.series_id, r.date.month): r.value for r in monthly.monthly_cells(rows, by_owner=True).collect()}
    assert got == {(1, "own", 1): 2.5, (2, "own", 1): 4.0, (2, "own", 2): 5.0, (None, "all", 1): 9.0}
    assert monthly.monthly_cells(rows).count() == 4


def test_pair_fit_of_constant_sides(spark):
    def series(role, name, values):
        return [(1, role, name, d, None, v) for d, v in zip(months(3), values)]

    panel = _panel(spark, series("feature", "flat", [0.1] * 3) + series("feature", "line", [1.0, 2.0, 3.0])
                   + series("target", "still", [0.1] * 3) + series("target", "up", [3.0, 5.0, 7.0]))
    got = {(r.series, r.target): (r.n_points, r.r, r.slope, r.intercept) for r in C.pair_fit(panel).collect()}
    assert got["flat", "up"] == got["flat", "still"] == (3, None, None, None)
    assert got["line", "still"][:3] == (3, None, 0.0) and got["line", "still"][3] == pytest.approx(0.1)
    assert got["line", "up"] == pytest.approx((3, 1.0, 2.0, 1.0))


def test_evolution_marks_dates_on_which_all_chosen_series_have_a_value(spark):
    a, b = months(2)
    rolling = spark.createDataFrame([(1, "t", "x", a, 0.5), (1, "t", "x", b, 0.6), (1, "t", "y", a, None), (1, "t", "y", b, 0.1)],
                                    "market_id long, target string, series string, date date, r double")
    top = spark.createDataFrame([(1, "t", "level", "top", "x"), (1, "t", "level", "bottom", "y")],
                                "market_id long, target string, mode string, side string, series string")
    got = {(r.series, r.date): r.complete for r in C.correlation_evolution(rolling, top).collect()}
    assert got == {("x", a): False, ("x", b): True, ("y", b): True}


def test_drivers_are_ranked_over_markets(spark):
    leading = spark.createDataFrame(
        [(1, "t", "a1", 2, 0.5, 0.5), (2, "t", "a2", 5, -0.7, 0.7), (1, "t", "b1", 0, 0.6, 0.6), (2, "t", "c2", 1, -0.9, 0.9)],
        "market_id long, target string, series string, best_lag int, max_r double, abs_r double",
    )
    names = spark.createDataFrame([("a1", "A"), ("a2", "A"), ("b1", "B")], "series string, series_name string")
    got = [tuple(r) for r in C.driver_ranking(leading, names).orderBy("rank").collect()]
    assert [r[:4] + r[5:] for r in got] == [("t", "c2", 1, 0, 1.0, 1), ("t", "A", 2, 1, 3.5, 2), ("t", "B", 1, 1, 0.0, 3)]
    assert got[1][4] == pytest.approx(0.6)


def test_category_evolution_counts_defined_series(spark):
    a, b = months(2)
    panel = _panel(spark, [(1, "feature", s, a, None, None) for s in "xyz"] + [(1, "target", "t", a, None, None)])
    rolling = spark.createDataFrame([(1, "t", "x", a, 0.5), (1, "t", "y", a, -0.5), (1, "t", "z", a, None), (1, "t", "z", b, 0.2)],
                                    "market_id long, target string, series string, date date, r double")
    categories = spark.createDataFrame([("x", "c"), ("y", "c"), ("z", "d")], "series string, category string")
    got = {tuple(r) for r in C.category_evolution(rolling, panel, categories).collect()}
    assert got == {(1, "t", "c", a, 2, 2, 0.0, -0.5, 0.5, "x"), (1, "t", "d", b, 1, 1, 0.2, 0.2, 0.2, "z")}


def test_lags_are_laid_out_after_the_join(spark):
    # Before the join, each value would be sorted and shipped once per lag.
    rows = [(1, role, s, f"2020-{m:02d}-01", float(m), float(m)) for role, s in (("feature", "f"), ("target", "t")) for m in range(1, 5)]
    panels = spark.createDataFrame(rows, "market_id long, role string, series string, date string, level double, pct double")
    plan = C.cross_correlation(panels.withColumn("date", F.to_date("date")))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner" in plan[plan.index("Generate posexplode"):]


def test_deliveries_are_counted_in_small_shares_without_a_sort_of_the_files(spark):
    feed = spark.createDataFrame(
        [], "obs_id long, series_id string, market_id long, obs_ts timestamp_ntz, value double, frequency string, "
        "dataset string, field string, loaded_at timestamp_ntz, remark string",
    )
    for counts in (ingest.cleaning_counts(feed), ingest.feed_quality_report(feed)):
        steps = counts._jdf.queryExecution().executedPlan().toString().splitlines()
        first = max(i for i, step in enumerate(steps) if "Exchange" in step)  # plans are printed from the end to the start
        assert "REPARTITION_BY_NUM" in steps[first] and not any("Aggregate" in step for step in steps[first:])


def test_cells_are_handed_to_owners_without_reading_the_deliveries_again(spark, tmp_path):
    day = dt.datetime(2020, 1, 31)
    rows = [(1, "a", day, 2.0, "Daily"), (None, "a", day, 4.0, "Daily"), (None, "b", day, 5.0, "Daily")]
    schema = "market_id long, series_id string, obs_ts timestamp_ntz, value double, frequency string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/deliveries")
    cells = monthly.monthly_cells(spark.read.parquet(f"{tmp_path}/deliveries"), by_owner=True)
    assert "FileScan" not in cells._jdf.queryExecution().executedPlan().toString()
    assert {(r.market_id, r.series_id): r.value for r in cells.collect()} == {(1, "a"): 3.0, (None, "b"): 5.0}
