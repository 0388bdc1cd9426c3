"""Hand-worked cases for designs, components, rolling coefficients and calendars. All values are invented."""

import datetime as dt
import math

import numpy as np
import pytest

from demandlens.operators import backtest, design, panels, selection, transform

PANEL = "market_id long, role string, series string, date date, level double, pct double"
PREDICTED = "market_id long, target string, fold int, model string, date date, role string, label double, prediction double"


def month(i):
    return dt.date(2020 + i // 12, i % 12 + 1, 1)


def test_series_of_one_name_keep_their_own_columns(spark):
    rows = [(m, "feature", s, month(0), v, None) for m, s, v in [(1, "a.1", 1.0), (1, "b.1", 2.0), (1, "c.1", 3.0), (2, "c.2", 4.0)]]
    names = spark.createDataFrame([("a.1", "Rain"), ("b.1", "Rain"), ("c.1", "Wind"), ("c.2", "Wind")], "series string, series_name string")
    panel = spark.createDataFrame(rows, PANEL)
    columns = sorted(r.name for r in panels.wide_names(panel, names).select("name").distinct().collect())
    assert columns == ["Rain (a.1)", "Rain (b.1)", "Wind"]
    wide = {r.market_id: [r[c] for c in columns] for r in panels.wide_panel(panel, names, columns, "level").collect()}
    assert wide == {1: [1.0, 2.0, 3.0], 2: [None, None, 4.0]}


def test_a_market_without_demand_gets_empty_targets(spark):
    monthly = spark.createDataFrame([(m, "x", month(i), 1.0 + i) for m in (1, 2) for i in range(3)], "market_id long, series_id string, date date, value double")
    targets = spark.createDataFrame([(1, "fuel", month(i), 5.0) for i in (1, 2, 3)], "market_id long, target string, date date, value double")
    defined = spark.createDataFrame([("fuel",), ("gas",)], "target string")
    got = panels.prepare_panels(monthly, targets, defined).where("role = 'target'").toPandas()
    own, none = got[got.market_id == 1], got[got.market_id == 2]
    assert sorted(own.date) == [month(1), month(2)] and set(own.series) == {"fuel"} and own.level.tolist() == [5.0, 5.0]
    assert sorted(zip(none.series, none.date)) == [(t, month(i)) for t in ("fuel", "gas") for i in range(3)] and none.level.isna().all()


def test_design_columns_seasons_and_chosen_series(spark):
    rows = [(1, "feature", s, month(i), None, float(i * k)) for i in range(8) for s, k in (("x", 1), ("y", -1))]
    rows += [(1, "target", "fuel", month(i), None, 100.0 + i) for i in range(8)]
    panel = spark.createDataFrame(rows, PANEL)
    imputed = transform.median_imputed_panel(panel)
    got = design.design_matrix(imputed, panel).toPandas().pivot(index="date", columns="name", values="value")
    assert got.index.tolist() == [month(i) for i in range(3, 8)]
    last = got.loc[month(7)]
    assert last[["label", "fuel_lag3", "x", "x_lag1", "y_lag3"]].tolist() == [107.0, 104.0, 7.0, 6.0, -4.0]
    assert [c for c in got if c[0] in "qm" and last[c] == 1] == ["m8", "q3"] and "m1" not in got
    chosen = spark.createDataFrame([(1, "x")], "market_id long, series string")
    few = design.design_matrix(imputed, panel, chosen=chosen).toPandas().pivot(index="date", columns="name", values="value")
    assert few.equals(got[[c for c in got if not c.startswith("y")]])
    none = design.design_matrix(imputed, panel, chosen=chosen.limit(0)).toPandas()
    assert set(none.date) == set(got.index) and not [c for c in set(none.name) if c[0] in "xy"]


def test_the_last_dates_are_held_out(spark):
    rows = [(m, "fuel", month(i), "label", 1.0) for m, n in ((1, 5), (2, 3)) for i in range(n)]
    got = design.holdout_split(spark.createDataFrame(rows, "market_id long, target string, date date, name string, value double"), 3).toPandas()
    assert sorted(zip(got.market_id, got.date, got.split)) == [(1, month(i), "train" if i < 2 else "test") for i in range(5)]


def test_calendar_and_ensemble_errors(spark):
    rows = [(1, "fuel", -1, m, month(i), "test" if i else "train", 10.0 + i, p) for m, p in (("ols", 10.0), ("gbt", 14.0)) for i in (0, 2, 3)]
    preds = spark.createDataFrame(rows, PREDICTED)
    days = selection.prediction_calendar(preds.where("model = 'ols'")).toPandas().sort_values("date")
    assert days.date.tolist() == [month(i) for i in range(4)] and days.split.tolist() == ["train", None, "test", "test"]
    assert math.isnan(days.prediction.iloc[1])
    late = selection.prediction_calendar(preds.where("model = 'ols'"), "2020-03-01")
    assert late.count() == 2
    mean = selection.ensemble(preds, ["ols", "gbt"])
    errors = {r.model: (r.n, r.mse) for r in selection.ensemble_metrics(preds, mean, ["ols", "gbt"]).collect()}
    assert errors == {"ols": (2, pytest.approx((4 + 9) / 2)), "gbt": (2, pytest.approx((4 + 1) / 2)), "ensemble": (2, pytest.approx(0.5))}
    tuned = spark.createDataFrame([(1, "fuel", -1, "gbt", month(2), "test", 12.0, 12.0, "pred")], PREDICTED + ", kind string")
    replaced = selection.with_tuned(preds, tuned).where("model = 'gbt'").collect()
    assert [r.prediction for r in replaced] == [12.0]


def test_density_has_the_stated_bandwidth(spark):
    residuals = [0.0, 1.0, 5.0]
    got = backtest.residual_density(spark.createDataFrame([("p", r) for r in residuals], "product string, residual double"), 6).toPandas()
    h = np.std(residuals, ddof=1) * 3 ** (-0.2)
    want = [sum(math.exp(-((x - r) / h) ** 2 / 2) for r in residuals) / (3 * h * math.sqrt(2 * math.pi)) for x in range(6)]
    assert np.allclose(got.sort_values("point").density, want)
