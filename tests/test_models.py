"""Model fits on a planted signal built here (values invented): laws, not library parity."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandlens.operators import models as M
from demandlens.operators import selection as V
from demandlens.operators.design import expanding_folds


def _design(spark, n=60, p=6, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, p))
    y = 3.0 * x[:, 2] + 0.1 * rng.normal(size=n)
    dates = [dt.date(2015 + i // 12, i % 12 + 1, 1) for i in range(n)]
    rows = []
    for i, d in enumerate(dates):
        role = "test" if i >= n - 12 else "train"
        rows.append((1, "t", d, role, "label", float(y[i])))
        rows += [(1, "t", d, role, f"c{j}", float(x[i, j])) for j in range(p)]
    return spark.createDataFrame(rows, "market_id long, target string, date date, role string, name string, value double"), x, y


@pytest.fixture(scope="module")
def store(spark):
    rows, _, _ = _design(spark)
    fams = [(f, f, {}) for f in M.FAMILIES]
    return M.save_store(M.fit_groups(rows, fams, standardize=True))


def test_tree_predictions_stay_in_train_range_and_beat_the_mean(store):
    p = M.predictions(store).toPandas()
    train = p[(p.role == "train") & (p.model == "random_forest")]
    lo, hi = train.label.min(), train.label.max()
    for model in ("random_forest", "gbt", "sampled_gbt"):
        rows = p[p.model == model]
        test = rows[rows.role == "test"]
        mean_mse = ((test.label - train.label.mean()) ** 2).mean()
        assert ((test.prediction - test.label) ** 2).mean() < mean_mse
        if model == "random_forest":
            assert rows.prediction.between(lo - 1e-9, hi + 1e-9).all()
        else:
            tr = rows[rows.role == "train"]
            assert ((tr.prediction - tr.label) ** 2).mean() < tr.label.var(ddof=0)


def test_planted_column_ranks_first(spark, store):
    names = spark.createDataFrame([(1, "t", f"c{j}") for j in range(6)], "market_id long, target string, feature string")
    imp = M.feature_importance(store, names).toPandas()
    for model, g in imp.groupby("model"):
        assert g.sort_values("rank").feature.iloc[0] == "c2"
        assert abs(g.importance.sum() - 1.0) < 1e-9 and (g.importance >= 0).all()


def test_ols_matches_numpy_and_intercept_is_label_mean(spark, store):
    terms = M.linear_terms(store).filter("model = 'ols'").toPandas().set_index("term")
    rows, x, y = _design(spark)
    xt, yt = x[:-12], y[:-12]
    z = (xt - xt.mean(0)) / xt.std(0)
    coef = np.linalg.lstsq(z, yt - yt.mean(), rcond=None)[0]
    assert abs(terms.loc["intercept", "coef"] - yt.mean()) < 1e-9
    assert np.allclose([terms.loc[f"c{j}", "coef"] for j in range(6)], coef, atol=1e-8)


def test_min_norm_when_columns_outnumber_rows():
    from demandlens.operators.learners import ols_min_norm

    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(8, 20)), rng.normal(size=8)
    b0, w = ols_min_norm(x, y)
    xc = x - x.mean(0)
    assert np.allclose(w, np.linalg.pinv(xc) @ (y - y.mean()))


def test_folds_train_before_test_and_cv_summary_picks_best(spark):
    rows, _, _ = _design(spark)
    folds = expanding_folds(rows.select("market_id", "target", "date").distinct())
    fr = rows.drop("role").join(folds, ["market_id", "target", "date"])
    st = M.fit_groups(fr, [("ols", "ols", {}), ("elastic_net", "elastic_net", {})], True, False, True)
    cv = V.cv_metrics(M.predictions(st))
    s = V.cv_summary(cv).toPandas()
    best = s[s.best]
    assert len(best) == 1 and best.role.iloc[0] == "test"
    test = s[s.role == "test"].set_index("model")
    assert best.model.iloc[0] == test.r2_mean.idxmax()


def test_ensemble_lies_between_members(spark):
    rows, _, _ = _design(spark)
    members = ["elastic_net", "random_forest", "gbt", "sampled_gbt"]
    p = M.predictions(M.fit_groups(rows, [(m, m, {}) for m in members], False, False))
    e = V.ensemble(p, members).toPandas()
    span = p.filter("role = 'test'").groupBy("date").agg(F.min("prediction").alias("lo"), F.max("prediction").alias("hi")).toPandas()
    j = e.merge(span, on="date")
    assert (j.n_members == 4).all() and ((j.prediction >= j.lo - 1e-9) & (j.prediction <= j.hi + 1e-9)).all()


def _brute_best_split(x, y, w, rows, min_leaf):
    """Best weighted-SSE drop over every column and every midpoint, by enumeration."""
    best = -np.inf
    ws, s = w[rows].sum(), (w[rows] * y[rows]).sum()
    for f in range(x.shape[1]):
        vals = np.unique(x[rows, f])
        for a, b in zip(vals[:-1], vals[1:]):
            left = x[rows, f] <= (a + b) / 2.0
            lr, rr = rows[left], rows[~left]
            if lr.size < min_leaf or rr.size < min_leaf:
                continue
            lw, rw = w[lr].sum(), w[rr].sum()
            ls, rs = (w[lr] * y[lr]).sum(), (w[rr] * y[rr]).sum()
            best = max(best, ls * ls / lw + rs * rs / rw - s * s / ws)
    return best


@pytest.mark.parametrize("min_leaf", [1, 3])
def test_every_tree_split_is_the_best_split(min_leaf):
    from demandlens.operators.learners import grow_tree

    rng = np.random.default_rng(7)
    n = 40
    x = rng.normal(size=(n, 5))
    x[:, 1] = np.round(x[:, 1])  # repeated values: splits only between distinct values
    x[:, 3] = 2.0  # a constant column never splits
    y = x[:, 0] + np.round(rng.normal(size=n), 1)
    w = np.bincount(rng.integers(0, n, n), minlength=n).astype(float)  # bootstrap counts, some zero
    tree = grow_tree(x, y, w, max_depth=4, min_leaf=min_leaf)
    rows_of = {0: np.flatnonzero(w > 0)}
    for node in range(len(tree.value)):
        rows = rows_of[node]
        f = tree.feature[node]
        if f < 0:
            continue
        assert f != 3
        best = _brute_best_split(x, y, w, rows, min_leaf)
        assert tree.gain[node] == pytest.approx(best, rel=1e-9, abs=1e-9)
        go = x[rows, f] <= tree.threshold[node]
        rows_of[tree.left[node]], rows_of[tree.right[node]] = rows[go], rows[~go]
        assert go.sum() >= min_leaf and (~go).sum() >= min_leaf
        assert tree.value[tree.left[node]] == pytest.approx(np.average(y[rows[go]], weights=w[rows[go]]))


@pytest.mark.parametrize("family", ["random_forest", "gbt", "sampled_gbt", "elastic_net"])
def test_shared_fits_give_every_candidate_its_own_predictions(family):
    grids = {
        "random_forest": {"n_trees": [3, 7], "max_depth": [None, 2, 4], "min_split": [2, 6, 11], "min_leaf": [1, 3]},
        "gbt": {"n_trees": [3, 7], "rate": [0.1], "max_depth": [2, 3], "subsample": [0.8, 1.0]},
        "sampled_gbt": {"n_trees": [3, 7], "max_depth": [2, 3], "feature_fraction": [0.5, 1.0]},
        "elastic_net": {"alpha": [0.1, 1.0], "l1_ratio": [0.5]},
    }
    rng = np.random.default_rng(5)
    x, new = rng.normal(size=(50, 6)), rng.normal(size=(20, 6))
    x[:, 1] = np.round(x[:, 1])
    y = x[:, 0] + x[:, 1] ** 2 + 0.1 * rng.normal(size=50)
    fits = V.shared_fits(family, grids[family])
    assert sorted(i for fit in fits for i, _ in fit) == list(range(len(V.candidates(grids[family]))))
    if family == "random_forest":
        assert len(fits) == 2
    for fit in fits:
        together = V.candidate_predictions(family, [p for _, p in fit], x, y, new)
        for (_, params), got in zip(fit, together):
            assert np.array_equal(got, M.predict(M.fit_model(family, x, y, params), new))


def test_boosted_candidates_that_try_every_column_share_a_fit_by_depth():
    assert len(V.shared_fits("gbt", V.DEFAULT_GRIDS["gbt"])) == 3
    assert len(V.shared_fits("sampled_gbt", V.DEFAULT_GRIDS["sampled_gbt"])) == 3 + 3 * 3 * 2


def test_grid_search_selects_the_candidate_of_separate_fits(spark):
    rows, x, y = _design(spark)
    grid = {"n_trees": [2, 5], "max_depth": [None, 1], "min_split": [2], "min_leaf": [1, 4]}
    best = spark.createDataFrame([(1, "t", "random_forest")], "market_id long, target string, family string")
    got = V.grid_search(rows, best, {"random_forest": grid}, n_splits=3).toPandas().sort_values("candidate")
    x, y, size = x[:48], y[:48], 48 // 4
    want = []
    for params in V.candidates(grid):
        errors = []
        for start in (12, 24, 36):
            guess = M.predict(M.fit_model("random_forest", x[:start], y[:start], params), x[start : start + size])
            errors.append(np.mean((guess - y[start : start + size]) ** 2))
        want.append(np.mean(errors))
    assert np.allclose(got.cv_mse, want, rtol=1e-9)
    assert got[got.selected].candidate.tolist() == [int(np.argmin(want))]
    assert got.holdout_rmse.notna().tolist() == got.selected.tolist()


@pytest.mark.parametrize("alpha, l1_ratio", [(0.001, 0.1), (0.001, 0.9), (0.1, 0.5), (1.0, 0.5), (0.1, 1.0)])
def test_elastic_net_meets_the_optimality_conditions_on_trending_and_equal_columns(alpha, l1_ratio):
    from demandlens.operators.learners import elastic_net

    rng = np.random.default_rng(11)
    walks = rng.normal(size=(63, 20)).cumsum(axis=0) * 10.0 ** rng.integers(-2, 4, 20) + 1000.0
    x = np.hstack([walks[3 - lag : 63 - lag] for lag in range(4)])
    x[:, 5], x[:, 7] = x[:, 6], 3.0
    y = x[:, :5].sum(axis=1) + rng.normal(size=60)
    b0, w = elastic_net(x, y, alpha, l1_ratio)
    error = y - b0 - x @ w
    assert abs(error.mean()) < 1e-6 * np.abs(y).mean()
    xc = x - x.mean(axis=0)
    pull = xc.T @ error / 60 - alpha * (1 - l1_ratio) * w
    bound = alpha * l1_ratio
    slack = 1e-6 * np.abs(xc.T @ (y - y.mean()) / 60).max()
    assert np.all(np.abs(pull) <= bound + slack)
    assert np.allclose(pull[w != 0], bound * np.sign(w[w != 0]), atol=slack)
    assert w[7] == 0.0


def test_elastic_net_of_a_constant_label_has_no_slopes():
    from demandlens.operators.learners import elastic_net

    b0, w = elastic_net(np.arange(12.0).reshape(6, 2), np.full(6, 4.0))
    assert b0 == 4.0 and not w.any()


def test_stored_items_suffice_to_score_every_model(spark, store):
    items = M.stored_items(store).toPandas()
    _, x, _ = _design(spark)
    z = (x - x[:-12].mean(0)) / x[:-12].std(0)

    def leaf(nodes, row):
        at = nodes.loc[0]
        while at.feature is not None:
            at = nodes.loc[at.left_node if row[int(at.feature[1:])] <= at.threshold else at.right_node]
        return at.value

    for model, own in items.groupby("model"):
        want = own[own.kind == "prediction"].sort_values("date").value.to_numpy()[-3:]
        if model in ("ols", "elastic_net"):
            terms = own[own.kind == "term"].set_index("term")
            got = [terms.loc["intercept"].value + sum(
                terms.loc[f"c{j}"].value * (row[j] - terms.loc[f"c{j}"]["mean"]) / terms.loc[f"c{j}"]["std"] for j in range(6)
            ) for row in x[-3:]]
        else:
            trees = [t.set_index("node") for _, t in own[own.kind == "node"].groupby("tree")]
            got = [(np.mean if model == "random_forest" else np.sum)([leaf(t, row) for t in trees]) for row in z[-3:]]
        assert np.allclose(got, want)


def _signal(seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(60, 8))
    x[:, 1] = np.round(x[:, 1])
    return x, x[:, 0] + x[:, 1] ** 2 + 0.1 * rng.normal(size=60)


def test_trees_that_grow_together_equal_trees_grown_alone():
    from demandlens.operators import learners as L

    x, y = _signal()
    rng = np.random.default_rng(1)
    weights = np.array([np.bincount(rng.integers(0, 60, 60), minlength=60) for _ in range(5)], dtype=float)
    labels = y + rng.normal(size=(5, 60))
    together = L.grow_trees(L.Sorted.of(x, 5), labels, weights)
    for tree, label, w in zip(together, labels, weights):
        alone = L.grow_tree(x, label, w)
        for part in ("feature", "threshold", "left", "right", "value", "gain", "size"):
            assert np.array_equal(getattr(tree, part), getattr(alone, part))
        assert np.allclose(tree.predict(x)[w > 0], label[w > 0])  # grown until every row has its own leaf


@pytest.mark.parametrize("family", ["random_forest", "gbt"])
def test_folds_fitted_together_equal_folds_fitted_alone(family):
    from demandlens.operators import models as M

    x, y = _signal()
    train = np.array([np.arange(60) < stop for stop in (10, 30, 50)])
    for model, rows in zip(M.fit_models(family, x, y, train, {"n_trees": 12}), train):
        assert np.array_equal(model.predict(x), M.fit_model(family, x[rows], y[rows], {"n_trees": 12}).predict(x))
