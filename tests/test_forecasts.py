"""Forecasts months ahead, feed revisions and components on small rows made up for the tests."""

import datetime as dt

import numpy as np
import pytest
from demandlens.operators.learners import elastic_net
from demandlens.operators.revisions import indicator_revisions


def _month(i):
    return dt.date(2018 + i // 12, i % 12 + 1, 1)


def test_an_elastic_net_ends_at_the_same_minimum_from_any_start():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(30, 40))
    x[:, 7] = x[:, 3]
    y = x[:, 3] - 2 * x[:, 11] + rng.normal(size=30)
    b0, w = elastic_net(x, y, 0.1, 0.5)
    for start in (w, -w, rng.normal(size=40), np.zeros(40)):
        other, v = elastic_net(x, y, 0.1, 0.5, start=start)
        assert other == pytest.approx(b0) and np.allclose(v, w, atol=1e-8)


def test_early_values_are_those_delivered_a_month_after_the_month(spark):
    day = dt.datetime
    deliveries = [
        (1, "a", day(2020, 1, 31), 10.0, "Monthly", day(2020, 2, 5)),
        (1, "a", day(2020, 1, 31), 10.0, "Monthly", day(2020, 2, 5)),  # delivered twice
        (2, "a", day(2020, 1, 31), 11.0, "Monthly", day(2020, 3, 1)),  # corrected too late
        (3, "a", day(2020, 2, 29), 5.0, "Monthly", day(2020, 4, 2)),
        (4, "q", day(2020, 1, 31), 3.0, "Quarterly", day(2020, 3, 15)),  # late for January only
        (5, "q", day(2020, 1, 31), 4.0, "Quarterly", day(2020, 4, 10)),  # in time for March only
        (6, "d", day(2020, 1, 6), 1.0, None, day(2020, 1, 7)),
        (7, "d", day(2020, 1, 7), 3.0, "Daily", day(2020, 1, 8)),
        (8, "d", day(2020, 2, 7), float("nan"), "Daily", day(2020, 2, 8)),
    ]
    rows = [(i, s, None if s == "d" else 7, at, v, f, "historical", "px_last", loaded) for i, s, at, v, f, loaded in deliveries]
    feed = spark.createDataFrame(
        rows, "obs_id long, series_id string, market_id long, obs_ts timestamp_ntz, value double, frequency string, "
        "dataset string, field string, loaded_at timestamp_ntz",
    )
    got = {r.series_id: r for r in indicator_revisions(feed).collect()}
    assert tuple(got["a"])[2:5] == (2, 1, 1) and got["a"].mean_revision == pytest.approx(10)
    assert tuple(got["q"])[2:5] == (3, 1, 1) and got["q"].mean_revision == pytest.approx(100 / 6)
    assert tuple(got["d"]) == (None, "d", 1, 0, 0, 0.0)
