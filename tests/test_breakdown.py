"""Predictions taken apart by category of terms. All values are invented."""

import datetime as dt
import os

import pytest

from demandlens.operators import backtest as B

PANEL = "market_id long, role string, series string, date date, level double"
TERMS = "position int, product string, category string, variable string, coef double, scaling double, lag int"


def month(i):
    return dt.date(2018 + i // 12, i % 12 + 1, 1)


def test_categories_of_a_worked_case(spark):
    rows = [(1, "feature", "r.1", month(i), float(i)) for i in range(15)] + [(1, "feature", "gap.1", month(i), None) for i in range(15)]
    rows += [(1, "target", "fuel", month(i), None if i == 4 else 2.0) for i in range(15)]
    panels = spark.createDataFrame(rows, PANEL)
    names = spark.createDataFrame([("r.1", "Rain"), ("gap.1", "Gap")], "series string, series_name string")
    terms = spark.createDataFrame([
        (1, "fuel", "Intercept", "(blank)", 100.0, 1.0, 0), (2, "fuel", "Season", "3", 7.0, 1.0, 0), (3, "fuel", "Weather", "Rain", 2.0, 10.0, 1),
        (4, "fuel", "Other", "fuel", 1.0, 0.0, 2), (5, "fuel", "Other", "Nothing", 50.0, 1.0, 3),
    ], TERMS)
    got = B.prediction_breakdown(panels, names, B.linear_spec_terms(terms, with_category=True)).toPandas()
    assert sorted(set(got.date)) == [month(i) for i in range(2, 15) if i != 6]
    at = got.set_index(["date", "category"])
    assert at.contribution[month(2)].to_dict() == pytest.approx({"Intercept": 100.0, "Season": 7.0, "Weather": 0.2, "Other": 2.0})
    assert at.change[month(14)].to_dict() == pytest.approx({"Intercept": 0.0, "Season": 0.0, "Weather": 2.4, "Other": 0.0})
    assert at.change[month(13)].isna().all()
