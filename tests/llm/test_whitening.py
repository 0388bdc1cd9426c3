"""Whitened vectors against a direct computation on small invented vectors."""

import math
from fractions import Fraction

import numpy as np

from demandlens.llm.whitening import whiten

KIND = "vec_id long, embedding array<double>, component string"


def test_whitened_vectors_match_a_direct_computation(spark):
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(60, 6)) * [3, 2, 1, 0.5, 0.2, 0.1] + 5
    rows[:, 5] = rows[:, 0]
    table = [(i, v.tolist(), "x") for i, v in enumerate(rows)] + [(100, rows[3].tolist(), "copy")] * 30
    odd = [(200, None, ""), (201, [1.0, None] + [0.0] * 4, ""), (202, [math.nan] * 6, ""), (203, [math.inf] * 6, "")]
    got = whiten(spark.createDataFrame(table + odd, KIND)).toPandas()
    x = np.floor(256 * rows).astype(int)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 90 * 4 and (got.n == 60).all() and got.identity_error.max() < 1e-9
    for c in range(1, 5):
        own = got[got.component == c].sort_values("vec_id").drop_duplicates("vec_id")
        want = (x - x.mean(0)) @ axes[:, -c] / np.sqrt(values[-c])
        sign = np.sign(want[0] * own.whitened.iloc[0])
        assert np.allclose(own.whitened[:60], sign * want, atol=1e-9)
        assert np.isclose(own.whitened.iloc[60], own.whitened.iloc[3])
        assert np.allclose(own.explained, values[-c] / values.sum())
        far = ((60 * x - x.sum(0)) ** 2).sum(1)
        assert [int(d) for d in own.deviation[:60]] == far.tolist()


def test_sums_stay_exact_beyond_64_bits(spark):
    big = 2.0**50
    rows = [(i, [big + i, -big * i], "") for i in range(5)]
    got = whiten(spark.createDataFrame(rows, KIND)).toPandas()
    x = [[256 * int(v) for v in r[1]] for r in rows]
    sums = [sum(c) for c in zip(*x)]
    far = [sum((5 * v - s) ** 2 for v, s in zip(r, sums)) for r in x]
    first = got[got.component == 1].sort_values("vec_id")
    assert [int(d) for d in first.deviation] == far
    spread = [sum(Fraction(5 * r[i] - sums[i]) ** 2 for r in x) for i in (0, 1)]
    assert np.isclose(first.explained.iloc[0], float(max(spread) / sum(spread)))


def test_vectors_without_variance_and_none_at_all(spark):
    one = whiten(spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], KIND)).toPandas()
    assert len(one) == 4 and one.whitened.isna().all() and one.explained.isna().all() and (one.n == 1).all()
    assert whiten(spark.createDataFrame([], KIND)).count() == 0
    assert whiten(spark.createDataFrame([(1, None, "")], KIND)).count() == 0
