"""Null-safe statistical column expressions.

With ANSI mode on, ``corr`` on a constant series and ``x / 0`` raise errors; these
helpers return null instead and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.window import WindowSpec
from pyspark.sql import functions as F


def safe_corr(y: Column | str, x: Column | str, window: WindowSpec | None = None) -> Column:
    """Pearson r over the rows where both sides are non-null; null if a side is constant.

    Clamped to [-1, 1] against rounding. An aggregate, or a window expression when
    ``window`` is given.
    """
    y, x = F.col(y) if isinstance(y, str) else y, F.col(x) if isinstance(x, str) else x
    sxy, sxx, syy = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)
    if window is not None:
        sxy, sxx, syy = sxy.over(window), sxx.over(window), syy.over(window)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    # least/greatest skip nulls, so clamp only a defined r.
    return F.when(r.isNotNull(), F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0)))


def pair_count(y: Column | str, x: Column | str) -> Column:
    """Number of rows where both sides are non-null."""
    return F.regr_count(y, x)


def growth_pct(current: Column, previous: Column) -> Column:
    """``100 * (current / previous - 1)``; null when either is null or previous is 0."""
    return F.when(
        current.isNotNull() & previous.isNotNull() & (previous != 0),
        F.lit(100.0) * (current / previous - F.lit(1.0)),
    )


def nan_to_null(c: Column) -> Column:
    """Spark treats NaN as a value (it wins ``max`` and poisons ``avg``); make it missing."""
    return F.when(~F.isnan(c), c)


def r2_score(sse: Column, sst: Column, n: Column) -> Column:
    """``1 - SSE/SST``; with SST = 0 it is 1 for a perfect fit, else 0; null below 2 rows."""
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - sse / sst)
    )
