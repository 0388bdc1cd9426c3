"""Backtest linear demand models given as a table of coefficients.

A coefficient table names, per product, an intercept, month terms (variable 1..12)
and variable terms (a series or target name with a scale and a lag). Scoring is a
join of the fixed-size term table to the long panel plus one aggregate, for every
product and market in one plan.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions.stats import r2_score
from demandlens.operators.panels import FEATURE, TARGET
from demandlens.operators.targets import fits_broadcast

INTERCEPT_NAME = "(blank)"


def linear_spec_terms(model_terms: DataFrame, with_category: bool = False) -> DataFrame:
    """Normalize coefficient rows into (product, kind, variable, coef, scale, lag[, category]).

    The intercept is the first intercept-like row by position; rows whose variable is
    an integer 1..12 are month terms (scale 1, lag 0); other rows are variable terms
    with scaling 0 read as 1. A repeated variable takes its later position.
    """
    t = model_terms.withColumn(
        "_is_icpt", (F.col("category") == "Intercept") | (F.col("variable") == INTERCEPT_NAME)
    ).withColumn(
        "_month",
        F.when(F.col("variable").rlike("^[0-9]+$"), F.col("variable").try_cast("int")),
    )
    kind = (
        F.when(F.col("_is_icpt"), F.lit("intercept"))
        .when(F.col("_month").between(1, 12), F.lit("month"))
        .otherwise(F.lit("variable"))
    )
    t = t.withColumn("kind", kind).withColumn(
        "variable", F.when(F.col("kind") == "intercept", F.lit(INTERCEPT_NAME)).otherwise(F.col("variable"))
    )
    first_icpt = Window.partitionBy("product", "kind", "variable").orderBy(F.col("position").asc())
    last_term = Window.partitionBy("product", "kind", "variable").orderBy(F.col("position").desc())
    pick = F.when(F.col("kind") == "intercept", F.row_number().over(first_icpt)).otherwise(
        F.row_number().over(last_term)
    )
    chosen = t.withColumn("_pick", pick).filter(F.col("_pick") == 1)
    is_var = F.col("kind") == "variable"
    return chosen.select(
        "product",
        "kind",
        "variable",
        "coef",
        F.when(is_var & (F.col("scaling") != 0), F.col("scaling")).otherwise(F.lit(1.0)).alias("scale"),
        F.when(is_var, F.col("lag")).otherwise(F.lit(0)).cast("int").alias("lag"),
        *(["category"] if with_category else []),
    )


def named_levels(panels: DataFrame, names: DataFrame) -> DataFrame:
    """Panel levels keyed by the name a coefficient table uses.

    Features are named by their catalog display name (unique within a market), targets
    by their own name; uncatalogued features have no name and match no term.
    """
    f = panels.filter(F.col("role") == FEATURE).join(names, "series", "left").select(
        "market_id", "role", "series", F.col("series_name").alias("name"), "date", "level"
    )
    t = panels.filter(F.col("role") == TARGET).select(
        "market_id", "role", "series", F.col("series").alias("name"), "date", "level"
    )
    return f.unionByName(t)


def _shared_dates(levels: DataFrame) -> DataFrame:
    """Dates on both the feature and target grids, with the number of null levels."""
    return (
        levels.groupBy("market_id", "date")
        .agg(
            F.max((F.col("role") == FEATURE).cast("int")).alias("_f"),
            F.max((F.col("role") == TARGET).cast("int")).alias("_t"),
            F.sum(F.col("level").isNull().cast("int")).alias("_nulls"),
        )
        .filter((F.col("_f") == 1) & (F.col("_t") == 1))
    )


def backtest_rows(panels: DataFrame, names: DataFrame, terms: DataFrame) -> DataFrame:
    """Actuals, predictions and residuals per market, product and usable date.

    Dates are those on both the feature and target grids. With L the largest lag of any
    term, a date is usable when it has L earlier dates and no series of the market has a
    null level on it or on its L predecessors.
    """
    levels = named_levels(panels, names)
    both = _shared_dates(levels)
    # The coefficient table is user-authored; it is broadcast only after its size is checked.
    hint = F.broadcast if fits_broadcast(terms) else (lambda d: d)
    # One number from the fixed-size term table; window frame bounds must be literals.
    max_lag = int(terms.agg(F.max("lag")).first()[0] or 0)
    w = Window.partitionBy("market_id").orderBy("date")
    look = w.rowsBetween(-max_lag, 0)
    dates = both.select(
        "market_id",
        "date",
        (F.row_number().over(w) - 1).alias("pos"),
        F.max((F.col("_nulls") > 0).cast("int")).over(look).alias("_bad"),
    )
    usable = dates.filter((F.col("pos") >= max_lag) & (F.col("_bad") == 0))

    vals = levels.filter(F.col("name").isNotNull()).join(dates.select("market_id", "date", "pos"), ["market_id", "date"])
    var_terms = terms.filter(F.col("kind") == "variable").select(
        "product", F.col("variable").alias("name"), "coef", "scale", "lag"
    )
    contrib = (
        vals.join(hint(var_terms), "name")
        .select(
            "market_id",
            "product",
            (F.col("pos") + F.col("lag")).alias("pos"),
            (F.col("coef") * F.col("level") / F.col("scale")).alias("c"),
        )
        .groupBy("market_id", "product", "pos")
        .agg(F.sum("c").alias("c"))
    )
    actual = levels.filter(F.col("role") == TARGET).select(
        "market_id", F.col("series").alias("product"), "date", F.col("level").alias("actual")
    )
    icpt = terms.filter(F.col("kind") == "intercept").select("product", F.col("coef").alias("icpt"))
    months = terms.filter(F.col("kind") == "month").select(
        "product", F.col("variable").cast("int").alias("month"), F.col("coef").alias("mcoef")
    )
    rows = (
        usable.join(actual, ["market_id", "date"])
        .join(hint(icpt), "product")
        .withColumn("month", F.month("date"))
        .join(hint(months), ["product", "month"], "left")
        .join(contrib, ["market_id", "product", "pos"], "left")
    )
    predicted = F.col("icpt") + F.coalesce("c", F.lit(0.0)) + F.coalesce("mcoef", F.lit(0.0))
    return rows.select(
        "market_id",
        "product",
        "date",
        "actual",
        predicted.alias("predicted"),
        (F.col("actual") - predicted).alias("residual"),
    )


def prediction_breakdown(panels: DataFrame, names: DataFrame, terms: DataFrame) -> DataFrame:
    """What each category of ``terms`` adds to a product's prediction, and how that changed in a year.

    Returns market_id, product, date, category, contribution and change (null without a value
    twelve months earlier). A date counts once every variable the market has is known, ``lag``
    rows earlier; gaps in other series do not matter. ``terms`` come with their category.
    """
    levels = named_levels(panels, names)
    place = F.row_number().over(Window.partitionBy("market_id").orderBy("date"))
    dates = _shared_dates(levels).select("market_id", "date", place.alias("pos"))
    hint = F.broadcast if fits_broadcast(terms) else (lambda d: d)
    keys = ["market_id", "product"]
    variables = terms.filter(F.col("kind") == "variable").withColumnRenamed("variable", "name")
    own = levels.filter(F.col("name").isNotNull()).join(dates, ["market_id", "date"]).join(hint(variables), "name")
    needed = own.select(*keys, "role", "series", "name").distinct().groupBy(*keys).agg(F.count("*").alias("needed"))
    parts = own.select(*keys, (F.col("pos") + F.col("lag")).alias("pos"), "category", (F.col("coef") * F.col("level") / F.col("scale")).alias("part"))
    known = parts.groupBy(*keys, "pos").agg(F.count("part").alias("known"))
    products = terms.select(F.collect_set("product")).scalar()
    every = dates.withColumn("products", products).select("market_id", "date", "pos", F.explode("products").alias("product"))
    rows = every.join(needed, keys, "left").join(known, [*keys, "pos"], "left")
    rows = rows.filter(F.coalesce("known", F.lit(0)) == F.coalesce("needed", F.lit(0))).select(*keys, "date", "pos")
    fixed = terms.filter((F.col("kind") == "intercept") | (F.col("kind") == "month")).select(
        "product", "category", F.when(F.col("kind") == "month", F.col("variable").cast("int")).alias("month"), F.col("coef").alias("part")
    )
    always = rows.join(hint(fixed), "product").filter(F.col("month").isNull() | (F.col("month") == F.month("date")))
    sums = parts.unionByName(always.select(*keys, "pos", "category", "part")).groupBy(*keys, "pos", "category").agg(F.sum("part").alias("part"))
    found = rows.join(hint(terms.select("product", "category").distinct()), "product").join(sums, [*keys, "pos", "category"], "left")
    found = found.select(*keys, "date", "category", F.coalesce("part", F.lit(0.0)).alias("contribution"))
    before = found.select(*keys, F.add_months("date", 12).alias("date"), "category", F.col("contribution").alias("before"))
    return found.join(before, [*keys, "date", "category"], "left").select(
        *keys, "date", "category", "contribution", (F.col("contribution") - F.col("before")).alias("change")
    )


def unresolved_terms(terms: DataFrame, panels: DataFrame, names: DataFrame) -> DataFrame:
    """Per product, the number of variable terms whose name matches no series or target."""
    known = named_levels(panels, names).select("name").filter(F.col("name").isNotNull()).distinct()
    v = terms.filter(F.col("kind") == "variable").select("product", F.col("variable").alias("name"))
    missing = v.join(known, "name", "left_anti").groupBy("product").agg(F.count(F.lit(1)).alias("n_unresolved"))
    return terms.select("product").distinct().join(missing, "product", "left").select(
        "product", F.coalesce("n_unresolved", F.lit(0)).cast("long").alias("n_unresolved")
    )


def regression_metrics(pred: DataFrame, by: list[str], actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """n, MSE, RMSE, MAE and R² per group over rows with both values present.

    R² = 1 − SSE/SST around the actual mean; with SST = 0 it is 1 for a perfect fit,
    else 0; every metric is null below two rows.
    """
    rows = pred.filter(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    err = F.col(actual) - F.col(predicted)
    g = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("sse"),
        F.sum(F.abs(err)).alias("sae"),
        F.var_pop(actual).alias("_vp"),
    )
    ok = F.col("n") >= 2
    mse = F.col("sse") / F.col("n")
    return g.select(
        *by,
        F.col("n").cast("long"),
        F.when(ok, mse).alias("mse"),
        F.when(ok, F.sqrt(mse)).alias("rmse"),
        F.when(ok, F.col("sae") / F.col("n")).alias("mae"),
        r2_score(F.col("sse"), F.col("_vp") * F.col("n"), F.col("n")).alias("r2"),
    )


def residual_histogram(rows: DataFrame, bins: int = 30, by: str = "product") -> DataFrame:
    """Counts of residuals in ``bins`` equal-width bins per group; the last bin is closed.

    The per-group range is a tiny aggregate joined back; the bin counts are a partial
    aggregate, so no group's residuals are gathered in one place.
    """
    r = rows.filter(F.col("residual").isNotNull()).select(by, "residual")
    rng = r.groupBy(by).agg(F.min("residual").alias("lo"), F.max("residual").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    binned = r.join(rng, by).select(
        by,
        F.when(F.col("hi") == F.col("lo"), F.lit(1))
        .otherwise(F.least(F.floor((F.col("residual") - F.col("lo")) / width) + 1, F.lit(bins)))
        .cast("int")
        .alias("bin"),
    )
    counts = binned.groupBy(by, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select(by, "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, [by, "bin"], "left").select(
        by,
        F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("lo") + F.col("bin") * width).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def residual_density(rows: DataFrame, points: int = 200, by: str = "product") -> DataFrame:
    """Gaussian kernel density of residuals on an even grid per group.

    Bandwidth ``s · n^(−1/5)`` with s the sample std. Each residual adds its kernel to
    every grid point inside its own task (an array of ``points`` values, exploded and
    summed map-side), so only ``points`` partial sums per group and task are shuffled.
    """
    r = rows.filter(F.col("residual").isNotNull()).select(by, "residual")
    stats = (
        r.groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.stddev_samp("residual").alias("s"),
            F.min("residual").alias("lo"),
            F.max("residual").alias("hi"),
        )
        .filter((F.col("n") >= 2) & (F.col("s") > 0))
        .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
        .withColumn("step", (F.col("hi") - F.col("lo")) / (points - 1))
    )
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    kernel = F.transform(
        F.sequence(F.lit(0), F.lit(points - 1)),
        lambda j: F.exp(-F.pow((F.col("lo") + j * F.col("step") - F.col("residual")) / F.col("h"), 2) / 2),
    )
    dens = (
        r.join(stats, by)
        .select(by, "n", "h", "lo", "step", F.posexplode(kernel).alias("j", "k"))
        .groupBy(by, "j")
        .agg(F.sum("k").alias("k"), F.first("n").alias("n"), F.first("h").alias("h"), F.first("lo").alias("lo"), F.first("step").alias("step"))
    )
    return dens.select(
        by,
        (F.col("j") + 1).cast("int").alias("point"),
        (F.col("lo") + F.col("j") * F.col("step")).alias("x"),
        (F.col("k") / (F.col("n") * F.col("h")) * norm).alias("density"),
    )
