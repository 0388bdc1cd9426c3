"""Aligned monthly feature and target panels per market, and reports on them.

The canonical form is long: ``(market_id, role, series, date, level, pct)``. Every
series gets a row on every date of its market's grid (features and targets have
separate grids), so shifts count grid rows exactly as a wide table would. Windows are
partitioned by (market, role, series); one partition is one series' months, whose
count is bounded by the time span, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions.stats import growth_pct
from demandlens.operators.ingest import UNKNOWN

PANEL_COLUMNS = ["market_id", "role", "series", "date", "level", "pct"]
FEATURE, TARGET = "feature", "target"


def series_window(*extra: str) -> Window:
    return Window.partitionBy("market_id", "role", "series", *extra).orderBy("date")


def _on_grid(values: DataFrame, members: DataFrame, grid: DataFrame, role: str) -> DataFrame:
    """One row per (market, member series, grid date) with the member's level or null.

    ``values``: (lk, series, date, level) where ``lk`` is the owning market, null for
    series shared by all markets. ``members``: (market_id, series, lk). ``grid``:
    (market_id, dates array). The shared series' lookup key is null for every market;
    adaptive skew-join handling splits that key if it grows large.
    """
    rows = members.join(grid, "market_id").select(
        "market_id", "series", "lk", F.explode("dates").alias("date")
    )
    joined = rows.join(
        values.withColumnRenamed("lk", "v_lk").withColumnRenamed("series", "v_series").withColumnRenamed("date", "v_date"),
        F.col("lk").eqNullSafe(F.col("v_lk"))
        & (F.col("series") == F.col("v_series"))
        & (F.col("date") == F.col("v_date")),
        "left",
    )
    return joined.select("market_id", F.lit(role).alias("role"), "series", "date", "level")


def with_pct(rows: DataFrame, periods: int = 1, out: str = "pct") -> DataFrame:
    """Percent change against ``periods`` grid rows earlier, both sides forward-filled.

    Null on the first ``periods`` rows, where either side is null, or where the earlier
    value is 0.
    """
    w = series_window()
    ff = rows.withColumn(
        "_ff", F.last("level", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return ff.withColumn(out, growth_pct(F.col("_ff"), F.lag("_ff", periods).over(w))).drop("_ff")


def prepare_panels(monthly: DataFrame, targets: DataFrame, target_names: DataFrame) -> DataFrame:
    """Align features and targets per market as levels and percent changes.

    ``monthly``: the monthly panel made ``by_owner``, so that a null ``market_id`` marks a
    series shared by every market. ``targets``: (market_id, target, date, value). ``target_names``: one
    ``target`` column naming every defined target, used for markets without demand.

    Order: grid, percent change, trim to the span both grids cover. A market without
    targets keeps all feature dates and gets null rows for every defined target.
    """
    feats = monthly.select(
        F.col("market_id").alias("lk"), F.col("series_id").alias("series"), "date", F.col("value").alias("level")
    )
    tgt = targets.select(
        F.col("market_id").alias("lk"), F.col("target").alias("series"), "date", F.col("value").alias("level")
    )
    own = feats.filter(F.col("lk").isNotNull())
    shared = feats.filter(F.col("lk").isNull())

    markets = own.select(F.col("lk").alias("market_id")).union(tgt.select(F.col("lk").alias("market_id"))).distinct()
    shared_series = shared.select(F.sort_array(F.collect_set("series"))).scalar()
    shared_dates = shared.select(F.collect_set("date")).scalar()

    empty_dates = F.array().cast("array<date>")
    own_dates = own.groupBy(F.col("lk").alias("market_id")).agg(F.collect_set("date").alias("d"))
    fgrid = markets.join(own_dates, "market_id", "left").select(
        "market_id",
        F.sort_array(F.array_union(F.coalesce("d", empty_dates), F.coalesce(shared_dates, empty_dates))).alias("dates"),
    )
    fmembers = own.select(F.col("lk").alias("market_id"), "series", "lk").distinct().unionByName(
        markets.select(
            "market_id",
            F.explode(F.coalesce(shared_series, F.array().cast("array<string>"))).alias("series"),
            F.lit(None).cast("long").alias("lk"),
        )
    )
    tgrid = tgt.groupBy(F.col("lk").alias("market_id")).agg(F.sort_array(F.collect_set("date")).alias("dates"))
    tmembers = tgt.select(F.col("lk").alias("market_id"), "series", "lk").distinct()

    frows = with_pct(_on_grid(feats, fmembers, fgrid, FEATURE))
    trows = with_pct(_on_grid(tgt, tmembers, tgrid, TARGET))

    span = fgrid.join(tgrid.withColumnRenamed("dates", "tdates"), "market_id", "left").select(
        "market_id",
        F.when(
            F.col("tdates").isNotNull(), F.greatest(F.array_min("dates"), F.array_min("tdates"))
        ).alias("lo"),
        F.when(F.col("tdates").isNotNull(), F.least(F.array_max("dates"), F.array_max("tdates"))).alias("hi"),
        F.col("tdates").isNotNull().alias("has_targets"),
    )
    rows = frows.unionByName(trows).join(span, "market_id")
    rows = rows.filter(~F.col("has_targets") | F.col("date").between(F.col("lo"), F.col("hi")))

    defined = target_names.select(F.sort_array(F.collect_set("target"))).scalar()
    placeholders = (
        span.filter(~F.col("has_targets"))
        .join(fgrid, "market_id")
        .select("market_id", F.explode("dates").alias("date"), defined.alias("_t"))
        .select(
            "market_id",
            F.lit(TARGET).alias("role"),
            F.explode("_t").alias("series"),
            "date",
            F.lit(None).cast("double").alias("level"),
            F.lit(None).cast("double").alias("pct"),
        )
    )
    return rows.select(*PANEL_COLUMNS).unionByName(placeholders)


def percent_panel(panels: DataFrame) -> DataFrame:
    """Percent changes alone, without the dates on which no series of the role has one."""
    dates = panels.filter(F.col("pct").isNotNull()).select("market_id", "role", "date").distinct()
    return panels.drop("level").join(dates, ["market_id", "role", "date"], "left_semi")


def category_map(monthly: DataFrame) -> DataFrame:
    """One category per observed (market_id, series_id); catalog misses are 'Unknown'."""
    return monthly.groupBy("market_id", "series_id").agg(
        F.coalesce(F.max("category"), F.lit(UNKNOWN)).alias("category")
    )


def series_categories(monthly: DataFrame) -> DataFrame:
    """Category by series id (ids are unique across markets), for panel lookups."""
    return monthly.groupBy(F.col("series_id").alias("series")).agg(F.max("category").alias("category"))


def series_names(monthly: DataFrame) -> DataFrame:
    """Display name by series id; names repeat across markets, ids do not."""
    return monthly.groupBy(F.col("series_id").alias("series")).agg(F.max("series_name").alias("series_name"))


def lagged_panel(panels: DataFrame, max_lag: int = 12) -> DataFrame:
    """Each level 1..max_lag grid rows earlier, one row per (series, date, lag)."""
    w = series_window()
    lags = F.array(*[F.lag("level", k).over(w) for k in range(1, max_lag + 1)])
    return panels.select("market_id", "role", "series", "date", lags.alias("_l")).select(
        "market_id",
        "role",
        "series",
        "date",
        F.posexplode("_l").alias("_p", "value"),
    ).select("market_id", "role", "series", "date", (F.col("_p") + 1).cast("int").alias("lag"), "value")


def complete_dates(panels: DataFrame) -> DataFrame:
    """Dates on both grids where every series of the market has a level."""
    per_date = panels.groupBy("market_id", "date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("level").alias("n_values"),
        F.max((F.col("role") == FEATURE).cast("int")).alias("has_f"),
        F.max((F.col("role") == TARGET).cast("int")).alias("has_t"),
    )
    n_series = panels.groupBy("market_id").agg(
        F.count_distinct("role", "series").alias("n_series")
    )
    return (
        per_date.join(n_series, "market_id")
        .filter(
            (F.col("has_f") == 1)
            & (F.col("has_t") == 1)
            & (F.col("n_values") == F.col("n_series"))
            & (F.col("n_rows") == F.col("n_series"))
        )
        .select("market_id", "date", F.col("n_series").cast("long"))
    )


def latest_snapshot(panels: DataFrame) -> DataFrame:
    """The rows of each market's largest panel date, nulls included."""
    last = panels.groupBy("market_id").agg(F.max("date").alias("date"))
    return panels.join(last, ["market_id", "date"], "left_semi").select(*PANEL_COLUMNS)


def yoy_growth(panels: DataFrame, periods: int = 12) -> DataFrame:
    """Year-over-year growth of each target beside its level."""
    t = panels.filter(F.col("role") == TARGET).select("market_id", "role", "series", "date", "level")
    return with_pct(t, periods, "yoy").select("market_id", "series", "date", "level", "yoy")


def missing_counts(panels: DataFrame) -> DataFrame:
    """Grid rows with a null level per feature series, where there are any."""
    return (
        panels.filter(F.col("role") == FEATURE)
        .groupBy("market_id", "series")
        .agg(F.sum(F.col("level").isNull().cast("long")).alias("n_missing"))
        .filter(F.col("n_missing") > 0)
    )


def select_mode(panels: DataFrame, mode: str) -> DataFrame:
    """The level or percent value of every panel row as ``value``."""
    if mode not in ("level", "pct"):
        raise ValueError(f"mode must be 'level' or 'pct', not {mode!r}")
    return panels.select("market_id", "role", "series", "date", F.col(mode).alias("value"))


def column_name() -> F.Column:
    """A series' column in a wide table, from ``series`` and ``series_name``.

    An uncatalogued series goes by its ticker without the market code at the end, which is
    the same in every market and differs within one.
    """
    known = F.col("series_name").isNotNull() & (F.col("series_name") != UNKNOWN)
    return F.when(known, F.col("series_name")).otherwise(F.regexp_replace("series", r"\.[^.]*$", ""))


def wide_names(panels: DataFrame, names: DataFrame) -> DataFrame:
    """The column of each series in a wide table, as (series, name).

    Where a market has several series of one name, each has its id added.
    """
    own = panels.select("market_id", "series").distinct().join(names, "series", "left").withColumn("name", column_name())
    shared = F.count("*").over(Window.partitionBy("market_id", "name")) > 1
    own = own.withColumn("shared", shared).groupBy("series", "name").agg(F.max("shared").alias("shared"))
    return own.select("series", F.when(F.col("shared"), F.format_string("%s (%s)", "name", "series")).otherwise(F.col("name")).alias("name"))


def wide_panel(panels: DataFrame, names: DataFrame, columns: list[str], mode: str) -> DataFrame:
    """A wide table, one row per (market, date) and a column per series display name.

    ``columns`` are the display names to lay out (passing them avoids a discovery pass
    and the pivot-value limit).
    """
    long = select_mode(panels, mode).join(wide_names(panels, names), "series")
    return (
        long.groupBy("market_id", "date")
        .pivot("name", columns)
        .agg(F.first("value"))
        .withColumn("mode", F.lit(mode))
    )
