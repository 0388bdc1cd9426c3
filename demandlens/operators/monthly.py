"""Harmonise mixed-frequency observations to one value per market, series and month.

Intraday, daily and weekly rows (and rows with no label) are averaged within the
month; a monthly row is taken as is; a quarterly row fills its own month and the next
two, undivided. All three branches meet in one hash aggregate keyed by
(market_id, series_id, month), so raw rows are reduced map-side before the shuffle and
the hot intraday ticker costs no more than any other series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.operators.ingest import MEAN_LABELS, attach_catalog
from demandlens.session import materialize

DEFAULT_START = "2015-01-01"
PANEL_COLUMNS = ["market_id", "series_id", "series_name", "category", "date", "value"]


def month_start(c: F.Column) -> F.Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(c), "month")


def filter_date_range(
    df: DataFrame, start: str | dt.date | None = DEFAULT_START, end: str | dt.date | None = None, col: str = "obs_ts"
) -> DataFrame:
    """Inclusive bounds at midnight, each optional; pushed to the Parquet scan."""
    if start is not None:
        df = df.filter(F.col(col) >= F.to_timestamp_ntz(F.lit(str(start))))
    if end is not None:
        df = df.filter(F.col(col) <= F.to_timestamp_ntz(F.lit(str(end))))
    return df


def frequency_branch(freq: F.Column) -> F.Column:
    """'mean', 'monthly' or 'quarterly'; a null label is averaged like weekly data."""
    return (
        F.when(freq.isNull() | freq.isin(MEAN_LABELS), F.lit("mean"))
        .when(freq == "Monthly", F.lit("monthly"))
        .when(freq == "Quarterly", F.lit("quarterly"))
        .otherwise(F.lit("unsupported"))
    )


def _given_to_owners(cells: DataFrame) -> DataFrame:
    """Null-market cells of a series that markets own, repeated for each of those markets.

    A series without an owner keeps its null market.
    """
    owners = cells.filter(F.col("market_id").isNotNull()).groupBy("series_id").agg(F.collect_set("market_id").alias("_owners"))
    nobody = F.array(F.lit(None).cast("long"))
    missing = cells.filter(F.col("market_id").isNull()).join(owners, "series_id", "left")
    missing = missing.withColumn("market_id", F.explode(F.coalesce("_owners", nobody))).drop("_owners")
    return cells.filter(F.col("market_id").isNotNull()).unionByName(missing)


def monthly_cells(obs: DataFrame, by_owner: bool = False, by: tuple[str, ...] = (), passing: Column | None = None) -> DataFrame:
    """Aggregate observations to (market_id, series_id, date, value) with a duplicate check.

    With ``by_owner``, an observation without a market counts in each market that has others
    of its series. It is handed over as a monthly sum, so raw rows never meet in that join.
    ``by`` names further columns that tell cells apart.

    ``obs`` carries ``market_id, series_id, obs_ts, value, frequency``. A cell fed by two
    monthly or quarterly rows, or by both the averaged branch and another, fails the job
    with the cell's key in the message. ``passing`` marks the cells whose state is a passing
    one, which a later delivery may put right: there such a cell is null instead.
    """
    branch = frequency_branch(F.col("frequency"))
    rows = obs.select(
        *by,
        "market_id",
        "series_id",
        "value",
        branch.alias("branch"),
        month_start(F.col("obs_ts")).alias("month"),
    ).filter(F.col("branch") != "unsupported")
    offsets = F.when(F.col("branch") == "quarterly", F.array(F.lit(0), F.lit(1), F.lit(2))).otherwise(
        F.array(F.lit(0))
    )
    spread = rows.select(
        *by,
        "market_id",
        "series_id",
        "value",
        (F.col("branch") == "mean").alias("is_mean"),
        "month",
        F.explode(offsets).alias("k"),
    ).withColumn("date", F.add_months("month", F.col("k")))
    keys = [*by, "market_id", "series_id", "date"]
    cells = spread.groupBy(*keys).agg(
        F.sum(F.when(F.col("is_mean"), F.col("value"))).alias("total"),
        F.count(F.when(F.col("is_mean"), F.col("value"))).alias("n_values"),
        F.count(F.when(F.col("is_mean"), F.lit(1))).alias("n_mean"),
        F.count(F.when(~F.col("is_mean"), F.lit(1))).alias("n_single"),
        F.max(F.when(~F.col("is_mean"), F.col("value"))).alias("single_value"),
    )
    if by_owner:
        counts = [F.sum(c).alias(c) for c in ("total", "n_values", "n_mean", "n_single")]
        # Owners, their cells and those to hand over are read from saved cells, not each from the raw rows.
        cells = _given_to_owners(materialize(cells)).groupBy(*keys).agg(*counts, F.max("single_value").alias("single_value"))
    conflict = (F.col("n_single") > 1) | ((F.col("n_single") >= 1) & (F.col("n_mean") >= 1))
    message = F.concat(
        F.lit("duplicate monthly cell: market_id="),
        F.coalesce(F.col("market_id").cast("string"), F.lit("null")),
        F.lit(", series_id="),
        F.col("series_id"),
        F.lit(", date="),
        F.col("date").cast("string"),
    )
    passing = F.lit(False) if passing is None else passing
    checked = cells.filter(F.when(conflict & ~passing, F.raise_error(message)).otherwise(F.lit(True)))
    return checked.select(
        *by,
        "market_id",
        "series_id",
        "date",
        F.when(conflict, None).when(F.col("n_single") == 1, F.col("single_value")).otherwise(F.try_divide("total", "n_values")).alias("value"),
    )


def monthly_panel(
    clean_obs: DataFrame,
    catalog: DataFrame,
    start: str | dt.date | None = DEFAULT_START,
    end: str | dt.date | None = None,
    by_owner: bool = False,
) -> DataFrame:
    """The monthly panel with catalog names; ``clean_obs`` is the current observations.

    ``by_owner`` gives observations without a market to the markets that own their series.

    The catalog is joined after aggregation, on monthly rows rather than raw ones.
    """
    obs = filter_date_range(clean_obs.select("market_id", "series_id", "obs_ts", "value", "frequency"), start, end)
    return attach_catalog(monthly_cells(obs, by_owner), catalog).select(*PANEL_COLUMNS)
