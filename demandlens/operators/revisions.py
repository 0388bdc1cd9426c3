"""How monthly indicator values change after they are first complete.

The feed keeps every delivery, so it can be read as it stood at an earlier time. One
aggregate finds, for each observation, the delivery that counts today and those that
counted at the time of each month it feeds. Raw rows are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.operators.ingest import select_observations, usable_label
from demandlens.operators.monthly import DEFAULT_START, filter_date_range, month_start, monthly_cells

QUARTER = 3  # months that a quarterly observation feeds


def _versions(feed: DataFrame, start: str | None) -> DataFrame:
    """Current observations (early = false), and those known a month after each month (true).

    A quarterly observation may have changed between its months' cut-offs, so the early ones
    come as one monthly row for each month.
    """
    rows = filter_date_range(select_observations(feed), start).filter(usable_label(F.col("frequency")))
    delivery = F.struct("loaded_at", "obs_id", "market_id", F.nanvl("value", F.lit(None)).alias("value"), "frequency")
    month = month_start(F.col("obs_ts"))
    known = [F.col("loaded_at") < F.add_months(month, k + 2).cast("timestamp_ntz") for k in range(QUARTER)]
    found = rows.groupBy("series_id", "obs_ts").agg(
        F.max(delivery).alias("now"), *(F.max(F.when(known[k], delivery)).alias(f"then{k}") for k in range(QUARTER))
    )

    def version(early: bool, at, d: str, frequency):
        return F.struct(
            F.lit(early).alias("early"), at.cast("timestamp_ntz").alias("obs_ts"), F.col(f"{d}.market_id").alias("market_id"),
            F.col(f"{d}.value").alias("value"), frequency.alias("frequency"),
        )

    options = [version(False, F.col("obs_ts"), "now", F.col("now.frequency"))]
    for k in range(QUARTER):
        label = F.col(f"then{k}.frequency")
        quarterly = F.coalesce(label == "Quarterly", F.lit(False))
        fed = F.col(f"then{k}").isNotNull() & (F.lit(k == 0) | quarterly)
        one_month = F.when(quarterly, F.lit("Monthly")).otherwise(label)
        options.append(F.when(fed, version(True, F.add_months(month, k), f"then{k}", one_month)))
    return found.select("series_id", F.explode(F.array_compact(F.array(*options))).alias("v")).select("series_id", "v.*")


def indicator_revisions(feed: DataFrame, start: str | None = DEFAULT_START) -> DataFrame:
    """Per market and series: months with a value, and how many were missing or different early.

    A month's early value is computed from what had been delivered before the first day of
    the second month after it. A revision is a change by more than 1e-9 of the final value;
    ``mean_revision`` is the mean absolute change in percent, unchanged months included. A
    month that two rows fed at the time, though only one does now, had no early value.
    """
    keys = ["market_id", "series_id"]
    cells = monthly_cells(_versions(feed, start), by=("early",), passing=F.col("early")).groupBy(*keys, "date").agg(
        F.max(F.when(~F.col("early"), F.col("value"))).alias("final"),
        F.max(F.when(F.col("early"), F.col("value"))).alias("first"),
        F.bool_or(~F.col("early")).alias("current"),
    )
    final, first = F.col("final"), F.col("first")
    revised = F.abs(first - final) > 1e-9 * F.abs(final)
    return cells.filter("current").groupBy(*keys).agg(
        F.count("final").alias("n_cells"),
        F.count_if(final.isNotNull() & first.isNull()).alias("n_missing"),
        F.count_if(revised).alias("n_revised"),
        F.avg(F.when(first != 0, 100 * F.abs(final / F.nullif(first, F.lit(0.0)) - 1))).alias("mean_revision"),
    )
