"""Validate, deduplicate and profile delivered indicator observations.

A feed delivers the same observation several times: exact copies (same ``obs_id``),
corrections (same series, time, dataset and field, later ``loaded_at``), and the same
value under other datasets and fields. Cleaning keeps one current row per series and
observation time. Every step is a filter, a hash aggregate or an equi-join, so it
scales with the feed; the copies collapse in the map-side partial aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.functions.stats import nan_to_null
from demandlens.session import spread

# Frequency labels the monthly harmonisation understands, exactly as spelled.
MEAN_LABELS = ["Intraday", "Daily", "Weekly", "Weekly on Friday", "Weekly on Monday"]
SINGLE_LABELS = ["Monthly", "Quarterly"]
USABLE_LABELS = MEAN_LABELS + SINGLE_LABELS

DEFAULT_DATASET = "historical"
DEFAULT_FIELD = "px_last"
UNKNOWN = "Unknown"

OBSERVATION_COLUMNS = [
    "obs_id",
    "series_id",
    "market_id",
    "obs_ts",
    "value",
    "frequency",
    "loaded_at",
]


def usable_label(freq: F.Column) -> F.Column:
    """True for a null label (read as weekly data) or one of the usable labels."""
    return freq.isNull() | freq.isin(USABLE_LABELS)


def select_observations(
    feed: DataFrame, dataset: str = DEFAULT_DATASET, field: str = DEFAULT_FIELD
) -> DataFrame:
    """Keep one dataset and field (exact, case-sensitive); pushed down to the scan."""
    return feed.filter((F.col("dataset") == dataset) & (F.col("field") == field))


def quarantined(feed: DataFrame, dataset: str = DEFAULT_DATASET, field: str = DEFAULT_FIELD) -> DataFrame:
    """Selected rows whose frequency label cannot be harmonised, with a reason column."""
    sel = select_observations(feed, dataset, field)
    return (
        sel.filter(~usable_label(F.col("frequency")))
        .dropDuplicates(["obs_id"])
        .withColumn(
            "reason",
            F.when(F.col("frequency").isin(["Yearly"]), F.lit("unsupported frequency"))
            .otherwise(F.lit("unrecognised frequency label")),
        )
    )


def current_observations(
    feed: DataFrame, dataset: str = DEFAULT_DATASET, field: str = DEFAULT_FIELD
) -> DataFrame:
    """One row per (series_id, obs_ts): the latest ``loaded_at``, ties to the larger ``obs_id``.

    Quarantined labels are removed first; NaN values become null. Exact copies share
    ``obs_id`` and every column, so taking the maximum over (loaded_at, obs_id) is
    unaffected by them and by delivery order.
    """
    rows = select_observations(feed, dataset, field).filter(usable_label(F.col("frequency")))
    best = rows.groupBy("series_id", "obs_ts").agg(
        F.max(
            F.struct("loaded_at", "obs_id", "market_id", "value", "frequency")
        ).alias("w")
    )
    return best.select(
        F.col("w.obs_id").alias("obs_id"),
        "series_id",
        F.col("w.market_id").alias("market_id"),
        "obs_ts",
        nan_to_null(F.col("w.value")).alias("value"),
        F.col("w.frequency").alias("frequency"),
        F.col("w.loaded_at").alias("loaded_at"),
    )


def attach_catalog(df: DataFrame, catalog: DataFrame, default: str = UNKNOWN) -> DataFrame:
    """Look up ``series_name`` and ``category`` by ``series_id``; a miss gets ``default``.

    The catalog grows with the number of markets, so no broadcast is forced; adaptive
    execution broadcasts it at run time when its measured size is small.
    """
    names = catalog.select(
        "series_id", F.col("series_name").alias("_name"), F.col("category").alias("_cat")
    )
    return (
        df.join(names, "series_id", "left")
        .withColumn("series_name", F.coalesce("_name", F.lit(default)))
        .withColumn("category", F.coalesce("_cat", F.lit(default)))
        .drop("_name", "_cat")
    )


def clean_observations(
    feed: DataFrame,
    catalog: DataFrame,
    dataset: str = DEFAULT_DATASET,
    field: str = DEFAULT_FIELD,
) -> DataFrame:
    """Current observations with catalog name and category."""
    cur = current_observations(feed, dataset, field)
    return attach_catalog(cur, catalog).select(*OBSERVATION_COLUMNS, "series_name", "category")


@dataclass
class CleaningResult:
    """The outputs of one cleaning run."""

    clean: DataFrame
    quarantine: DataFrame
    counts: DataFrame


def cleaning_counts(
    feed: DataFrame, dataset: str = DEFAULT_DATASET, field: str = DEFAULT_FIELD
) -> DataFrame:
    """One row: selected, duplicate, quarantined, superseded and kept row counts.

    ``duplicate`` counts exact re-deliveries (rows beyond the first per ``obs_id``),
    ``superseded`` distinct usable observations replaced by a later correction.
    """
    sel = select_observations(feed, dataset, field)
    # Grouping sorts what a task holds, so tasks get small shares and no stretch of a file is sorted first.
    sel = spread(sel.select("obs_id", "series_id", "obs_ts", "frequency"), "obs_id")
    per_id = sel.groupBy("obs_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.first(usable_label(F.col("frequency"))).alias("usable"),
        F.first("series_id").alias("series_id"),
        F.first("obs_ts").alias("obs_ts"),
    )
    # kept = distinct (series_id, obs_ts) among usable ids, in the same single aggregate.
    kept_key = F.when(F.col("usable"), F.struct("series_id", "obs_ts"))
    by_id = per_id.agg(
        F.sum("n").alias("selected"),
        F.sum(F.col("n") - 1).alias("duplicate"),
        F.sum(F.when(~F.col("usable"), 1).otherwise(0)).alias("quarantined"),
        F.sum(F.when(F.col("usable"), 1).otherwise(0)).alias("usable_ids"),
        F.count_distinct(kept_key).alias("kept"),
    )
    by_id = by_id.fillna(0)  # an empty feed has sums of null
    return by_id.select(
        F.col("selected").cast("long"),
        F.col("duplicate").cast("long"),
        F.col("quarantined").cast("long"),
        (F.col("usable_ids") - F.col("kept")).cast("long").alias("superseded"),
        F.col("kept").cast("long"),
    )


def clean(
    feed: DataFrame, catalog: DataFrame, dataset: str = DEFAULT_DATASET, field: str = DEFAULT_FIELD
) -> CleaningResult:
    """Clean observations, quarantined rows and the run's counts, all lazy."""
    return CleaningResult(
        clean_observations(feed, catalog, dataset, field),
        quarantined(feed, dataset, field),
        cleaning_counts(feed, dataset, field),
    )


def feed_quality_report(feed: DataFrame, late_days: int = 30) -> DataFrame:
    """Delivery problems per series over all rows of the feed.

    Two aggregation levels: per ``obs_id`` (collapsing copies, map-side) and then per
    series. The hot ticker is split across tasks by ``obs_id`` in the first level.
    """
    per_id = spread(feed.drop("market_id", "remark"), "obs_id").groupBy("obs_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("series_id").alias("series_id"),
        F.first("obs_ts").alias("obs_ts"),
        F.first("loaded_at").alias("loaded_at"),
        F.first("value").alias("value"),
        F.first("frequency").alias("frequency"),
        F.first("dataset").alias("dataset"),
        F.first("field").alias("field"),
    )
    hist = (F.col("dataset") == DEFAULT_DATASET) & (F.col("field") == DEFAULT_FIELD)
    late = F.col("loaded_at") > F.col("obs_ts") + F.expr(f"INTERVAL {int(late_days)} DAYS")
    bad = F.col("frequency").isNotNull() & ~F.col("frequency").isin(USABLE_LABELS)
    per_series = per_id.groupBy("series_id").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("ids"),
        F.sum(F.when(hist, 1).otherwise(0)).alias("hist_ids"),
        F.sum(F.when(late, 1).otherwise(0)).alias("late"),
        F.sum(F.when(F.col("value").isNull() | F.isnan("value"), 1).otherwise(0)).alias("null_values"),
        F.sum(F.when(bad, 1).otherwise(0)).alias("bad_labels"),
        F.min("obs_ts").alias("first_ts"),
        F.max("obs_ts").alias("last_ts"),
        F.count_distinct(F.when(hist, F.col("obs_ts"))).alias("hist_ts"),
    )
    return per_series.select(
        "series_id",
        F.col("rows").cast("long"),
        (F.col("rows") - F.col("ids")).cast("long").alias("copies"),
        (F.col("hist_ids") - F.col("hist_ts")).cast("long").alias("corrections"),
        F.col("late").cast("long"),
        F.col("null_values").cast("long"),
        F.col("bad_labels").cast("long"),
        "first_ts",
        "last_ts",
    )


def catalog_gaps(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Tickers delivered but not catalogued, and catalogued but never delivered."""
    delivered = feed.groupBy("series_id").agg(F.count(F.lit(1)).alias("rows"))
    listed = catalog.select("series_id").distinct().withColumn("listed", F.lit(True))
    both = delivered.join(listed, "series_id", "full")
    return both.filter(F.col("rows").isNull() | F.col("listed").isNull()).select(
        "series_id",
        F.when(F.col("listed").isNull(), F.lit("uncatalogued")).otherwise(F.lit("undelivered")).alias("side"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )
