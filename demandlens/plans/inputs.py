"""The shared chain of inputs every job starts from, built lazily from a table folder.

``Inputs(spark, root)`` reads the raw tables with declared schemas and exposes the
derived stages (current observations, monthly panel, targets, prepared panels) as
lazy DataFrames, so each job states only what it adds.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from demandlens.operators import ingest, monthly, panels, targets
from demandlens.session import configure, materialize
from demandlens.sources.tables import read_table


class Inputs:
    """Raw tables and derived stages for one table folder."""

    def __init__(self, spark: SparkSession, root: str, start: str | None = monthly.DEFAULT_START, end: str | None = None):
        self.spark = configure(spark)
        self.root = root
        self.start = start
        self.end = end

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def feed(self) -> DataFrame:
        return self.table("indicator_feed")

    @cached_property
    def catalog(self) -> DataFrame:
        return self.table("series_catalog")

    @cached_property
    def demand(self) -> DataFrame:
        return self.table("demand_feed")

    @cached_property
    def target_defs(self) -> DataFrame:
        return self.table("target_defs")

    @cached_property
    def model_terms(self) -> DataFrame:
        return self.table("model_terms")

    @cached_property
    def scenarios(self) -> DataFrame:
        return self.table("scenarios")

    @cached_property
    def observations(self) -> DataFrame:
        """Current observations without catalog columns (what harmonisation needs)."""
        return ingest.current_observations(self.feed)

    @cached_property
    def monthly(self) -> DataFrame:
        return materialize(monthly.monthly_panel(self.observations, self.catalog, self.start, self.end))

    @cached_property
    def market_series(self) -> DataFrame:
        """The monthly panel with every observation in the markets that own its series."""
        return materialize(monthly.monthly_panel(self.observations, self.catalog, self.start, self.end, by_owner=True))

    @cached_property
    def targets(self) -> DataFrame:
        return materialize(targets.build_targets(self.demand, self.target_defs))

    @cached_property
    def panels(self) -> DataFrame:
        return materialize(panels.prepare_panels(self.market_series, self.targets, self.target_defs))

    @cached_property
    def categories(self) -> DataFrame:
        return panels.series_categories(self.market_series)

    @cached_property
    def names(self) -> DataFrame:
        return panels.series_names(self.market_series)
