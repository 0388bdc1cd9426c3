"""Monthly cells that two rows feed for a time, until a correction moves one of them to its own market."""

import datetime as dt

import pytest

from demandlens.operators.ingest import clean_observations
from demandlens.operators.monthly import monthly_panel
from demandlens.operators.revisions import indicator_revisions
from demandlens.sources.tables import INDICATOR_FEED, SERIES_CATALOG


def delivery(n, market, day, value, loaded):
    row = {
        "obs_id": n, "series_id": "s", "market_id": market, "obs_ts": dt.datetime(2020, 3, day), "value": value, "frequency": "Monthly",
        "dataset": "historical", "field": "px_last", "loaded_at": loaded,
    }
    return tuple(row.get(f.name) for f in INDICATOR_FEED)


@pytest.fixture
def feeds(spark):
    early = [delivery(1, 1, 30, 5.0, dt.datetime(2020, 4, 1)), delivery(2, 1, 31, 7.0, dt.datetime(2020, 4, 2))]
    late = [delivery(3, 2, 31, 7.0, dt.datetime(2020, 8, 1))]
    return [spark.createDataFrame(rows, INDICATOR_FEED) for rows in (early, late)]


def test_an_early_conflict_counts_as_no_early_value(feeds):
    got = {r.market_id: (r.n_cells, r.n_missing, r.n_revised) for r in indicator_revisions(feeds[0].union(feeds[1])).collect()}
    assert got == {1: (1, 1, 0), 2: (1, 1, 0)}


def test_a_lasting_conflict_still_fails(feeds, spark):
    catalog = spark.createDataFrame([], SERIES_CATALOG)
    with pytest.raises(Exception, match="duplicate monthly cell"):
        monthly_panel(clean_observations(feeds[0], catalog), catalog).collect()
