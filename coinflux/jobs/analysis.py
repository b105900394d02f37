"""Analysis and history jobs over the stored tick table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinflux.jobs import job
from coinflux.operators.ticks import stored_rows
from coinflux.plans import analysis, catalog, coverage, history
from coinflux.sources.tables import API_REQUESTS, QUOTE_SNAPSHOTS, TICK_HISTORY, WATCHLIST, read_table

# The coin asked about by the single-coin jobs when none is given: the one
# coin that every poll quotes.
DEFAULT_COIN = "quorbit"


@job
def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return stored_rows(read_table(spark, folder, TICK_HISTORY))


@job
def price_change(spark: SparkSession, folder: str) -> DataFrame:
    """Latest price and 1h/24h/7d percent change of every coin."""
    return analysis.price_change(_rows(spark, folder))


@job
def coin_analysis(spark: SparkSession, folder: str, coin: str = DEFAULT_COIN) -> DataFrame:
    """The analysis of one coin, or its default row."""
    return analysis.coin_analysis(_rows(spark, folder), coin)


@job
def price_change_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Analysis for every name clients asked about."""
    return analysis.price_change_lookup(_rows(spark, folder), read_table(spark, folder, API_REQUESTS))


@job
def watchlist_price_change(spark: SparkSession, folder: str) -> DataFrame:
    """Analysis for every watchlist entry."""
    return analysis.watchlist_price_change(_rows(spark, folder), read_table(spark, folder, WATCHLIST))


@job
def latest_per_coin(spark: SparkSession, folder: str) -> DataFrame:
    """Newest tick and tick count of every coin."""
    return analysis.latest_per_coin(_rows(spark, folder))


@job
def horizon_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Newest tick time and the three cutoffs of every coin."""
    return analysis.horizon_cutoffs(_rows(spark, folder))


@job
def horizon_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline tick per coin and horizon."""
    return analysis.horizon_baselines(_rows(spark, folder))


@job
def price_change_custom_horizons(spark: SparkSession, folder: str, horizons=None) -> DataFrame:
    """Percent change over a list of horizons in seconds."""
    rows = _rows(spark, folder)
    if horizons is None:
        return analysis.price_change_custom_horizons(rows)
    return analysis.price_change_custom_horizons(rows, horizons)


# Default instant for the as-of analysis: midway through the tables' span.
DEFAULT_AS_OF = "2025-02-15 00:00:00"


@job
def price_change_as_of(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The analysis as it stood at a past instant."""
    return analysis.price_change_as_of(_rows(spark, folder), as_of)


@job
def latest_prices(spark: SparkSession, folder: str, n: int = history.LATEST_N) -> DataFrame:
    """The newest ticks over all coins."""
    return history.latest_prices(_rows(spark, folder), n)


@job
def price_history(spark: SparkSession, folder: str, limit: int = history.DEFAULT_LIMIT) -> DataFrame:
    """Newest ticks per coin, oldest first."""
    return history.price_history(_rows(spark, folder), limit)


@job
def coin_history(spark: SparkSession, folder: str, coin: str = DEFAULT_COIN, limit: int = history.DEFAULT_LIMIT) -> DataFrame:
    """Newest ticks of one coin, oldest first."""
    return history.coin_history(_rows(spark, folder), coin, limit)


@job
def coin_list(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted coin names."""
    return catalog.coin_list(read_table(spark, folder, TICK_HISTORY))


@job
def coin_list_array(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted coin names as one array."""
    return catalog.coin_list_array(read_table(spark, folder, TICK_HISTORY))


@job
def missing_coins(spark: SparkSession, folder: str) -> DataFrame:
    """Requested names with no stored row."""
    return catalog.missing_coins(read_table(spark, folder, API_REQUESTS), read_table(spark, folder, TICK_HISTORY))


@job
def unwatched_coins(spark: SparkSession, folder: str) -> DataFrame:
    """Stored coins not on the watchlist."""
    return catalog.unwatched_coins(read_table(spark, folder, TICK_HISTORY), read_table(spark, folder, WATCHLIST))


@job
def approx_coins_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct coins per UTC day."""
    return catalog.approx_coins_per_day(read_table(spark, folder, TICK_HISTORY))


@job
def validate_tick_history(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of the stored table that break its key or miss a price."""
    return catalog.validate_tick_history(read_table(spark, folder, TICK_HISTORY))


@job
def price_change_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Open, high, low and close price per coin and UTC hour."""
    return coverage.price_change_rollup(read_table(spark, folder, TICK_HISTORY))


@job
def stale_coins(spark: SparkSession, folder: str) -> DataFrame:
    """Coins without a tick in the last day of the history."""
    return coverage.stale_coins(read_table(spark, folder, TICK_HISTORY))


@job
def history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps of over an hour in each coin's history, with the snapshot quotes that could fill them."""
    return coverage.history_gaps(read_table(spark, folder, TICK_HISTORY), read_table(spark, folder, QUOTE_SNAPSHOTS))
