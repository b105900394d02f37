"""Replay jobs: the answers as they stood at every tick or request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinflux.jobs import job
from coinflux.plans import replay
from coinflux.sources.tables import API_REQUESTS, TICK_HISTORY, read_table


@job
def price_change_per_tick(spark: SparkSession, folder: str) -> DataFrame:
    """The three changes as of every tick."""
    return replay.price_change_per_tick(read_table(spark, folder, TICK_HISTORY))


@job
def price_change_at_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every analysis request answered at its own time."""
    return replay.price_change_at_requests(read_table(spark, folder, API_REQUESTS), read_table(spark, folder, TICK_HISTORY))


@job
def history_at_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every history request answered at its own time."""
    return replay.history_at_requests(read_table(spark, folder, API_REQUESTS), read_table(spark, folder, TICK_HISTORY))


@job
def latest_prices_at_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every latest-prices request answered at its own time."""
    return replay.latest_prices_at_requests(read_table(spark, folder, API_REQUESTS), read_table(spark, folder, TICK_HISTORY))


@job
def up_down_next_10m(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of a higher price ten minutes after each tick past the 80% time split."""
    from coinflux.plans.prediction import up_down_next_10m as model

    return model(read_table(spark, folder, TICK_HISTORY))
