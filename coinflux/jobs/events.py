"""The analysis jobs run on the shared events table read as price series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinflux.jobs import job
from coinflux.plans import analysis, history
from coinflux.sources.events import event_rows
from coinflux.sources.tables import EVENTS, read_table


@job
def events_price_change(spark: SparkSession, folder: str) -> DataFrame:
    """Analysis of a few dense series keyed by event type."""
    return analysis.price_change(event_rows(read_table(spark, folder, EVENTS), "event_type"))


@job
def events_price_change_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Analysis of many sparse series, one per user id."""
    return analysis.price_change(event_rows(read_table(spark, folder, EVENTS), "user_id"))


@job
def events_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Newest 100 points per event type, oldest first."""
    return history.price_history(event_rows(read_table(spark, folder, EVENTS), "event_type"), 100)


@job
def events_latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Ten newest ticks of the per-user series."""
    return history.latest_prices(event_rows(read_table(spark, folder, EVENTS), "user_id"), 10)
