"""Report jobs: dashboard cards and chart series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinflux.jobs import job
from coinflux.operators.ticks import stored_rows
from coinflux.plans import analysis, reports
from coinflux.sources.tables import TICK_HISTORY, read_table


@job
def metric_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Card rows per coin and horizon."""
    return reports.metric_cards(analysis.price_change(stored_rows(read_table(spark, folder, TICK_HISTORY))))


@job
def chart_series(spark: SparkSession, folder: str, n: int = 100, zone: str = "UTC") -> DataFrame:
    """Chart points per coin with labels in ``zone``."""
    return reports.chart_series(stored_rows(read_table(spark, folder, TICK_HISTORY)), n, zone)
