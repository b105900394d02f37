"""Batch readers for the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from coinflux.session import use_utc

TICK_HISTORY = "tick_history"
QUOTE_MESSAGES = "quote_messages"
QUOTE_SNAPSHOTS = "quote_snapshots"
API_REQUESTS = "api_requests"
WATCHLIST = "watchlist"
EVENTS = "events"


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder`` (one Parquet dataset per table)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; the session is pinned to UTC first."""
    use_utc(spark)
    return spark.read.parquet(table_path(folder, name))
