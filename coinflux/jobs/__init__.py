"""Entry points: each takes ``(spark, folder)``, reads the tables it needs from
``folder`` (one Parquet dataset per table) and returns the result DataFrame.

Every entry point is wrapped by :func:`job`, which pins the session to UTC and
drops the small tables the previous job cached for its size-checked
broadcasts, so caches never pile up in a long-lived session.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from coinflux.operators.ticks import release_small_tables
from coinflux.session import use_utc


def job(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark a ``(spark, folder, ...)`` entry point."""

    @functools.wraps(fn)
    def run(spark: SparkSession, folder: str, *args, **kwargs) -> DataFrame:
        release_small_tables()
        use_utc(spark)
        return fn(spark, folder, *args, **kwargs)

    return run
