"""Report rows ready for display: metric cards and chart series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinflux.functions import labels
from coinflux.functions.change import DEFAULT_HORIZONS
from coinflux.operators.ticks import COIN, PRICE, TS
from coinflux.plans.history import price_history
from coinflux.session import use_utc


def metric_cards(analysis: DataFrame) -> DataFrame:
    """One row per coin and horizon: signed percent label, direction and price label.

    ``analysis`` has the price_change columns.
    """
    per_horizon = [
        F.struct(F.lit(label).alias("horizon"), F.col(f"change_{label}_pct").alias("change_pct"))
        for label, _ in DEFAULT_HORIZONS
    ]
    long = analysis.select(COIN, "current_price", F.inline(F.array(*per_horizon)))
    return long.select(
        COIN,
        "horizon",
        labels.title(COIN).alias("title"),
        labels.display_name(COIN).alias("display_name"),
        "change_pct",
        labels.percent_label("change_pct").alias("label"),
        labels.direction("change_pct").alias("direction"),
        labels.price_label("current_price").alias("price_label"),
    )


def chart_series(rows: DataFrame, n: int = 100, zone: str = "UTC") -> DataFrame:
    """Per coin its ``n`` newest ticks, oldest first, with time and price labels in ``zone``."""
    use_utc(rows.sparkSession)
    points = price_history(rows, n)
    return points.select(
        COIN,
        "position",
        TS,
        PRICE,
        labels.local_time(TS, zone, "HH:mm").alias("time_label"),
        labels.local_time(TS, zone, "dd.MM.yyyy HH:mm:ss").alias("full_time"),
        labels.iso_instant(TS).alias("iso_time"),
        labels.signed_fixed(PRICE, 2).alias("axis_price"),
        labels.signed_fixed(PRICE, 4).alias("tooltip_price"),
    )
