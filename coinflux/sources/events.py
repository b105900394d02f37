"""Read a generic event table as price series.

An event row ``(event_id, ts, user_id, event_type, value)`` becomes a tick:
time ``ts`` read as a UTC instant, price ``value``, and a series key taken
from ``event_type`` (a few dense series) or ``user_id`` as a decimal string
(many sparse ones). Rows missing a time, key or value, or with a NaN value,
are ignored. A repeated time and key keeps the smallest event_id, then the
smallest value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinflux.operators.ticks import COIN, PICK, STORED_SOURCE, TS, make_pick, usable_price
from coinflux.session import use_utc


def event_rows(events: DataFrame, key: str = "event_type") -> DataFrame:
    """Events as ``timestamp, coin_name, pick`` rows, ready for the analysis plans."""
    use_utc(events.sparkSession)
    if key == "event_type":
        coin = F.col("event_type")
    elif key == "user_id":
        coin = F.col("user_id").cast("string")
    else:
        raise ValueError(f"unknown series key {key!r}; use 'event_type' or 'user_id'")
    ts = F.col("ts").cast("timestamp")
    rows = events.select(ts.alias(TS), coin.alias(COIN), F.col("value"), F.col("event_id"))
    rows = rows.where(F.col(TS).isNotNull() & F.col(COIN).isNotNull() & usable_price("value"))
    pick = make_pick(F.col(TS), STORED_SOURCE, -F.col("event_id"), F.lit(0), -F.col("value"), F.col("value"))
    return rows.select(TS, COIN, pick.alias(PICK))
