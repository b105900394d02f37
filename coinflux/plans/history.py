"""Recent history: newest ticks per coin and overall."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinflux.operators.ranking import check_limit, newest_overall, newest_per_coin
from coinflux.operators.ticks import COIN, PRICE, TS

DEFAULT_LIMIT = 100
LATEST_N = 10


def price_history(rows: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Per coin its ``limit`` newest ticks, numbered oldest first from 1."""
    return newest_per_coin(rows, limit).select(COIN, F.col("position").cast("int").alias("position"), TS, PRICE)


def coin_history(rows: DataFrame, coin: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The ``limit`` newest ticks of one coin, matched exactly, oldest first; empty when unknown."""
    check_limit(limit)
    one = rows.where(F.col(COIN) == F.lit(coin))
    return price_history(one, limit).select("position", TS, PRICE)


def latest_prices(rows: DataFrame, n: int = LATEST_N) -> DataFrame:
    """The ``n`` newest ticks over all coins together, newest first (rank 1)."""
    return newest_overall(rows, n).select(F.col("rank").cast("int").alias("rank"), TS, COIN, PRICE)


# Check SQL (DuckDB) for the tests; ``ticks`` comes from the analysis module's CTEs.
def _history_sql(ticks_cte: str, limit: int) -> str:
    return f"""WITH {ticks_cte}
SELECT coin_name, CAST(row_number() OVER (PARTITION BY coin_name ORDER BY ts) AS INTEGER) AS position,
       ts AS "timestamp", price_usd
FROM (SELECT *, row_number() OVER (PARTITION BY coin_name ORDER BY ts DESC) AS r FROM ticks)
WHERE r <= {limit}"""


def _latest_sql(ticks_cte: str, n: int) -> str:
    return f"""WITH {ticks_cte}
SELECT CAST(r AS INTEGER) AS rank, ts AS "timestamp", coin_name, price_usd FROM (
  SELECT *, row_number() OVER (ORDER BY ts DESC, CAST(coin_name AS BLOB)) AS r FROM ticks)
WHERE r <= {n}"""


def _sql():
    from coinflux.plans.analysis import EVENT_TYPE_TICKS_SQL, STORED_TICKS_SQL, USER_ID_TICKS_SQL

    return (
        _history_sql(STORED_TICKS_SQL, DEFAULT_LIMIT),
        _latest_sql(STORED_TICKS_SQL, LATEST_N),
        _history_sql(EVENT_TYPE_TICKS_SQL, 100),
        _latest_sql(USER_ID_TICKS_SQL, 10),
        f"""WITH {STORED_TICKS_SQL}
SELECT CAST(row_number() OVER (ORDER BY ts) AS INTEGER) AS position, ts AS "timestamp", price_usd
FROM (SELECT * FROM ticks WHERE coin_name = 'quorbit' ORDER BY ts DESC LIMIT {DEFAULT_LIMIT})""",
    )


PRICE_HISTORY_SQL, LATEST_PRICES_SQL, EVENTS_PRICE_HISTORY_SQL, EVENTS_LATEST_PRICES_SQL, COIN_HISTORY_SQL = _sql()
