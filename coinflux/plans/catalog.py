"""Which coins exist: the coin list, unknown requested names, coverage, key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinflux.operators.ranking import global_position
from coinflux.operators.ticks import BATCH, BROADCAST_BYTES, COIN, PRICE, TS, attach_small, clean_ticks, usable_price


def coin_list(history: DataFrame) -> DataFrame:
    """Every distinct coin name of the table (any row), numbered in UTF-8 byte order."""
    coins = history.select(COIN).distinct()
    return global_position(coins, [F.col(COIN).asc()]).select("position", COIN)


def coin_list_array(history: DataFrame) -> DataFrame:
    """The sorted coin list as one array value, the shape the coin-list export uses."""
    coins = history.select(COIN).distinct()
    return coins.agg(F.array_sort(F.collect_list(COIN)).alias("coins"))


def missing_coins(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Names asked on the analysis and history routes that no stored row carries, with request counts.

    Requests are counted per name first (partial aggregate), then anti-joined
    against the distinct stored names.
    """
    asked = (
        requests.where(F.col("route").isin("analysis", "ws-analysis", "history") & F.col(COIN).isNotNull())
        .groupBy(COIN)
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    known = history.select(COIN).distinct()
    return asked.join(known, COIN, "left_anti").select(COIN, "requests")


def unwatched_coins(history: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Stored coin names that equal no watchlist entry exactly, with their row counts."""
    per_coin = history.groupBy(COIN).agg(F.count(F.lit(1)).alias("rows"))
    watched = watchlist.select(COIN).distinct()
    return attach_small(per_coin, watched, COIN, BROADCAST_BYTES, "left_anti").select(COIN, "rows")


def approx_coins_per_day(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct coins per UTC day (HyperLogLog++, relative standard deviation ``rsd``).

    Memory per group is fixed by ``rsd``, so the estimate scales to any number
    of rows and coins without an exact distinct shuffle.
    """
    day = F.to_date(F.col(TS))
    return history.groupBy(day.alias("tick_date")).agg(
        F.approx_count_distinct(COIN, rsd).cast("double").alias("coins")
    )


def validate_tick_history(history: DataFrame) -> DataFrame:
    """Every ``(timestamp, coin_name)`` of the stored table that repeats, conflicts or has no price.

    status: ``no_price`` when no row has a price, ``conflict`` when rows
    disagree on the price, ``repeated`` when the same row appears more than once.
    """
    priced = usable_price(PRICE)
    per_pair = history.groupBy(TS, COIN).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~priced | F.col(PRICE).isNull(), 1)).alias("null_prices"),
        F.count_distinct(F.when(priced, F.col(PRICE))).alias("distinct_prices"),
    )
    status = (
        F.when(F.col("rows") == F.col("null_prices"), "no_price")
        .when(F.col("distinct_prices") > 1, "conflict")
        .when(F.col("rows") > 1, "repeated")
        .otherwise("ok")
    )
    return per_pair.withColumn("status", status).where(F.col("status") != "ok")


def compact_tick_history(history: DataFrame) -> DataFrame:
    """One complete tick per time and coin with the batch_id of the kept row."""
    return clean_ticks(history).select(TS, COIN, PRICE, BATCH)


# Check SQL (DuckDB) used by the tests.
COIN_LIST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY CAST(coin_name AS BLOB)) AS INTEGER) AS position, coin_name
FROM (SELECT DISTINCT coin_name FROM tick_history)"""

MISSING_COINS_SQL = """
SELECT coin_name, count(*) AS requests FROM api_requests
WHERE route IN ('analysis', 'ws-analysis', 'history') AND coin_name IS NOT NULL
  AND coin_name NOT IN (SELECT coin_name FROM tick_history)
GROUP BY coin_name"""

UNWATCHED_COINS_SQL = """
SELECT coin_name, count(*) AS rows FROM tick_history
WHERE coin_name NOT IN (SELECT coin_name FROM watchlist)
GROUP BY coin_name"""

VALIDATE_TICK_HISTORY_SQL = """
SELECT * FROM (
  SELECT "timestamp", coin_name, count(*) AS rows,
         count(*) FILTER (WHERE price_usd IS NULL OR isnan(price_usd)) AS null_prices,
         count(DISTINCT price_usd) FILTER (WHERE price_usd IS NOT NULL AND NOT isnan(price_usd)) AS distinct_prices,
         CASE WHEN count(*) FILTER (WHERE price_usd IS NOT NULL AND NOT isnan(price_usd)) = 0 THEN 'no_price'
              WHEN count(DISTINCT price_usd) FILTER (WHERE price_usd IS NOT NULL AND NOT isnan(price_usd)) > 1 THEN 'conflict'
              WHEN count(*) > 1 THEN 'repeated' ELSE 'ok' END AS status
  FROM tick_history GROUP BY "timestamp", coin_name)
WHERE status <> 'ok'"""

COMPACT_TICK_HISTORY_SQL = """
SELECT "timestamp", coin_name, price_usd, batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY "timestamp", coin_name ORDER BY batch_id, price_usd) AS rn
  FROM tick_history WHERE price_usd IS NOT NULL AND NOT isnan(price_usd))
WHERE rn = 1"""
