"""The coin analysis: latest price and percent change over look-back horizons.

Every function answers for all coins at once; asking about one coin is a
filter that reaches the Parquet scan. Inputs named ``rows`` hold
``timestamp, coin_name, pick`` as built by :mod:`coinflux.operators.ticks`
(or the events adapter), so repeats are resolved inside the aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinflux.functions.change import CUSTOM_HORIZON_SECONDS, DEFAULT_HORIZONS, shift_back
from coinflux.operators.asof import baselines_wide, changes_long
from coinflux.operators.ticks import BROADCAST_BYTES, COIN, PICK, TS, attach_small

ANALYSIS_COLUMNS = ("coin_name", "current_price", "change_1h_pct", "change_24h_pct", "change_7d_pct")


def price_change(rows: DataFrame) -> DataFrame:
    """Latest price of every coin and its 1-hour, 24-hour and 7-day percent change.

    Horizons count back from each coin's own newest tick, so a coin that
    stopped trading still gets changes. A missing or zero baseline gives null.
    """
    wide = baselines_wide(rows, DEFAULT_HORIZONS)
    return wide.select(
        COIN,
        "current_price",
        *[F.col(f"change_{label}").alias(f"change_{label}_pct") for label, _ in DEFAULT_HORIZONS],
    )


def with_defaults(names: DataFrame, analysis: DataFrame) -> DataFrame:
    """One row per requested name: the analysis when the coin has ticks, else a default.

    The default row has ``current_price`` 0.0 and null changes; ``found`` tells
    a default from a real price of zero.
    """
    found = analysis.withColumn("found", F.lit(True))
    joined = names.select(COIN).join(found, COIN, "left")
    return joined.select(
        COIN,
        F.coalesce(F.col("current_price"), F.lit(0.0)).alias("current_price"),
        "change_1h_pct",
        "change_24h_pct",
        "change_7d_pct",
        F.coalesce(F.col("found"), F.lit(False)).alias("found"),
    )


def coin_analysis(rows: DataFrame, coin: str) -> DataFrame:
    """Exactly one row for ``coin``, matched exactly; a default row when it has no tick."""
    spark = rows.sparkSession
    names = spark.createDataFrame([(coin,)], f"{COIN} string")
    return with_defaults(names, price_change(rows.where(F.col(COIN) == F.lit(coin))))


def requested_names(requests: DataFrame, routes: Sequence[str]) -> DataFrame:
    """Distinct coin names as typed by clients on the given routes."""
    return (
        requests.where(F.col("route").isin(list(routes)) & F.col(COIN).isNotNull())
        .select(COIN)
        .distinct()
    )


def price_change_lookup(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Analysis for every name asked on the analysis routes, with default rows."""
    names = requested_names(requests, ("analysis", "ws-analysis"))
    return with_defaults(names, price_change(rows))


def watchlist_price_change(rows: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Analysis for every watchlist entry as entered; unmatched entries get default rows."""
    return with_defaults(watchlist.select(COIN), price_change(rows))


def horizon_cutoffs(rows: DataFrame) -> DataFrame:
    """Per coin its newest tick time and the three cutoffs before it."""
    anchor = rows.groupBy(COIN).agg(F.max(F.col(TS)).alias("latest_ts"))
    return anchor.select(
        COIN,
        "latest_ts",
        *[shift_back("latest_ts", secs).alias(f"cutoff_{label}") for label, secs in DEFAULT_HORIZONS],
    )


def horizon_baselines(rows: DataFrame) -> DataFrame:
    """Long form of the as-of lookups: 0 to 3 rows per coin, one per horizon with a baseline."""
    long = changes_long(baselines_wide(rows, DEFAULT_HORIZONS), DEFAULT_HORIZONS)
    return long.where(F.col("baseline_ts").isNotNull()).select(
        COIN, "horizon", "cutoff_ts", "baseline_ts", "baseline_price"
    )


def price_change_custom_horizons(rows: DataFrame, horizons: Sequence[int] = CUSTOM_HORIZON_SECONDS) -> DataFrame:
    """Percent change of every coin over caller-given horizons in seconds; repeats count once."""
    if any(h <= 0 or h != int(h) for h in horizons):
        raise ValueError("horizons must be positive whole seconds")
    secs = sorted({int(h) for h in horizons})
    hz = [(f"s{h}", h) for h in secs]
    long = changes_long(baselines_wide(rows, hz), hz)
    return long.select(COIN, "horizon_seconds", "current_price", "change_pct")


def price_change_as_of(rows: DataFrame, as_of: datetime | str) -> DataFrame:
    """The analysis as it stood at ``as_of``: only ticks at or before it count.

    The time filter reaches the scan, which skips row groups outside it.
    """
    instant = F.lit(as_of).cast("timestamp")
    return price_change(rows.where(F.col(TS) <= instant))


def latest_per_coin(rows: DataFrame) -> DataFrame:
    """Newest tick of every coin and how many ticks (distinct times) it has.

    One pass finds the distinct times, exchanged on (coin, time) so that a hot
    coin is spread over all tasks; a second one reads the price at the newest.
    """
    times = rows.select(COIN, TS).distinct().groupBy(COIN).agg(F.max(TS).alias(TS), F.count(F.lit(1)).alias("ticks"))
    newest = attach_small(rows, times, [COIN, TS], BROADCAST_BYTES)
    return newest.groupBy(COIN, TS, "ticks").agg(F.max(PICK).alias(PICK)).select(
        COIN, F.col(TS).alias("latest_ts"), F.col(f"{PICK}.price").alias("latest_price"), "ticks"
    )



# Check SQL (DuckDB) used by the tests to check the plans above. It shares
# no code with them: repeats are removed with a window, baselines come from
# ASOF LEFT JOINs. ``ticks`` is a CTE with columns ts, coin_name, price_usd.
STORED_TICKS_SQL = """
ranked AS (
  SELECT "timestamp" AS ts, coin_name, price_usd,
         row_number() OVER (PARTITION BY "timestamp", coin_name ORDER BY batch_id, price_usd) AS rn
  FROM tick_history
  WHERE price_usd IS NOT NULL AND NOT isnan(price_usd)
), ticks AS (
  SELECT ts, coin_name, price_usd FROM ranked WHERE rn = 1
)"""

EVENT_TYPE_TICKS_SQL = """
ranked AS (
  SELECT CAST(ts AS TIMESTAMP) AS ts, event_type AS coin_name, value AS price_usd,
         row_number() OVER (PARTITION BY ts, event_type ORDER BY event_id, value) AS rn
  FROM events
  WHERE ts IS NOT NULL AND event_type IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
), ticks AS (
  SELECT ts, coin_name, price_usd FROM ranked WHERE rn = 1
)"""

USER_ID_TICKS_SQL = """
ranked AS (
  SELECT CAST(ts AS TIMESTAMP) AS ts, CAST(user_id AS VARCHAR) AS coin_name, value AS price_usd,
         row_number() OVER (PARTITION BY ts, user_id ORDER BY event_id, value) AS rn
  FROM events
  WHERE ts IS NOT NULL AND user_id IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
), ticks AS (
  SELECT ts, coin_name, price_usd FROM ranked WHERE rn = 1
)"""

CHANGES_FROM_TICKS_SQL = """
latest AS (
  SELECT coin_name, max(ts) AS latest_ts FROM ticks GROUP BY coin_name
), cur AS (
  SELECT l.coin_name, l.latest_ts, t.price_usd AS current_price,
         l.latest_ts - INTERVAL '3600 seconds' AS c1,
         l.latest_ts - INTERVAL '86400 seconds' AS c24,
         l.latest_ts - INTERVAL '604800 seconds' AS c7
  FROM latest l JOIN ticks t ON t.coin_name = l.coin_name AND t.ts = l.latest_ts
), h1 AS (
  SELECT c.coin_name, b.ts AS bts, b.price_usd AS p FROM cur c ASOF LEFT JOIN ticks b ON c.coin_name = b.coin_name AND c.c1 >= b.ts
), h24 AS (
  SELECT c.coin_name, b.ts AS bts, b.price_usd AS p FROM cur c ASOF LEFT JOIN ticks b ON c.coin_name = b.coin_name AND c.c24 >= b.ts
), h7 AS (
  SELECT c.coin_name, b.ts AS bts, b.price_usd AS p FROM cur c ASOF LEFT JOIN ticks b ON c.coin_name = b.coin_name AND c.c7 >= b.ts
), changes AS (
  SELECT c.coin_name, c.latest_ts, c.current_price, c.c1, c.c24, c.c7,
         h1.bts AS b1ts, h1.p AS b1, h24.bts AS b24ts, h24.p AS b24, h7.bts AS b7ts, h7.p AS b7,
         (c.current_price - h1.p) / nullif(h1.p, 0) * 100 AS change_1h_pct,
         (c.current_price - h24.p) / nullif(h24.p, 0) * 100 AS change_24h_pct,
         (c.current_price - h7.p) / nullif(h7.p, 0) * 100 AS change_7d_pct
  FROM cur c JOIN h1 USING (coin_name) JOIN h24 USING (coin_name) JOIN h7 USING (coin_name)
)"""

ANALYSIS_SELECT_SQL = "SELECT coin_name, current_price, change_1h_pct, change_24h_pct, change_7d_pct FROM changes"

PRICE_CHANGE_SQL = f"WITH {STORED_TICKS_SQL}, {CHANGES_FROM_TICKS_SQL}\n{ANALYSIS_SELECT_SQL}"

EVENTS_PRICE_CHANGE_SQL = f"WITH {EVENT_TYPE_TICKS_SQL}, {CHANGES_FROM_TICKS_SQL}\n{ANALYSIS_SELECT_SQL}"

EVENTS_PRICE_CHANGE_BY_USER_SQL = f"WITH {USER_ID_TICKS_SQL}, {CHANGES_FROM_TICKS_SQL}\n{ANALYSIS_SELECT_SQL}"

PRICE_CHANGE_AS_OF_SQL = (
    f"WITH {STORED_TICKS_SQL.replace('WHERE price_usd IS NOT NULL', 'WHERE \"timestamp\" <= TIMESTAMPTZ \'2025-02-15 00:00:00+00\' AND price_usd IS NOT NULL')}, "
    f"{CHANGES_FROM_TICKS_SQL}\n{ANALYSIS_SELECT_SQL}"
)

PRICE_CHANGE_LOOKUP_SQL = f"""WITH {STORED_TICKS_SQL}, {CHANGES_FROM_TICKS_SQL},
names AS (SELECT DISTINCT coin_name FROM api_requests
          WHERE route IN ('analysis', 'ws-analysis') AND coin_name IS NOT NULL)
SELECT n.coin_name, coalesce(c.current_price, 0.0) AS current_price,
       c.change_1h_pct, c.change_24h_pct, c.change_7d_pct, c.coin_name IS NOT NULL AS found
FROM names n LEFT JOIN changes c ON n.coin_name = c.coin_name"""

WATCHLIST_PRICE_CHANGE_SQL = f"""WITH {STORED_TICKS_SQL}, {CHANGES_FROM_TICKS_SQL}
SELECT w.coin_name, coalesce(c.current_price, 0.0) AS current_price,
       c.change_1h_pct, c.change_24h_pct, c.change_7d_pct, c.coin_name IS NOT NULL AS found
FROM watchlist w LEFT JOIN changes c ON w.coin_name = c.coin_name"""

COIN_ANALYSIS_SQL = f"""WITH {STORED_TICKS_SQL}, {CHANGES_FROM_TICKS_SQL}
SELECT n.coin_name, coalesce(c.current_price, 0.0) AS current_price,
       c.change_1h_pct, c.change_24h_pct, c.change_7d_pct, c.coin_name IS NOT NULL AS found
FROM (SELECT 'quorbit' AS coin_name) n LEFT JOIN changes c ON n.coin_name = c.coin_name"""

HORIZON_CUTOFFS_SQL = f"""WITH {STORED_TICKS_SQL}, {CHANGES_FROM_TICKS_SQL}
SELECT coin_name, latest_ts, c1 AS cutoff_1h, c24 AS cutoff_24h, c7 AS cutoff_7d FROM changes"""

HORIZON_BASELINES_SQL = f"""WITH {STORED_TICKS_SQL}, {CHANGES_FROM_TICKS_SQL}
SELECT coin_name, '1h' AS horizon, c1 AS cutoff_ts, b1ts AS baseline_ts, b1 AS baseline_price FROM changes WHERE b1ts IS NOT NULL
UNION ALL
SELECT coin_name, '24h', c24, b24ts, b24 FROM changes WHERE b24ts IS NOT NULL
UNION ALL
SELECT coin_name, '7d', c7, b7ts, b7 FROM changes WHERE b7ts IS NOT NULL"""

LATEST_PER_COIN_SQL = f"""WITH {STORED_TICKS_SQL}
SELECT coin_name, arg_max(ts, ts) AS latest_ts, arg_max(price_usd, ts) AS latest_price, count(*) AS ticks
FROM ticks GROUP BY coin_name"""

PRICE_CHANGE_CUSTOM_HORIZONS_SQL = f"""WITH {STORED_TICKS_SQL},
latest AS (SELECT coin_name, arg_max(price_usd, ts) AS current_price, max(ts) AS latest_ts FROM ticks GROUP BY coin_name),
probes AS (
  SELECT l.*, h.secs AS horizon_seconds, l.latest_ts - to_seconds(h.secs) AS cutoff
  FROM latest l CROSS JOIN (VALUES (300), (3600), (14400), (86400), (604800), (2592000)) h(secs)
)
SELECT p.coin_name, CAST(p.horizon_seconds AS BIGINT) AS horizon_seconds, p.current_price,
       (p.current_price - b.price_usd) / nullif(b.price_usd, 0) * 100 AS change_pct
FROM probes p ASOF LEFT JOIN ticks b ON p.coin_name = b.coin_name AND p.cutoff >= b.ts"""
