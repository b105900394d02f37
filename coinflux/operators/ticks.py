"""The tick: ``(timestamp, coin_name, price_usd)``, one per time and coin.

Stored rows can repeat a time-and-coin pair (a replayed micro-batch, a second
write with another price) and can miss their price. A *tick* is the preferred
row of its pair among rows with a usable price. Which row is preferred is
expressed as an ordering struct, the *pick*: its first field is the tick time
and later fields break ties, so that the greatest pick of a coin is its newest
tick and the greatest pick of a pair is the row that represents it. The pick
ends with the price, so the winning price is read straight from it.

Expressing preference as an ordering lets repeats be resolved inside the
aggregates that answer a question (at the few instants an as-of lookup
selects, or among top-N survivors), with no full shuffle of the table to
remove repeats first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TS = "timestamp"
COIN = "coin_name"
PRICE = "price_usd"
BATCH = "batch_id"
PICK = "pick"


def usable_price(price: str | Column = PRICE) -> Column:
    """True when the price is neither null nor NaN (zero, negative and infinite pass)."""
    col = F.col(price) if isinstance(price, str) else price
    return col.isNotNull() & ~F.isnan(col)


def make_pick(ts: Column, src: int | Column, k1: Column, k2: Column, k3: Column, price: Column) -> Column:
    """Build a pick: ``struct(ts, src, k1, k2, k3, price)``, greatest is preferred.

    ``src`` ranks sources (a stored tick beats a live one); ``k1`` and ``k2``
    (longs) and ``k3`` (double) break ties within a source. One layout for every
    source lets stored, live and snapshot rows meet in one aggregate.
    """
    return F.struct(
        ts.alias("ts"),
        (src if isinstance(src, Column) else F.lit(src)).cast("int").alias("src"),
        k1.cast("long").alias("k1"),
        k2.cast("long").alias("k2"),
        k3.cast("double").alias("k3"),
        price.cast("double").alias("price"),
    )


STORED_SOURCE = 1
LIVE_SOURCE = 0


def stored_pick() -> Column:
    """Pick for stored rows: newest time, then smallest batch_id, then smallest price."""
    return make_pick(F.col(TS), STORED_SOURCE, -F.col(BATCH), F.lit(0), -F.col(PRICE), F.col(PRICE))


def live_pick(partition: str = "partition", offset: str = "offset") -> Column:
    """Pick for topic ticks: newest time, then lowest (partition, offset); below stored rows."""
    return make_pick(F.col(TS), LIVE_SOURCE, -F.col(partition), -F.col(offset), F.lit(0.0), F.col(PRICE))


def stored_rows(history: DataFrame) -> DataFrame:
    """Rows of the stored tick table with a usable price, as ``(timestamp, coin_name, pick)``.

    Only the four needed columns are read; the null test reaches the Parquet scan.
    """
    return history.select(TS, COIN, PRICE, BATCH).where(usable_price()).select(TS, COIN, stored_pick().alias(PICK))


def clean_ticks(history: DataFrame) -> DataFrame:
    """Stored ticks: one row per pair, the smallest batch_id then smallest price.

    Two hash aggregates share one exchange keyed by the pair: the first keeps the
    lowest price per ``(pair, batch_id)``, the second the row of the lowest batch.
    Returns ``timestamp, coin_name, price_usd, batch_id``.
    """
    rows = history.select(TS, COIN, PRICE, BATCH).where(usable_price())
    per_batch = rows.repartition(TS, COIN).groupBy(TS, COIN, BATCH).agg(F.min(PRICE).alias(PRICE))
    return per_batch.groupBy(TS, COIN).agg(
        F.min_by(PRICE, BATCH).alias(PRICE),
        F.min(BATCH).alias(BATCH),
    )


_MEASURED: list[DataFrame] = []
_MERGE_CACHED = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def cached(df: DataFrame) -> DataFrame:
    """Cache ``df`` in as few partitions as its size needs.

    By default a cached result keeps every shuffle partition, so each later step
    runs a task, and each write makes a file, for every one of them.
    """
    conf = df.sparkSession.conf
    before = conf.get(_MERGE_CACHED)
    conf.set(_MERGE_CACHED, "true")
    try:
        return df.persist()
    finally:
        conf.set(_MERGE_CACHED, before)


def hold(df: DataFrame) -> DataFrame:
    """Cache ``df`` until the next :func:`release_small_tables` (job-scoped caching)."""
    df = cached(df)
    _MEASURED.append(df)
    return df


def release_small_tables() -> None:
    """Drop the cached small sides kept by :func:`attach_small` (call when their jobs are done)."""
    while _MEASURED:
        _MEASURED.pop().unpersist()


def row_bytes(df: DataFrame) -> int:
    """About how many bytes the rows of ``df`` take: texts by their length, other columns 16 bytes each, structs 64."""
    width = F.lit(0)
    for name, kind in df.dtypes:
        width = width + (F.coalesce(F.octet_length(name), F.lit(0)) + 16 if kind in ("string", "binary") else F.lit(64 if kind.startswith("struct") else 16))
    return df.agg(F.sum(width.cast("long"))).first()[0] or 0


def attach_small(big: DataFrame, small: DataFrame, on: str | list[str], max_bytes: int, how: str = "inner") -> DataFrame:
    """Join ``small`` onto ``big``, broadcasting it only when it is proven small.

    ``small`` is cached and measured; up to ``max_bytes`` it is broadcast,
    beyond that the join shuffles both sides and adaptive execution splits
    skewed keys. The cache stays until :func:`release_small_tables`, so the
    returned DataFrame does not recompute it; streaming sinks release after
    every micro-batch.
    """
    small = hold(small)
    if row_bytes(small) <= max_bytes:
        small = F.broadcast(small)
    return big.join(small, on, how)


# Anchor and lookup tables hold one row per coin (or per requested name);
# up to this size they are broadcast to every task.
BROADCAST_BYTES = 64 << 20


# Why a row cannot be stored as a tick, checked in this order.
MISSING_TIME = "missing_timestamp"
MISSING_COIN = "missing_coin_name"
BAD_PRICE = "bad_price"


def conform_ticks(df: DataFrame) -> DataFrame:
    """Cast rows to the tick schema and name what keeps a row out of the table.

    ``timestamp`` and ``coin_name`` are required (they form the key);
    ``price_usd`` may be null but must be a number when present. Casts use
    ``try_cast``, so a malformed value becomes a reason instead of a failure.
    Returns the tick columns plus ``problem`` (null for rows that conform).
    """
    ts = F.col(TS).try_cast("timestamp")
    coin = F.col(COIN).try_cast("string")
    price = F.col(PRICE).try_cast("double")
    problem = (
        F.when(ts.isNull(), F.lit(MISSING_TIME))
        .when(coin.isNull(), F.lit(MISSING_COIN))
        .when(F.col(PRICE).isNotNull() & price.isNull(), F.lit(BAD_PRICE))
    )
    return df.select(ts.alias(TS), coin.alias(COIN), price.alias(PRICE), problem.alias("problem"))
