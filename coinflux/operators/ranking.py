"""Ranking operators: newest N per coin, newest N overall, global positions.

Top-N filters use ``dense_rank`` over tick time, which counts distinct times,
so raw rows that repeat a pair share one rank. Spark turns a rank filter of
up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default) into
a partial limit that runs before the exchange: each task forwards at most N
times per coin, so a coin with a third of all rows still sends little data.
For a higher limit, ticks are first counted by hour, and only the hours that the
newest N ticks fall in are ranked.
Repeats are then resolved among the survivors only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinflux.operators.ticks import BROADCAST_BYTES, COIN, PICK, PRICE, TS, attach_small


def check_limit(limit: int) -> int:
    """A row limit: 0 gives no rows, a negative limit is an error."""
    if int(limit) != limit:
        raise ValueError(f"limit must be a whole number, got {limit!r}")
    if limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    return int(limit)


#: Highest limit for which Spark ranks before the exchange.
_EARLY_LIMIT = 1000


def _recent_hours(rows: DataFrame, limit: int, keys: list[str], tick: list[str]) -> DataFrame:
    """Rows of each key's newest hours that together hold ``limit`` ticks, or all if there are fewer.

    ``tick`` names the columns that tell ticks apart, so repeated rows count once.
    """
    hour = F.date_trunc("hour", F.col(TS))
    hours = rows.select(*keys, hour.alias("_hour"), *[F.col(c).alias(f"_{c}") for c in tick]).distinct().groupBy(*keys, "_hour").count()
    newer = F.sum("count").over(Window.partitionBy(*keys).orderBy(F.col("_hour").desc())) - F.col("count")
    first = hours.withColumn("_newer", newer).where(F.col("_newer") < limit).groupBy(*keys).agg(F.min("_hour").alias("_first"))
    if keys:
        return attach_small(rows, first, keys, BROADCAST_BYTES).where(hour >= F.col("_first")).drop("_first")
    start = first.first()[0]
    return rows if start is None else rows.where(hour >= F.lit(start))


def newest_per_coin(rows: DataFrame, limit: int, key: str = COIN) -> DataFrame:
    """Per ``key`` its ``limit`` newest ticks, numbered oldest first from 1.

    ``rows`` holds ``key, timestamp, pick``. Returns ``key, position,
    timestamp, price_usd, pick``.
    """
    limit = check_limit(limit)
    if limit == 0:
        return rows.select(key, F.lit(1).alias("position"), TS, F.col(f"{PICK}.price").alias(PRICE), PICK).limit(0)
    if limit > _EARLY_LIMIT:
        rows = _recent_hours(rows, limit, [key], [TS])
    newest_first = Window.partitionBy(key).orderBy(F.col(TS).desc())
    kept = rows.withColumn("_rank", F.dense_rank().over(newest_first)).where(F.col("_rank") <= limit)
    ticks = kept.groupBy(key, TS).agg(F.max(PICK).alias(PICK))
    oldest_first = Window.partitionBy(key).orderBy(TS)
    return ticks.select(
        key,
        F.row_number().over(oldest_first).alias("position"),
        TS,
        F.col(f"{PICK}.price").alias(PRICE),
        PICK,
    )


def newest_overall(rows: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest ticks over all coins; ties on time by coin name in byte order.

    Returns ``rank, timestamp, coin_name, price_usd``. Only the survivors of
    each task's partial limit meet in the final single-partition step.
    """
    n = check_limit(n)
    if n > _EARLY_LIMIT:
        rows = _recent_hours(rows, n, [], [TS, COIN])
    order = [F.col(TS).desc(), F.col(COIN).asc()]
    kept = rows.withColumn("_rank", F.dense_rank().over(Window.orderBy(*order))).where(F.col("_rank") <= n)
    ticks = kept.groupBy(TS, COIN).agg(F.max(PICK).alias(PICK))
    return ticks.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        TS,
        COIN,
        F.col(f"{PICK}.price").alias(PRICE),
    ).where(F.col("rank") <= n)


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number rows from 1 in a total order without sending them through one task.

    Rows are range-partitioned and sorted within partitions; each partition's
    count gives its offset (a table with one row per partition), and a row's
    position is its partition offset plus its index inside the partition. The
    sorted partitions are checkpointed so counts and indexes see the same rows.
    """
    from coinflux.session import shared_dir

    shared_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = F.col("_id") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + within + F.lit(1)).cast("int"))
        .drop("_part", "_id", "_offset")
    )
