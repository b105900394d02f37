"""Batch work on the quote topic: key enforcement, merge into history, quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinflux.functions.change import instant_micros, time_bounds
from coinflux.operators.ranking import newest_per_coin
from coinflux.operators.ticks import COIN, PICK, PRICE, STORED_SOURCE, TS, stored_rows
from coinflux.sources import messages


def first_arrivals(ticks: DataFrame) -> DataFrame:
    """One tick per ``(timestamp, coin_name)``: the record with the lowest (partition, offset).

    ``ticks`` holds decoded records. Returns ``timestamp, coin_name, price_usd,
    copies, distinct_prices``. One exchange keyed by the pair feeds a chain of
    hash aggregates: per pair, price and topic partition the lowest offset
    (offsets are unique inside a partition); per pair and price the lowest
    (partition, offset); per pair the price whose record came first, the copy
    count and the number of distinct prices.
    """
    pairs = ticks.select(TS, COIN, "partition", "offset", PRICE).repartition(TS, COIN)
    # Each step keeps a tie-breaker unique within its group, so every min_by is exact.
    per_price_partition = pairs.groupBy(TS, COIN, PRICE, "partition").agg(
        F.min("offset").alias("_o"), F.count(F.lit(1)).alias("_n")
    )
    per_price = per_price_partition.groupBy(TS, COIN, PRICE).agg(
        F.min("partition").alias("_mp"), F.min_by("_o", "partition").alias("_mo"), F.sum("_n").alias("_n")
    )
    per_first_partition = per_price.groupBy(TS, COIN, "_mp").agg(
        F.min_by(PRICE, "_mo").alias("_p"), F.count(F.lit(1)).alias("_k"), F.sum("_n").alias("_n")
    )
    return per_first_partition.groupBy(TS, COIN).agg(
        F.min_by("_p", "_mp").alias(PRICE),
        F.sum("_n").alias("copies"),
        F.sum("_k").alias("distinct_prices"),
    )


def dedup_message_ticks(records: DataFrame) -> DataFrame:
    """The tick key enforced on the topic: first arrival wins, with copy counts."""
    return first_arrivals(messages.decode(records))


def stored_pairs(history: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Distinct ``(timestamp, coin_name)`` pairs of the stored table, any price.

    With ``like``, only stored rows inside the time range of ``like`` are read:
    the bounds are computed first and reach the Parquet scan as a filter, so
    checking a week of topic ticks does not shuffle the whole history.
    """
    stored = history.select(TS, COIN)
    if like is not None:
        lo, hi = time_bounds(like)
        if lo is None:
            return stored.limit(0)
        stored = stored.where(F.col(TS).between(instant_micros(lo), instant_micros(hi)))
    return stored.distinct()


def new_topic_ticks(records: DataFrame, history: DataFrame) -> DataFrame:
    """Topic ticks whose pair is not stored yet (first arrival per pair)."""
    first = first_arrivals(messages.decode(records)).select(TS, COIN, PRICE)
    return first.join(stored_pairs(history, first), [TS, COIN], "left_anti")


def merged_rows(history: DataFrame, added: DataFrame, batch_id: int) -> DataFrame:
    """The stored rows unchanged plus ``added`` ticks written under ``batch_id``."""
    return history.select(TS, COIN, PRICE, "batch_id").unionByName(
        added.select(TS, COIN, PRICE, F.lit(batch_id).cast("long").alias("batch_id"))
    )


def ingest_quality_summary(records: DataFrame, history: DataFrame) -> DataFrame:
    """Per topic partition: records read, refused by reason, valid, distinct, already stored and new.

    Each record is decoded once. Records are counted per tick first; the refused
    ones, which have none, share one group in each partition.
    """
    valid = F.col("reason").isNull()
    per_tick = messages.classify(records).groupBy(
        "topic", "partition", F.when(valid, F.col(TS)).alias(TS), F.when(valid, F.col(COIN)).alias(COIN)
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("reason") == messages.NULL_KEY, 1)).alias("null_key"),
        F.count(F.when(F.col("reason") == messages.NULL_VALUE, 1)).alias("null_value"),
        F.count(F.when(F.col("reason") == messages.BAD_PAYLOAD, 1)).alias("bad_payload"),
        F.count(F.when(valid, 1)).alias("valid"),
    )
    stored = stored_pairs(history, records).withColumn("_stored", F.lit(1))
    counted = ["messages", "null_key", "null_value", "bad_payload", "valid"]
    out = per_tick.join(stored, [TS, COIN], "left").groupBy("topic", "partition").agg(
        *[F.sum(name).alias(name) for name in counted],
        F.count(F.col(COIN)).alias("distinct_ticks"),
        F.count(F.col("_stored")).alias("already_stored"),
    )
    return out.select(
        "topic",
        "partition",
        "messages",
        "null_key",
        "null_value",
        "bad_payload",
        "valid",
        "distinct_ticks",
        "already_stored",
        (F.col("distinct_ticks") - F.col("already_stored")).alias("new_ticks"),
    )


def stored_and_live_rows(history: DataFrame, records: DataFrame) -> DataFrame:
    """Stored rows and valid topic ticks as one ``timestamp, coin_name, pick`` set.

    On a shared pair the stored row wins; among topic records the lowest
    (partition, offset) wins.
    """
    return stored_rows(history).unionByName(messages.live_rows(records))


def history_plus_live(history: DataFrame, records: DataFrame, limit: int = 100) -> DataFrame:
    """Per coin the ``limit`` newest of stored and live ticks, oldest first, with their source."""
    newest = newest_per_coin(stored_and_live_rows(history, records), limit)
    source = F.when(F.col(f"{PICK}.src") == F.lit(STORED_SOURCE), F.lit("stored")).otherwise(F.lit("live"))
    return newest.select(COIN, "position", TS, PRICE, source.alias("source"))


def with_record_date(records: DataFrame) -> DataFrame:
    """Raw records unchanged plus ``record_date``, the UTC date of their timestamp."""
    return records.select(
        "key", "value", "topic", "partition", "offset", TS, F.to_date(F.col(TS)).alias("record_date")
    )
