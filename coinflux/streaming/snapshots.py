"""Streaming over landed snapshots: ingest as ticks, and publish as topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinflux.operators.ticks import COIN, PRICE, TS, cached, release_small_tables
from coinflux.plans import snapshots as plans
from coinflux.sources import sinks
from coinflux.streaming.ingest import append_unseen

MESSAGE_SCHEMA = "snapshot_id bigint, key binary, value binary, timestamp timestamp"


class SnapshotIngest:
    """``foreachBatch`` sink appending the batch's usd snapshot ticks whose pair the table lacks.

    A snapshot landed twice, even in separate micro-batches, adds its ticks once.
    """

    def __init__(self, table: str, base_batch_id: int) -> None:
        self.table, self.base_batch_id = table, base_batch_id

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        ticks = cached(plans.snapshot_ticks(batch).select(TS, COIN, PRICE))
        try:
            append_unseen(batch.sparkSession, ticks, self.table, self.base_batch_id + epoch_id)
        finally:
            ticks.unpersist()
            release_small_tables()


class SnapshotMessages:
    """``foreachBatch`` sink writing one keyed record per watched coin and poll to a record folder.

    Records already in the folder (same snapshot and key) are not written again.
    """

    def __init__(self, watchlist: DataFrame, out: str, currency: str = "usd") -> None:
        self.watchlist, self.out, self.currency = watchlist, out, currency

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        records = plans.snapshots_to_messages(batch, self.watchlist, self.currency)
        records = cached(records.withColumn("poll_date", F.to_date("timestamp")))
        try:
            sinks.append_new(records, self.out, ["snapshot_id", "key"], ["poll_date"], prune_on="poll_date")
        finally:
            records.unpersist()
            release_small_tables()
