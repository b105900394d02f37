"""Streams that remember something for each key in Spark's own state store.

The state is part of the query's checkpoint: a restart goes on where the query
stopped, and a micro-batch reads the state of its own keys only, however many
there are. What a micro-batch emits lands in a folder of its own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from coinflux.operators.ranking import newest_per_coin
from coinflux.operators.ticks import COIN, PICK, PRICE, TS, stored_rows
from coinflux.sources import messages
from coinflux.streaming.core import run_available, table_exists

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_PARTITIONS = "spark.sql.shuffle.partitions"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

TICKS = f"{TS} timestamp, {COIN} string, {PRICE} double"
BUFFER = f"{COIN} string, position int, {TS} timestamp, {PRICE} double"
POINTS = f"{COIN} string, time long, partition int, offset long, {PRICE} double"


class BatchFolders:
    """``foreachBatch`` sink that writes each micro-batch to ``batch=<n>`` under ``root``.

    A replay adds only rows that the folder of its batch lacks, so nothing is lost
    or written twice, and no other folder is read.
    """

    def __init__(self, root: str) -> None:
        self.root = root

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark, path = batch.sparkSession, os.path.join(self.root, f"batch={epoch_id}")
        if table_exists(spark, path):
            batch = batch.exceptAll(spark.read.schema(batch.schema).parquet(path))
        # The only action: each further one would update the state store again.
        batch.write.mode("append").parquet(path)

    @staticmethod
    def read(spark: SparkSession, root: str, schema: str) -> DataFrame:
        """All rows with the ``batch`` that wrote them; none while nothing was written."""
        if not table_exists(spark, root):
            return spark.createDataFrame([], f"{schema}, batch int")
        return spark.read.schema(f"{schema}, batch int").parquet(root)


def run_keyed(stream: DataFrame, out: str, checkpoint: str, partitions: int | None = None) -> None:
    """Process everything pending of a stream with state, emitting what changed to ``out``.

    State is kept in RocksDB unless the session names another store, so it needs
    not fit in memory. ``partitions`` is the number of parts a new checkpoint cuts
    its state into, by default the session's shuffle partitions. Every micro-batch
    opens and commits each of them, whatever it holds.
    """
    spark = stream.sparkSession
    if spark.conf.get(_PROVIDER, None) in (None, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"):
        spark.conf.set(_PROVIDER, _ROCKSDB)
    before = spark.conf.get(_PARTITIONS)
    spark.conf.set(_PARTITIONS, str(partitions or before))
    try:
        run_available(stream, BatchFolders(out), checkpoint, "update")
    finally:
        spark.conf.set(_PARTITIONS, before)


def parts_of_small_state(spark: SparkSession) -> int:
    """Parts for a state with a few rows for each coin: one for each task that can run at once."""
    return min(int(spark.conf.get(_PARTITIONS)), spark.sparkContext.defaultParallelism)


def first_arrivals(records: DataFrame) -> DataFrame:
    """The tick of each ``(timestamp, coin_name)`` in the micro-batch where it first arrives, and never again.

    Of records that arrive together the lowest (partition, offset) wins. No tick is dropped for lateness.
    """
    arrived = F.current_timestamp()  # the same for all rows of a micro-batch, also if it is replayed
    ticks = messages.decode(records).withColumn("arrived", arrived)
    first = ticks.groupBy(TS, COIN).agg(F.min(F.struct("arrived", "partition", "offset", PRICE)).alias("first"))
    return first.where(F.col("first.arrived") == arrived).select(TS, COIN, F.col(f"first.{PRICE}").alias(PRICE))


def live_points(records: DataFrame) -> DataFrame:
    """Chart points of valid topic records."""
    return messages.decode(records).select(COIN, F.unix_micros(TS).alias("time"), "partition", "offset", PRICE)


def stored_points(history: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest stored points of each coin, placed before every topic partition so that they win."""
    newest = newest_per_coin(stored_rows(history), n)
    return newest.select(COIN, F.unix_micros(TS).alias("time"), F.lit(-1).alias("partition"), F.lit(-1).cast("long").alias("offset"), F.col(f"{PICK}.price").alias(PRICE))


def chart_buffers(points: DataFrame, n: int = 100) -> DataFrame:
    """A stream of rolling buffers: the ``n`` newest points of each coin, numbered oldest first.

    ``points`` is a stream with the columns of ``POINTS``; those with a negative
    partition are stored ones, which seed a buffer but don't make it appear. A
    coin's whole buffer is emitted when a topic record first names the coin, and
    whenever one changes its points. Of points with the same time the lowest
    (partition, offset) stays.
    """

    def roll(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held: dict[int, tuple[int, int, float]] = {}
        shown = live = False
        if state.exists:
            *columns, shown = state.get
            held = {time: (partition, offset, price) for time, partition, offset, price in zip(*columns)}
        before = dict(held)
        for part in parts:
            live = live or bool((part["partition"] >= 0).any())
            # Of many points at once only the newest ones can stay.
            part = part.sort_values(["time", "partition", "offset", PRICE]).drop_duplicates("time").tail(n)
            for time, *point in zip(*[part[c].tolist() for c in ("time", "partition", "offset", PRICE)]):
                if time not in held or tuple(point) < held[time]:
                    held[time] = tuple(point)
            held = {time: held[time] for time in sorted(held)[-n:]}
        columns = [list(held), *([point[i] for point in held.values()] for i in range(3))]
        state.update((*columns, shown or live))
        if live and (held != before or not shown):
            yield pd.DataFrame({COIN: key[0], "position": range(1, len(held) + 1), "time": columns[0], PRICE: columns[3]})

    rolled = points.groupBy(COIN).applyInPandasWithState(
        roll,
        f"{COIN} string, position int, time long, {PRICE} double",
        "times array<long>, partitions array<int>, offsets array<long>, prices array<double>, shown boolean",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return rolled.select(COIN, "position", F.timestamp_micros("time").alias(TS), PRICE)


def current_buffers(spark: SparkSession, out: str) -> DataFrame:
    """The newest buffer of every coin that ``chart_buffers`` emitted."""
    emitted = BatchFolders.read(spark, out, BUFFER)
    newest = emitted.groupBy(COIN).agg(F.max("batch").alias("batch"))
    return emitted.join(newest, [COIN, "batch"], "left_semi").select(COIN, "position", TS, PRICE)
