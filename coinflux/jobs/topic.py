"""Batch jobs over the quote topic and the stored tick table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinflux.jobs import job
from coinflux.operators.ticks import COIN, PRICE, TS, clean_ticks
from coinflux.plans import topic
from coinflux.session import run_dir
from coinflux.sources import messages, sinks
from coinflux.sources.tables import QUOTE_MESSAGES, TICK_HISTORY, read_table


@job
def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, QUOTE_MESSAGES)


@job
def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One tick per valid topic record, with its position."""
    return messages.decode(_records(spark, folder))


@job
def rejected_messages(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Refused topic records with the reason, written to a quarantine folder and read back."""
    out = quarantine or os.path.join(run_dir(spark, "rejected_messages"), "quarantine")
    refused = messages.rejected(_records(spark, folder))
    sinks.write_generation(refused, out)
    return sinks.read_generation(spark, out)


@job
def dedup_message_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """One tick per time and coin among valid records, first arrival winning."""
    return topic.dedup_message_ticks(_records(spark, folder))


@job
def stage_tick_table(spark: SparkSession, folder: str, path: str) -> str:
    """Copy the stored tick table to a new folder ``path`` so a job can append to it."""
    read_table(spark, folder, TICK_HISTORY).write.mode("errorifexists").parquet(path)
    return path


def merge_into_table(spark: SparkSession, table_path: str, records: DataFrame) -> DataFrame:
    """Append topic ticks whose pair the table lacks, under one new batch id; return the table.

    A second run over the same records appends nothing.
    """
    history = spark.read.parquet(table_path)
    top = history.agg(F.max("batch_id")).first()[0]
    batch_id = (top or 0) + 1
    added = topic.new_topic_ticks(records, history).select(TS, COIN, PRICE, F.lit(batch_id).cast("long").alias("batch_id"))
    added.write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path).select(TS, COIN, PRICE, "batch_id")


@job
def merge_ticks_into_history(spark: SparkSession, folder: str) -> DataFrame:
    """The tick table after merging the topic's new ticks into a writable copy of it."""
    table = stage_tick_table(spark, folder, os.path.join(run_dir(spark, "merge_ticks_into_history"), "tick_history"))
    return merge_into_table(spark, table, _records(spark, folder))


@job
def compact_tick_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rewrite the tick table to one complete tick per time and coin; return the written table."""
    root = out or os.path.join(run_dir(spark, "compact_tick_history"), "tick_history")
    sinks.write_generation(clean_ticks(read_table(spark, folder, TICK_HISTORY)).select(TS, COIN, PRICE, "batch_id"), root)
    return sinks.read_generation(spark, root)


@job
def ingest_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: read, refused, valid, distinct, already stored and new counts."""
    return topic.ingest_quality_summary(_records(spark, folder), read_table(spark, folder, TICK_HISTORY))


@job
def publish_ticks_as_messages(spark: SparkSession, folder: str, sink: str | None = None) -> DataFrame:
    """Stored ticks encoded as keyed topic records, written to a record folder and read back.

    With a Kafka cluster, :func:`coinflux.sources.messages.write_topic` sends
    the same frame to the broker.
    """
    path = sink or os.path.join(run_dir(spark, "publish_ticks_as_messages"), "records")
    records = messages.encode(clean_ticks(read_table(spark, folder, TICK_HISTORY)))
    sinks.write_generation(records, path)
    return sinks.read_generation(spark, path)


@job
def history_plus_live(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    """Per coin the newest stored and live ticks, oldest first, with their source."""
    return topic.history_plus_live(read_table(spark, folder, TICK_HISTORY), _records(spark, folder), limit)


@job
def archive_topic_to_files(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Land raw records unchanged, partitioned by UTC record date; a rerun adds no copies.

    The rerun check reads only the archive's dates that the records fall in.
    """
    path = archive or os.path.join(run_dir(spark, "archive_topic_to_files"), "archive")
    rows = topic.with_record_date(_records(spark, folder))
    sinks.append_new(rows, path, messages.POSITION + ["record_date"], ["record_date"], prune_on="record_date")
    return spark.read.parquet(path).select(
        "key", "value", "topic", "partition", "offset", TS, "record_date"
    )
