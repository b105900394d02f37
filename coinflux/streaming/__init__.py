"""Structured Streaming jobs: ingest of the quote topic and snapshots, and live tables.

Every sink is a ``foreachBatch`` function that is safe to replay: writes go to
Parquet tables in the shared folder and only rows whose key the target does
not hold are appended, so a micro-batch replayed after a failure or restart
adds nothing twice. A failed write raises, so Spark replays the batch.
"""
