"""Stream scenarios on records built by the test: empty batch, repeats, late baseline, buffer roll."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from coinflux.sources.messages import RECORD_SCHEMA

D = dt.datetime


def record_rows(spark, rows, start_offset):
    """Made-up topic records: (key, value, timestamp) with rising offsets."""
    data = [
        (None if k is None else k.encode(), None if v is None else v.encode(), "coin-quotes", 0, start_offset + i, ts, 0)
        for i, (k, v, ts) in enumerate(rows)
    ]
    return spark.createDataFrame(data, RECORD_SCHEMA)


def test_cached_rows_take_as_few_partitions_as_they_need(spark):
    from coinflux.operators.ticks import cached

    few = cached(spark.range(100).groupBy((F.col("id") % 50).alias("k")).count())
    path = os.path.join(tempfile.mkdtemp(prefix="run-cached-"), "rows")
    few.count()
    few.write.parquet(path)
    few.unpersist()
    assert len(spark.read.parquet(path).inputFiles()) == 1


def test_compaction_keeps_newest_versions(spark):
    from coinflux.streaming.state import VersionedTable

    root = os.path.join(tempfile.mkdtemp(prefix="run-state-"), "t")
    t = VersionedTable(root, ["k"])
    for v in range(3):
        t.append(spark.createDataFrame([("a", v, v * 10), ("b", v, v)], "k string, version long, x long"))
    t.append(spark.createDataFrame([("a", 2, 999)], "k string, version long, x long"))  # a replay: ignored
    before = sorted(tuple(r) for r in t.latest(spark).collect())
    t.compact(spark)
    assert t.current_path(spark).endswith("gen=1")
    assert t.read(spark).count() == 2
    assert sorted(tuple(r) for r in t.latest(spark).collect()) == before == [("a", 2, 20), ("b", 2, 2)]
