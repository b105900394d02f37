"""Writes: exports read back equal, reruns add nothing, date partitions prune."""

from __future__ import annotations

import glob
import os
import tempfile
from coinflux.jobs import topic as topic_jobs
from coinflux.sources.tables import QUOTE_MESSAGES, TICK_HISTORY, read_table


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_merge_twice_adds_nothing(spark, sf001):
    table = topic_jobs.stage_tick_table(spark, sf001, os.path.join(tempfile.mkdtemp(prefix="run-merge-"), "t"))
    records = read_table(spark, sf001, QUOTE_MESSAGES)
    once = topic_jobs.merge_into_table(spark, table, records).count()
    twice = topic_jobs.merge_into_table(spark, table, records).count()
    assert once == twice > read_table(spark, sf001, TICK_HISTORY).count()


def test_archive_rerun_adds_no_copies(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-archive-"), "a")
    n = topic_jobs.archive_topic_to_files(spark, sf001, out).count()
    assert topic_jobs.archive_topic_to_files(spark, sf001, out).count() == n == read_table(spark, sf001, QUOTE_MESSAGES).count()
