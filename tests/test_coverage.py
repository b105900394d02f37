"""Gaps and the rebuilt store against plain Python over whole small tables."""

from __future__ import annotations

import json
import math
import time
from collections import defaultdict
from datetime import timedelta

import pytest
from coinflux.jobs import analysis


def number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool) and not math.isnan(x)


def snapshot_quotes(rows):
    """(time, coin) -> (snapshot, price) of the smallest snapshot that quotes the coin in usd."""
    best = {}
    for r in rows:
        try:
            body = json.loads(r.body)
        except (TypeError, ValueError):
            continue
        fields = [v for q in body.values() if isinstance(q, dict) for v in q.values()] if isinstance(body, dict) else None
        if fields is None or not all(isinstance(q, dict) for q in body.values()) or not all(v is None or number(v) for v in fields):
            continue
        for coin, quote in body.items():
            if number(quote.get("usd")):
                key = (r.polled_at, coin)
                best[key] = min(best.get(key, (r.snapshot_id, quote["usd"])), (r.snapshot_id, quote["usd"]))
    return best


@pytest.fixture
def tables(spark, sf0001):
    return {t: spark.read.parquet(f"{sf0001}/{t}.parquet").collect() for t in ("tick_history", "quote_messages", "quote_snapshots")}


def test_gaps(spark, sf0001, tables):
    times, quotes = defaultdict(set), defaultdict(set)
    for r in tables["tick_history"]:
        if r.price_usd is not None and not math.isnan(r.price_usd):
            times[r.coin_name].add(r.timestamp)
    for time, coin in snapshot_quotes(tables["quote_snapshots"]):
        quotes[coin].add(time)
    want = set()
    for coin, held in times.items():
        held = sorted(held)
        for a, b in zip(held, held[1:]):
            if b - a > timedelta(hours=1):
                want.add((coin, a, b, sum(a < q < b for q in quotes[coin])))
    assert {tuple(r) for r in analysis.history_gaps(spark, sf0001).collect()} == want
