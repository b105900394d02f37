"""Topic and snapshot queries on the real sf0.01 tables against plain-Python evaluation of the rules."""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq

from coinflux.jobs import analysis as analysis_jobs
from coinflux.jobs import topic as topic_jobs
from tests.conftest import duck_views, scale_dir
from tests.test_decoding import python_price


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def test_decode_and_rejects_match_python(spark, sf001):
    rows = table(sf001, "quote_messages")
    want_valid, want_reject = {}, {}
    for r in rows:
        pos = (r["topic"], r["partition"], r["offset"])
        price = python_price(r["value"])
        if r["key"] is not None and price is not None:
            want_valid[pos] = (r["key"].decode(), price)
        else:
            reason = "null_key" if r["key"] is None else "null_value" if not r["value"] else "bad_payload"
            want_reject[pos] = reason
    got = {(r.topic, r.partition, r.offset): (r.coin_name, r.price_usd) for r in topic_jobs.decode_messages(spark, sf001).collect()}
    assert got == want_valid
    rej = {(r.topic, r.partition, r.offset): r.reason for r in topic_jobs.rejected_messages(spark, sf001).collect()}
    assert rej == want_reject


def python_body(body):
    """The snapshot rule in plain Python: a JSON object of objects whose fields are numbers or null."""
    if body is None:
        return None, "null_body"
    try:
        obj = json.loads(body)
    except ValueError:
        return None, "bad_json"
    if not isinstance(obj, dict) or not all(isinstance(v, dict) for v in obj.values()):
        return None, "bad_json"
    for entry in obj.values():
        for v in entry.values():
            if v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
                return None, "bad_json"
    if not obj:
        return obj, "empty"
    quoted = any(v is not None and not math.isnan(v) for e in obj.values() for v in e.values())
    return obj, None if quoted else "no_quotes"


def test_approx_coins_within_five_percent(spark):
    folder = scale_dir("sf0.1")
    exact = dict(
        duck_views(folder).sql(
            "SELECT CAST(\"timestamp\" AT TIME ZONE 'UTC' AS DATE), count(DISTINCT coin_name) FROM tick_history GROUP BY 1"
        ).fetchall()
    )
    got = {r.tick_date: r.coins for r in analysis_jobs.approx_coins_per_day(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def test_dedup_matches_python(spark, sf001):
    rows = table(sf001, "quote_messages")
    groups = {}
    for r in rows:
        price = python_price(r["value"])
        if r["key"] is None or price is None:
            continue
        k = (r["timestamp"].replace(tzinfo=None), r["key"].decode())
        groups.setdefault(k, []).append(((r["partition"], r["offset"]), price))
    want = {
        k: (min(v)[1], len(v), len({p for _, p in v}))
        for k, v in groups.items()
    }
    got = {
        (r.timestamp, r.coin_name): (r.price_usd, r.copies, r.distinct_prices)
        for r in topic_jobs.dedup_message_ticks(spark, sf001).collect()
    }
    assert got == want
