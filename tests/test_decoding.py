"""Topic decoding and snapshot parsing against plain Python JSON rules, on test-built rows."""

from __future__ import annotations

import datetime as dt
import json
import math
from coinflux.plans import topic
from coinflux.sources import messages

T0 = dt.datetime(2025, 2, 1, 0, 0, 0)

# Made-up topic records covering every damage the topic shows, plus good ones.
VALUES = [
    b'{"usd": 1.5}', b'{"usd": 4.217507e-05}', b'{"usd": -3}', b'{"usd": 0}', b'{"usd": 1e999}',
    b"{'usd': 2.5}", b'{ "usd" : 12535.0 , "src": "pool-b" }', b'{"usd": 3, "usd_24h_change": 1.1}',
    b'{"usd": null}', b"{}", b'{"usd": "1.5"}', b'{"USD": 1.5}', b'{"eur": 2}', b"NaN", b"true",
    b'[{"usd": 1}]', b'{"usd": 3', b'{"us', b'{"usd": NaN}', b'{"usd": true}', b"", None,
    b'{"usd": 7, "note": "' + b"ab-" * 2000 + b'"}',
]


def test_plain_values_read_like_parsed_ones(spark):
    # Made-up values at the edge of the pattern for plain ones; a space in front sends a copy to the parser.
    texts = ["-0", "-0.0", "0", "01", "1.", ".5", "+1", "1e5", "1E-07", "-12.50e+3", "9007199254740993", "123456789012345678901234567890", "1e308", "1e309", "1 "]
    values = ['{"usd": %s}' % t for t in texts] + ['{"usd":2}', '{"usd": 3}\n', '{"usd": 4}\u2028', '{"usd": 5}}']
    rows = [(b"alpha", (lead + v).encode(), "coin-quotes", i, n, T0, 0) for n, v in enumerate(values) for i, lead in enumerate(("", " "))]
    got = {(r["partition"], r["offset"]): (r["reason"], repr(r["price_usd"])) for r in messages.classify(spark.createDataFrame(rows, messages.RECORD_SCHEMA)).collect()}
    assert {values[n]: got[0, n] for n in range(len(values))} == {values[n]: got[1, n] for n in range(len(values))}


def python_price(value: bytes | None):
    """The validity rule in plain Python: one JSON object whose field usd is a non-NaN number."""
    if value is None or value == b"":
        return None
    text = value.decode("utf-8")
    try:
        obj = json.loads(text.replace("'", '"'))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    v = obj.get("usd")
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    v = float(v)
    return None if math.isnan(v) else v


def records(spark):
    rows = []
    for i, v in enumerate(VALUES):
        key = None if i == 3 else f"coin-{i % 4}".encode()
        rows.append((key, v, "coin-quotes", 0, 100 + i, T0 + dt.timedelta(seconds=i // 2), 0))
    # A resend at a later offset and a second price for the same time and coin.
    rows.append((b"coin-0", b'{"usd": 1.5}', "coin-quotes", 0, 500, T0, 0))
    rows.append((b"coin-0", b'{"usd": 9.0}', "coin-quotes", 1, 5, T0, 0))
    return spark.createDataFrame(rows, messages.RECORD_SCHEMA)


def test_decode_matches_python_rule(spark):
    df = records(spark)
    got = {r.offset: (r.coin_name, r.price_usd) for r in messages.decode(df).collect() if r.partition == 0}
    for i, v in enumerate(VALUES):
        p = python_price(v)
        valid = p is not None and i != 3
        assert (100 + i in got) == valid, (v, got.get(100 + i))
        if valid:
            assert got[100 + i][1] == p


def test_reasons(spark):
    reasons = {r.offset: r.reason for r in messages.rejected(records(spark)).collect()}
    assert reasons[103] == "null_key"
    assert reasons[100 + VALUES.index(b"")] == "null_value"
    assert reasons[100 + VALUES.index(None)] == "null_value"
    assert reasons[100 + VALUES.index(b'{"usd": "1.5"}')] == "bad_payload"


def test_first_arrival_and_copies(spark):
    rows = {(r.timestamp, r.coin_name): r for r in topic.dedup_message_ticks(records(spark)).collect()}
    r = rows[(T0, "coin-0")]
    assert (r.price_usd, r.copies, r.distinct_prices) == (1.5, 3, 2)


def test_encode_decode_round_trip(spark):
    prices = [1.5, 4.217507e-05, -3.0, 0.0, float("inf"), 1e20, 123456.789, 5e-324]
    ticks = spark.createDataFrame(
        [(T0 + dt.timedelta(seconds=i), f"c{i}", p) for i, p in enumerate(prices)], "timestamp timestamp, coin_name string, price_usd double"
    )
    enc = messages.encode(ticks)
    recs = enc.selectExpr("key", "value", "'t' AS topic", "0 AS partition", "0L AS offset", "timestamp", "0 AS timestampType")
    back = sorted((r.coin_name, r.price_usd) for r in messages.decode(recs).collect())
    assert back == sorted((f"c{i}", p) for i, p in enumerate(prices))


SNAPSHOT_SCHEMA = "snapshot_id bigint, polled_at timestamp, vs_currencies string, body string, source_file string"

# Made-up landed snapshot rows: good, repeated, failed and damaged bodies.
BODIES = [
    (1, '{"a": {"usd": 1.0, "eur": 0.9}, "b": {"usd": 2.0}, "c": {}}'),
    (1, '{"a": {"usd": 1.0, "eur": 0.9}, "b": {"usd": 2.0}, "c": {}}'),
    (2, None),
    (3, "{}"),
    (4, '{"status": {"error_code": 429, "error_message": "rate limit"}}'),
    (5, '{"a": {"usd": 1.'),
    (6, '  {"a": {"usd": null}, "b": {}}  '),
    (7, '{"a": {"USD": 3.0}, "d": {"usd": 4.0}}'),
]


def snapshots(spark):
    return spark.createDataFrame(
        [(i, T0 + dt.timedelta(minutes=i), "usd", b, "landing/x.jsonl") for i, b in BODIES], SNAPSHOT_SCHEMA
    )


def test_quoted_infinity_is_refused_and_bare_infinity_kept(spark):
    # Made-up payloads: a quoted infinity is text, an overflowing number is an infinite price.
    vals = [b'{"usd": "Infinity"}', b'{"usd": "-INF"}', b'{"usd": 1e999}', b'{"usd": -1e999}', b'{"usd": Infinity}']
    df = spark.createDataFrame(
        [(b"c", v, "t", 0, i, T0, 0) for i, v in enumerate(vals)], messages.RECORD_SCHEMA
    )
    got = {r.offset: r.price_usd for r in messages.decode(df).collect()}
    assert got == {2: float("inf"), 3: float("-inf"), 4: float("inf")}


def test_conform_ticks_names_problems(spark):
    from coinflux.operators.ticks import conform_ticks

    # Made-up rows with text columns, as a loose upstream file might deliver them.
    df = spark.createDataFrame(
        [("2025-02-01 00:00:00", "a", "1.5"), (None, "a", "1"), ("2025-02-01 00:00:01", None, "1"),
         ("2025-02-01 00:00:02", "b", "abc"), ("2025-02-01 00:00:03", "c", None)],
        "timestamp string, coin_name string, price_usd string",
    )
    got = [(r.coin_name, r.price_usd, r.problem) for r in conform_ticks(df).collect()]
    assert got == [("a", 1.5, None), ("a", 1.0, "missing_timestamp"), (None, 1.0, "missing_coin_name"),
                   ("b", None, "bad_price"), ("c", None, None)]


# Made-up texts that close the array or object in which the parser puts them, or go on after their own end.
TRICKS = [
    '{"usd": 5}], "end": 1} rubbish', '{"usd": 5}], "x": [{"y": 1}', '{"usd": 5}, "x": {"y": 1}', '{"usd": 5}, {"usd": 6}', '{"usd": 5}]', '{"usd": 5}}', '{"usd": 5} x',
    '{"usd": 5}, "end": 1}', "", " ", "]", "[]", '{"usd": 5',
]
