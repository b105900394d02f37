"""Golden ticks built by the test, one coin per rule, with hand-derived answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from coinflux.functions import labels
from coinflux.operators.ticks import stored_rows
from coinflux.plans import analysis, catalog, history

D = dt.datetime

# Made-up ticks: (timestamp, coin, price); batch ids rise with the row number.
TICKS = [
    (D(2024, 1, 1, 12), "alpha", 50.0),
    (D(2024, 1, 7, 12), "alpha", 80.0),
    (D(2024, 1, 8, 11), "alpha", 100.0),
    (D(2024, 1, 8, 11, 0, 0, 1000), "alpha", 999.0),
    (D(2024, 1, 8, 12), "alpha", 125.0),
    (D(2024, 1, 8, 9), "beta", 200.0),
    (D(2024, 1, 8, 11, 1), "beta", 1.0),
    (D(2024, 1, 8, 12), "beta", 150.0),
    (D(2024, 1, 8, 10), "flat", 1.0),
    (D(2024, 1, 8, 12), "flat", 1.0),
    (D(2024, 1, 8, 12), "single", 7.0),
    (D(2023, 12, 1), "stale", 8.0),
    (D(2024, 1, 2), "stale", 10.0),
    (D(2024, 1, 8, 10), "zero-base", 0.0),
    (D(2024, 1, 8, 12), "zero-base", 5.0),
    (D(2024, 1, 8, 10), "zero-now", 4.0),
    (D(2024, 1, 8, 12), "zero-now", 0.0),
]

EXPECTED = {
    "alpha": (125.0, 25.0, 56.25, 150.0, True),
    "beta": (150.0, -25.0, None, None, True),
    "flat": (1.0, 0.0, None, None, True),
    "ghost": (0.0, None, None, None, False),
    "single": (7.0, None, None, None, True),
    "stale": (10.0, 25.0, 25.0, 25.0, True),
    "zero-base": (5.0, None, None, None, True),
    "zero-now": (0.0, -100.0, None, None, True),
}


@pytest.fixture(scope="module")
def table(spark):
    rows = [(ts, coin, price, i) for i, (ts, coin, price) in enumerate(TICKS)]
    # A replayed write and a later conflicting write of alpha's newest tick, plus a missing price.
    rows += [(D(2024, 1, 8, 12), "alpha", 125.0, 100), (D(2024, 1, 8, 12), "alpha", 130.0, 101)]
    rows += [(D(2024, 1, 8, 13), "alpha", None, 102), (D(2024, 1, 8, 14), "alpha", float("nan"), 103)]
    return spark.createDataFrame(rows, "timestamp timestamp, coin_name string, price_usd double, batch_id long")


def test_analysis_rules(spark, table):
    names = spark.createDataFrame([(c,) for c in EXPECTED], "coin_name string")
    got = analysis.with_defaults(names, analysis.price_change(stored_rows(table))).collect()
    assert {r.coin_name: (r.current_price, r.change_1h_pct, r.change_24h_pct, r.change_7d_pct, r.found) for r in got} == EXPECTED


def test_order_and_partitioning_do_not_matter(spark, table):
    shuffled = table.repartition(5).orderBy(F.rand(3))
    a = sorted(analysis.price_change(stored_rows(table)).collect())
    b = sorted(analysis.price_change(stored_rows(shuffled)).collect())
    assert a == b


def test_latest_history_and_list(spark, table):
    rows = stored_rows(table)
    top = [(r.rank, r.coin_name) for r in history.latest_prices(rows, 3).orderBy("rank").collect()]
    assert top == [(1, "alpha"), (2, "beta"), (3, "flat")]
    two = [r.price_usd for r in history.coin_history(rows, "alpha", 2).orderBy("position").collect()]
    assert two == [999.0, 125.0]
    assert history.coin_history(rows, "ghost", 2).count() == 0
    assert history.coin_history(rows, "alpha", 0).count() == 0
    with pytest.raises(ValueError):
        history.coin_history(rows, "alpha", -1)
    coins = [r.coin_name for r in catalog.coin_list(table).orderBy("position").collect()]
    assert coins == ["alpha", "beta", "flat", "single", "stale", "zero-base", "zero-now"]


def test_label_table(spark):
    changes = [25.0, 0.0, None, -0.001, 0.125, -0.125, 1.005]
    df = spark.createDataFrame([(c,) for c in changes], "c double")
    got = [(r.l, r.d) for r in df.select(labels.percent_label("c").alias("l"), labels.direction("c").alias("d")).collect()]
    assert got == [
        ("+25.00%", "positive"), ("0.00%", "neutral"), ("N/A", "neutral"), ("-0.00%", "negative"),
        ("+0.13%", "positive"), ("-0.13%", "negative"), ("+1.00%", "positive"),
    ]
    prices = [61234.56789, 1234.5, 0.03125, 0.0000123]
    df = spark.createDataFrame([(p,) for p in prices], "p double")
    assert [r.l for r in df.select(labels.price_label("p").alias("l")).collect()] == [
        "$61,234.5679", "$1,234.50", "$0.0313", "$0.00",
    ]
    names = spark.createDataFrame([("zero-base",)], "n string").select(labels.display_name("n"), labels.title("n")).first()
    assert tuple(names) == ("Zero-base", "ZERO-BASE")
