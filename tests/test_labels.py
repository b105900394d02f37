"""Label rules checked against exact decimal rounding of the binary double."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coinflux.functions import labels


def exact(x: float, d: int) -> str:
    q = Decimal(1).scaleb(-d)
    return str(Decimal(x).copy_abs().quantize(q, rounding=ROUND_HALF_UP))


def grouped(s: str) -> str:
    whole, _, frac = s.partition(".")
    return f"{int(whole):,}" + (f".{frac}" if frac else "")


def price_text(x: float) -> str:
    s = exact(x, 4)
    whole, frac = s.split(".")
    frac = frac[:2] + frac[2:].rstrip("0")
    return "$" + ("-" if x < 0 else "") + f"{int(whole):,}.{frac}"


def percent_text(x: float | None) -> str:
    if x is None:
        return "N/A"
    sign = "+" if x > 0 else "-" if x < 0 else ""
    return sign + exact(x, 2) + "%"


SPECIAL = [0.0, -0.0, 0.125, -0.125, 0.375, 1.005, 2.675, -0.001, 0.001, 1234.5, 61234.56789, 0.03125,
           1e-05, 99999.99995, 123456789.123456, -5.5e-05, 0.00005, 1.00005, 7.0]


@pytest.fixture(scope="module")
def label_rows(spark):
    import random

    rnd = random.Random(7)
    values = SPECIAL + [rnd.uniform(-1e5, 1e5) for _ in range(300)] + [rnd.choice([1, -1]) * rnd.randint(0, 10**7) / 2**rnd.randint(0, 8) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = df.select(
        "x",
        labels.fixed("x", 2).alias("f2"),
        labels.fixed("x", 4).alias("f4"),
        labels.signed_fixed("x", 2).alias("s2"),
        labels.percent_label("x").alias("pct"),
        labels.price_label("x").alias("price"),
        labels.direction("x").alias("dir"),
    ).collect()
    return out


def test_fixed_decimals_round_half_away_on_binary_value(label_rows):
    for r in label_rows:
        assert r.f2 == exact(r.x, 2), r
        assert r.f4 == exact(r.x, 4), r
        assert r.s2 == ("-" if r.x < 0 else "") + exact(r.x, 2), r


def test_percent_label_and_direction(label_rows):
    for r in label_rows:
        assert r.pct == percent_text(r.x), r
        assert r.dir == ("positive" if r.x > 0 else "negative" if r.x < 0 else "neutral")


def test_price_label(label_rows):
    for r in label_rows:
        assert r.price == price_text(r.x), r


def test_examples(spark):
    row = spark.createDataFrame([(61234.56789, 1234.5, 0.0, -0.001, 0.125)], "a double, b double, c double, d double, e double").select(
        labels.price_label("a"), labels.price_label("b"), labels.price_label("c"), labels.percent_label("d"), labels.percent_label("e"),
        labels.percent_label("c"), labels.display_name("b"),
    ).first()
    assert list(row)[:6] == ["$61,234.5679", "$1,234.50", "$0.00", "-0.00%", "+0.13%", "0.00%"]


def test_names(spark):
    row = spark.createDataFrame([("quorbit-x",), (" abc",), ("",)], "n string").select(
        labels.title("n").alias("t"), labels.display_name("n").alias("d")
    ).collect()
    assert [(r.t, r.d) for r in row] == [("QUORBIT-X", "Quorbit-x"), (" ABC", " abc"), ("", "")]


@settings(max_examples=30, deadline=None)
@given(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False))
def test_fixed_property(spark, x):
    r = spark.createDataFrame([(x,)], "x double").select(labels.fixed("x", 2).alias("f")).first()
    assert r.f == exact(x, 2)
