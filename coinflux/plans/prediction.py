"""Will the price be higher ten minutes later? A time-split up/down model.

Label of a tick at ``t``: the coin's newest tick at or before ``t + 10 min``
has a higher price than the tick at ``t``. The split time ``C`` is the first
tick time plus 80% of the span; the model learns only from ticks with
``t + 10 min`` before ``C`` and predicts every tick at or after ``C`` whose
coin has a tick at or after ``t + 10 min``.

Model: the rate of upward moves per coin and last move (up, down, flat),
shrunk towards the coin's rate and that towards the overall rate (Beta
priors of ``prior_weight`` pseudo-ticks). Counting is a partial aggregate; the
per-coin table is joined back behind a size check. Labels and the previous
tick come from the bucketed as-of operator, so no coin goes through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinflux.functions.change import shift_back
from coinflux.operators.probe import asof_probe
from coinflux.operators.ticks import BROADCAST_BYTES, COIN, PRICE, TS, attach_small, clean_ticks, stored_rows
from coinflux.session import shared_dir

HORIZON_SECONDS = 600
TRAIN_SHARE = 0.8


def labelled_ticks(history: DataFrame, horizon_seconds: int = HORIZON_SECONDS) -> DataFrame:
    """Ticks with ``move`` (sign of the change from the previous tick) and ``up`` (the label)."""
    rows = stored_rows(history)
    ticks = clean_ticks(history).select(COIN, TS, PRICE)
    probes = ticks.select(
        COIN,
        TS,
        PRICE,
        shift_back(TS, -horizon_seconds).alias("ahead"),
        F.timestamp_micros(F.unix_micros(TS) - F.lit(1)).alias("before"),
    )
    ahead = asof_probe(probes, rows, "ahead", COIN, out="future")
    both = asof_probe(ahead, rows, "before", COIN, out="prev")
    latest = ticks.groupBy(COIN).agg(F.max(TS).alias("last_ts"))
    return attach_small(both, latest, COIN, BROADCAST_BYTES).select(
        COIN,
        TS,
        PRICE,
        "ahead",
        "last_ts",
        F.signum(F.coalesce(F.col(PRICE) - F.col("prev.price"), F.lit(0.0))).cast("int").alias("move"),
        (F.col("future.price") > F.col(PRICE)).alias("up"),
    )


def up_down_next_10m(history: DataFrame, prior_weight: float = 20.0, horizon_seconds: int = HORIZON_SECONDS) -> DataFrame:
    """Probability that each tick after the split is followed by a higher price ten minutes later."""
    shared_dir(history.sparkSession)
    ticks = labelled_ticks(history, horizon_seconds).checkpoint()
    span = ticks.agg(F.min(F.unix_micros(TS)).alias("lo"), F.max(F.unix_micros(TS)).alias("hi")).first()
    lo_us, hi_us = span["lo"] or 0, span["hi"] or 0
    cut = F.timestamp_micros(F.lit(lo_us + int((hi_us - lo_us) * TRAIN_SHARE)))
    train = ticks.where((F.col(TS) < cut) & (F.col("ahead") < cut))
    test = ticks.where((F.col(TS) >= cut) & (F.col("last_ts") >= F.col("ahead")))

    overall = train.agg(F.avg(F.col("up").cast("double"))).first()[0]
    overall = 0.5 if overall is None else float(overall)
    a = F.lit(float(prior_weight))
    per_coin = train.groupBy(COIN).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("up").cast("double")).alias("k")
    ).select(COIN, ((F.col("k") + a * F.lit(overall)) / (F.col("n") + a)).alias("coin_rate"))
    per_move = train.groupBy(COIN, "move").agg(
        F.count(F.lit(1)).alias("nm"), F.sum(F.col("up").cast("double")).alias("km")
    )
    scored = attach_small(test, per_coin, COIN, BROADCAST_BYTES, "left")
    scored = attach_small(scored, per_move, [COIN, "move"], BROADCAST_BYTES, "left")
    coin_rate = F.coalesce(F.col("coin_rate"), F.lit(overall))
    prob = (F.coalesce(F.col("km"), F.lit(0.0)) + a * coin_rate) / (F.coalesce(F.col("nm"), F.lit(0)) + a)
    return scored.select(
        COIN,
        TS,
        prob.alias("prob_up"),
        (prob >= F.lit(0.5)).alias("predicted_up"),
    )
