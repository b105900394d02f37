"""Backward as-of lookups per coin.

Per coin, the *anchor* is its newest tick. For a horizon ``H`` the *cutoff* is
the anchor time minus ``H`` and the *baseline* is the newest tick at or before
the cutoff, however old. All horizons are answered in three passes over the
rows, each a hash aggregate or a hash join against a small table:

1. anchor times: ``max(timestamp)`` per coin (partial aggregate: each task
   sends one row per coin, whatever the skew);
2. baseline times: the rows meet their coin's cutoffs through a join whose
   small side is broadcast behind a row-count check, and one conditional
   ``max(timestamp)`` per horizon picks each baseline time;
3. prices: only rows at those (at most four) instants per coin are kept by a
   semi-join, and the preferred row of each instant is chosen among them.

No raw rows are exchanged between executors when the small sides are
broadcast, and the per-row work stays in generated code. Joining every tick
to every earlier tick would be quadratic; this is linear.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinflux.functions.change import horizon_columns, pct_change, shift_back
from coinflux.operators.ticks import BROADCAST_BYTES, COIN, PICK, TS, hold, row_bytes

def baselines_wide(rows: DataFrame, horizons: Sequence[tuple[str, int]], max_broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Anchor and per-horizon baseline of every coin, one row per coin.

    ``rows`` holds ``timestamp, coin_name, pick``. Returns ``coin_name,
    latest_ts, current_price`` and, for each horizon label ``h``,
    ``cutoff_h, baseline_ts_h, baseline_price_h, change_h``.
    """
    hz = horizon_columns(horizons)
    anchor = rows.groupBy(COIN).agg(F.max(TS).alias("latest_ts"))
    cut_cols = [shift_back(F.col("latest_ts"), secs).alias(f"cutoff_{label}") for label, secs in hz]
    anchor = hold(anchor.select(COIN, "latest_ts", *cut_cols))
    # The tables below hold at most one row per coin and instant; when that many
    # rows fit a broadcast, all joins broadcast.
    few = row_bytes(anchor) * (len(hz) + 1) <= max_broadcast_bytes
    small = F.broadcast if few else (lambda df: df)
    joined = rows.select(COIN, TS).join(small(anchor), COIN)
    times = hold(
        joined.groupBy(COIN).agg(
            F.max("latest_ts").alias("latest_ts"),
            *[F.max(F.col(f"cutoff_{label}")).alias(f"cutoff_{label}") for label, _ in hz],
            *[
                F.max(F.when(F.col(TS) <= F.col(f"cutoff_{label}"), F.col(TS))).alias(f"baseline_ts_{label}")
                for label, _ in hz
            ],
        )
    )
    # The instants whose preferred row is needed: the anchor and each baseline.
    labelled = times.select(
        COIN,
        F.inline(
            F.array(
                F.struct(F.lit("latest").alias("_label"), F.col("latest_ts").alias(TS)),
                *[F.struct(F.lit(label).alias("_label"), F.col(f"baseline_ts_{label}").alias(TS)) for label, _ in hz],
            )
        ),
    ).where(F.col(TS).isNotNull())
    at_instants = rows.join(small(labelled.select(COIN, TS).distinct()), [COIN, TS], "left_semi")
    prices = at_instants.groupBy(COIN, TS).agg(F.max(PICK).alias(PICK))
    resolved = labelled.join(small(prices), [COIN, TS]).groupBy(COIN).agg(
        F.max(F.when(F.col("_label") == "latest", F.col(f"{PICK}.price"))).alias("current_price"),
        *[
            F.max(F.when(F.col("_label") == label, F.col(f"{PICK}.price"))).alias(f"baseline_price_{label}")
            for label, _ in hz
        ],
    )
    out = times.join(small(resolved), COIN, "left")
    cols = [COIN, "latest_ts", "current_price"]
    for label, _ in hz:
        cols += [
            f"cutoff_{label}",
            f"baseline_ts_{label}",
            f"baseline_price_{label}",
            pct_change(F.col("current_price"), F.col(f"baseline_price_{label}")).alias(f"change_{label}"),
        ]
    return out.select(*cols)


def changes_long(wide: DataFrame, horizons: Sequence[tuple[str, int]], label_col: str = "horizon") -> DataFrame:
    """Unpivot :func:`baselines_wide` to one row per coin and horizon."""
    hz = horizon_columns(horizons)
    entries = [
        F.struct(
            F.lit(label).alias(label_col),
            F.lit(secs).cast("long").alias("horizon_seconds"),
            F.col(f"cutoff_{label}").alias("cutoff_ts"),
            F.col(f"baseline_ts_{label}").alias("baseline_ts"),
            F.col(f"baseline_price_{label}").alias("baseline_price"),
            F.col(f"change_{label}").alias("change_pct"),
        )
        for label, secs in hz
    ]
    return wide.select(COIN, "latest_ts", "current_price", F.inline(F.array(*entries)))
