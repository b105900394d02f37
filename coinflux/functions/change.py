"""Horizons, cutoffs and percent change as column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The dashboard's three look-back horizons: label and exact length in seconds.
DEFAULT_HORIZONS: tuple[tuple[str, int], ...] = (("1h", 3_600), ("24h", 86_400), ("7d", 604_800))

# Default horizon list for the custom-horizon analysis, in seconds.
CUSTOM_HORIZON_SECONDS: tuple[int, ...] = (300, 3_600, 14_400, 86_400, 604_800, 2_592_000)

MICROS = 1_000_000


def shift_back(ts: Column | str, seconds: int | Column) -> Column:
    """``ts`` minus an exact number of seconds, by epoch arithmetic.

    Calendar intervals can shift by an hour across a daylight-saving change in
    a non-UTC session; microsecond arithmetic never does.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    secs = seconds if isinstance(seconds, Column) else F.lit(int(seconds))
    return F.timestamp_micros(F.unix_micros(col) - secs.cast("long") * F.lit(MICROS))


def pct_change(current: Column | str, baseline: Column | str) -> Column:
    """``(current - baseline) / baseline * 100`` in double, in that order.

    Null when the baseline is missing or zero, so one bad coin cannot fail a
    job over all coins.
    """
    cur = F.col(current) if isinstance(current, str) else current
    base = F.col(baseline) if isinstance(baseline, str) else baseline
    return F.try_divide(cur - base, base) * F.lit(100.0)


def horizon_columns(horizons: Iterable[tuple[str, int]]) -> list[tuple[str, int]]:
    """Validate ``(label, seconds)`` pairs: positive whole seconds, unique labels."""
    out: list[tuple[str, int]] = []
    seen: set[str] = set()
    for label, secs in horizons:
        if int(secs) != secs or secs <= 0:
            raise ValueError(f"horizon {label!r} must be a positive whole number of seconds")
        if label in seen:
            raise ValueError(f"horizon label {label!r} repeats")
        seen.add(label)
        out.append((label, int(secs)))
    return out


def instant_micros(micros: int) -> Column:
    """A timestamp literal from epoch microseconds (folds to a constant the scan can use)."""
    return F.timestamp_micros(F.lit(int(micros)))


def time_bounds(df: DataFrame, ts: str = "timestamp") -> tuple[int | None, int | None]:
    """Smallest and largest ``ts`` of ``df`` as epoch microseconds, free of the driver's time zone."""
    row = df.agg(F.min(F.unix_micros(F.col(ts))), F.max(F.unix_micros(F.col(ts)))).first()
    return row[0], row[1]
