"""Display labels as column expressions: fixed decimals, signed percents, prices, names, times.

Rounding is half away from zero on the exact binary value of the double.
Spark's ``format_number`` and ``format_string`` both round the shortest
decimal text of a double, which differs from the binary value near a tie
(0.00005 is stored slightly above the tie, 1.005 slightly below). The exact
rule is computed with double arithmetic instead. A value splits exactly into its
whole part and its fraction. Only the fraction is rounded: scaled by
``10^(d+1)``, it is the sum of its rounded product and the exact rounding error
(Dekker's two-product), which gives the half-up rounded integer. A fraction that
rounds up to 1 carries into the whole part. All of it stays in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# From 2^63 on a whole part does not fit a long. Doubles of that size have no
# fraction to round, and their decimal text is formatted as it is.
_LONG_LIMIT = 2.0**63
_SPLITTER = 134217729.0  # 2^27 + 1, Veltkamp split of a double into two halves


def _col(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _format_pattern(x: Column, pattern: str) -> Column:
    """SQL ``format_number`` with a DecimalFormat pattern."""
    return F.call_function("format_number", x, F.lit(pattern))


def rounded_scaled(v: Column, decimals: int) -> Column:
    """``round_half_up(v * 10^decimals)`` as a long, exact on the binary value of ``v >= 0``."""
    b = float(10 ** (decimals + 1))  # exact, and short enough that every partial product is exact
    p = v * F.lit(b)
    c = v * F.lit(_SPLITTER)
    hi = c - (c - v)
    lo = v - hi
    err = (hi * F.lit(b) - p) + lo * F.lit(b)
    fl = F.floor(p)
    whole = fl - F.when((p == fl) & (err < 0), F.lit(1)).otherwise(F.lit(0))
    return F.floor((whole + F.lit(5)) / F.lit(10)).cast("long")


def fixed(x: Column | str, decimals: int, grouping: bool = False) -> Column:
    """``|x|`` with exactly ``decimals`` decimals (no sign), optionally with comma groups."""
    v = F.abs(_col(x))
    unit = 10**decimals
    below = F.when(v < F.lit(_LONG_LIMIT), v)
    n = rounded_scaled(below - F.floor(below), decimals)
    whole = F.floor(below) + F.when(n >= unit, F.lit(1)).otherwise(F.lit(0)).cast("long")
    whole_text = _format_pattern(whole, "#,##0") if grouping else whole.cast("string")
    if decimals:
        frac = F.lpad((n % F.lit(unit)).cast("string"), decimals, "0")
        exact = F.concat(whole_text, F.lit("."), frac)
    else:
        exact = whole_text
    pattern = ("#,##0" if grouping else "0") + ("." + "0" * decimals if decimals else "")
    return F.when(v < F.lit(_LONG_LIMIT), exact).otherwise(_format_pattern(v, pattern))


def signed_fixed(x: Column | str, decimals: int) -> Column:
    """``x`` with exactly ``decimals`` decimals, no grouping, ``-`` in front of negatives."""
    c = _col(x)
    return F.concat(F.when(c < 0, F.lit("-")).otherwise(F.lit("")), fixed(c, decimals))


def percent_label(x: Column | str) -> Column:
    """``+`` above zero, ``-`` below, none at zero, then ``|x|`` to two decimals and ``%``; ``N/A`` for null."""
    c = _col(x)
    sign = F.when(c > 0, F.lit("+")).when(c < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(c.isNull(), F.lit("N/A")).otherwise(F.concat(sign, fixed(c, 2), F.lit("%")))


def direction(x: Column | str) -> Column:
    """``positive`` above zero, ``negative`` below, ``neutral`` at zero or null (unrounded value)."""
    c = _col(x)
    return F.when(c > 0, F.lit("positive")).when(c < 0, F.lit("negative")).otherwise(F.lit("neutral"))


def price_label(x: Column | str) -> Column:
    """``$``, ``-`` when negative, then ``|x|`` with comma groups and two to four decimals.

    Rounded to four decimals, then trailing zeros dropped down to two.
    """
    c = _col(x)
    four = fixed(c, 4, grouping=True)
    body = F.regexp_replace(four, r"(?<=\.\d{2})(\d*?)0+$", "$1")
    return F.concat(F.lit("$"), F.when(c < 0, F.lit("-")).otherwise(F.lit("")), body)


def title(name: Column | str) -> Column:
    """The name upper-cased, for the card header."""
    return F.upper(_col(name))


def display_name(name: Column | str) -> Column:
    """The name with only its first character upper-cased (``initcap`` would lower the rest)."""
    c = _col(name)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 1 << 30))


def local_time(ts: Column | str, zone: str, pattern: str) -> Column:
    """Format an instant as wall-clock time in IANA ``zone`` (session zone must be UTC)."""
    return F.date_format(F.from_utc_timestamp(_col(ts), zone), pattern)


def iso_instant(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC, sub-millisecond digits cut."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
