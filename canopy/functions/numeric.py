"""Exact arithmetic helpers.

Signals are fixed-point numbers.  Rounding and means are computed on scaled
integers so that results are the exact decimal answer (then the nearest
double), not whatever binary floating point happens to give: ``round(1.005,
2)`` and ``avg`` over doubles both go wrong in places otherwise.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integers below 2**53 survive the double division used for exact floor division.
_LONG_SAFE = 1 << 53


def _as_fraction(text: str) -> tuple[int, int]:
    """A decimal literal as (integer, power of ten): '2.55' -> (255, 2)."""
    sign, digits, exponent = Decimal(text).normalize().as_tuple()
    number = int("".join(map(str, digits)) or "0") * (-1 if sign else 1)
    if exponent >= 0:
        return number * 10 ** exponent, 0
    return number, -exponent


def floor_div(num: Column, den: int) -> Column:
    """Floor division of a non-negative long below 2**53 by a positive integer, exact."""
    return ((num - F.pmod(num, F.lit(den))) / F.lit(den)).cast("long")


def half_up(num: Column, den: int) -> Column:
    """``num / den`` rounded half away from zero to an integer, exactly.

    ``num`` is a long column, ``den`` a positive integer.
    """
    mag = F.abs(num)
    rounded = floor_div(mag * 2 + F.lit(den), 2 * den)
    return F.when(num < 0, -rounded).otherwise(rounded)


def scaled_signal(raw: Column, divisor: str, bias: str, decimals: int,
                  raw_bound: int) -> Column:
    """``raw / divisor + bias`` rounded half up to ``decimals`` places, as a double.

    ``raw`` is the integer field; ``raw_bound`` its largest magnitude.  The
    division is done on integers, so the result is the exact decimal rounded
    once, then converted to the nearest double by a single division.
    """
    a, k = _as_fraction(divisor)
    b, m = _as_fraction(bias)
    if a <= 0:
        raise ValueError("divisor must be positive")
    # value * 10^d = (raw * 10^(k+m+d) + b * a * 10^d) / (a * 10^m)
    c1 = 10 ** (k + m + decimals)
    c2 = b * a * 10 ** decimals
    den = a * 10 ** m
    bound = 2 * (raw_bound * c1 + abs(c2)) + den
    if bound < _LONG_SAFE:
        num = raw.cast("long") * F.lit(c1) + F.lit(c2)
        rounded = half_up(num, den)
        return rounded.cast("double") / F.lit(float(10 ** decimals))
    # Wide fields: the same formula on decimal(38, 0).
    dec = "decimal(38,0)"
    num = raw.cast(dec) * F.lit(c1).cast(dec) + F.lit(c2).cast(dec)
    mag = F.abs(num)
    twice = mag * F.lit(2).cast(dec) + F.lit(den).cast(dec)
    q = ((twice - F.pmod(twice, F.lit(2 * den).cast(dec))) / F.lit(2 * den).cast(dec)).cast(dec)
    rounded = F.when(num < 0, -q).otherwise(q)
    return rounded.cast("double") / F.lit(float(10 ** decimals))


def fixed_point(col: Column | str, scale: int) -> Column:
    """A double that holds a ``scale``-place decimal, as its exact scaled long."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * F.lit(float(10 ** scale))).cast("long")


def exact_mean(col: Column | str, scale: int) -> Column:
    """Mean of a fixed-point column as the nearest double; NULL without values.

    The values are summed as scaled integers, so the only rounding is the
    final division.  Works in streaming aggregations too (sum and count).
    """
    c = F.col(col) if isinstance(col, str) else col
    total = F.sum(fixed_point(c, scale)).cast("double")
    n = F.count(c).cast("double") * F.lit(float(10 ** scale))
    return F.try_divide(total, n)


def decimal_text(col: Column | str, scale: int = 10) -> Column:
    """A double as the decimal of its shortest text form, at ``scale`` places."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(f"decimal(28,{scale})")


def exact_rounded_mean(col: Column | str, places: int, scale: int = 10) -> Column:
    """Mean of a double column rounded half up to ``places``, computed exactly.

    Each value counts as its shortest decimal form (67.44, not its binary
    expansion).  The sum is exact in decimal; the division and rounding are
    done on integers.  NULL when there are no values.
    """
    c = F.col(col) if isinstance(col, str) else col
    unscaled = (decimal_text(c, scale) * F.lit(10 ** scale)).cast("decimal(38,0)")
    total = F.sum(unscaled)                 # decimal(38,0), exact
    n = F.count(c).cast("decimal(38,0)")
    den = n * F.lit(10 ** scale).cast("decimal(38,0)")
    mag = F.abs(total) * F.lit(10 ** places).cast("decimal(38,0)")
    twice = mag * F.lit(2).cast("decimal(38,0)") + den
    two_den = den * F.lit(2).cast("decimal(38,0)")
    q = ((twice - F.pmod(twice, two_den)) / two_den).cast("decimal(38,0)")
    signed = F.when(total < 0, -q).otherwise(q)
    return F.when(F.count(c) > 0, signed.cast("double") / F.lit(float(10 ** places)))


def ratio_pct(part: Column, whole: Column, places: int) -> Column:
    """``100 * part / whole`` rounded half up to ``places``, exact on integers.

    ``part`` and ``whole`` are non-negative counts; NULL when ``whole`` is 0.
    """
    scale = 10 ** places
    dec = "decimal(38,0)"
    num = part.cast(dec) * F.lit(100 * scale * 2).cast(dec) + whole.cast(dec)
    den = whole.cast(dec) * F.lit(2).cast(dec)
    q = ((num - F.pmod(num, den)) / den).cast(dec)
    return F.when(whole > 0, q.cast("double") / F.lit(float(scale)))
