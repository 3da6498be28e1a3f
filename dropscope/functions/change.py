"""Exact percentage change between a baseline and a current total.

A percentage rounded from a double or from Spark's six-place decimal quotient
can land on the wrong side of a half (0.124999999 turns into 0.13). Instead both
totals are taken as whole numbers of their smallest unit (cents for money), and
the rounded percentage is one exact integer division:

    round(|c - b| * 10000 / |b|) = (20000 * |c - b| + |b|) div (2 * |b|)

which rounds halves away from zero. The sign is that of (c - b) / b, so a
negative baseline flips it, as plain division would. A zero baseline gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"

def _whole_units(total: Column, scale: int) -> Column:
    """The total as an exact whole number of its smallest unit."""
    return (total * F.lit(10 ** scale)).cast(_WIDE) if scale else total.cast(_WIDE)


def pct_change(base: Column, cur: Column, scale: int = 0) -> Column:
    """(cur - base) * 100 / base rounded to 2 places, halves away from zero.

    ``scale`` is the number of decimals the inputs carry (2 for money, 0 for
    counts). Returns a double; null when ``base`` is 0 or either side is null.
    """
    b = _whole_units(base, scale)
    diff = _whole_units(cur, scale) - b
    numerator, denominator = F.abs(diff) * F.lit(20000) + F.abs(b), F.abs(b) * F.lit(2)
    hundredths = (numerator - numerator % denominator) / denominator
    signed = F.when((diff < 0) != (b < 0), -hundredths).otherwise(hundredths)
    return F.when(b != 0, signed.cast("double") / F.lit(100.0))


def change_ratio(base: Column, cur: Column, scale: int = 0) -> Column:
    """Unrounded percentage change as a double, for ranking; null for a zero base.

    Numerator and denominator are exact whole numbers converted once, so equal
    changes give equal doubles and ties rank together.
    """
    b = _whole_units(base, scale)
    diff = _whole_units(cur, scale) - b
    return F.when(b != 0, (diff * F.lit(100)).cast("double") / b.cast("double"))


def round_half_away(value: Column, places: int = 2) -> Column:
    """Round a decimal column, halves away from zero (Spark's decimal ROUND)."""
    return F.round(value, places)
