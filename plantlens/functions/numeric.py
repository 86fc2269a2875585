"""Ratios and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; NULL when ``den`` is 0 or NULL."""
    n, d = _col(num), _col(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def exact(c: Column | str) -> Column:
    """An integer widened to ``decimal(38,0)`` so products and sums cannot overflow."""
    return _col(c).cast("decimal(38,0)")


def floor_div(num: Column, den: Column) -> Column:
    """Exact ``floor(num / den)`` of non-negative integers (``den > 0``), as a long.

    The remainder is removed before dividing, so the decimal quotient is a whole
    number and no rounding inside the division can change the result.
    """
    n, d = exact(num), exact(den)
    return ((n - F.pmod(n, d)) / d).cast("long")


def div_round_half_up(num: Column | str, den: Column | int) -> Column:
    """``round(num / den)`` half up for non-negative integers, as a long: ``floor((2 num + den) / (2 den))``."""
    n = exact(num)
    d = exact(den if isinstance(den, Column) else F.lit(den))
    return floor_div(n * 2 + d, d * 2)
