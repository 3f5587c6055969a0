"""Exact percentage and rounding helpers.

Percentages in reports are rounded half-up on the exact ratio, not on a binary double, so
they are computed with integer arithmetic: for non-negative n and d,
round_half_up(100 * n / d, k) = floor((2 * 10^(k+2) * n + d) / (2 * d)) / 10^k.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _floor_div(n: Column, d: Column) -> Column:
    """Exact floor(n / d) for longs, d > 0: (n - pmod(n, d)) / d is an exact integer."""
    return ((n - F.pmod(n, d)) / d).cast("long")


def pct_half_up(num: Column, den: Column, digits: int) -> Column:
    """100 * num / den rounded half-up to ``digits`` decimals; 0.0 when den is 0 or NULL."""
    n = num.cast("long")
    d = den.cast("long")
    scale = 10 ** digits
    q = _floor_div(n * (2 * 100 * scale) + d, d * 2)
    return F.when(d.isNull() | (d == 0), F.lit(0.0)).otherwise(q.cast("double") / scale)


def mean_half_up(total: Column, count: Column, digits: int) -> Column:
    """total / count rounded half-up to ``digits`` decimals (NULL when count is 0)."""
    n = total.cast("long")
    d = count.cast("long")
    scale = 10 ** digits
    q = _floor_div(n * (2 * scale) + d, d * 2)
    return F.when(d > 0, q.cast("double") / scale)
