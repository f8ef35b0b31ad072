"""Exact decimal rounding of a mean of integers.

A mean of integer values is the fraction sum / count. Rounding the double quotient can
land on the wrong side of a half for values such as 1.005; rounding the fraction itself
with integer arithmetic cannot. Halves round away from zero, as ``round`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up_ratio(total: Column, count: Column, digits: int = 2) -> Column:
    """``round(total / count, digits)`` computed exactly from a long sum and count.

    NULL when count is 0 or NULL. ``sign(s) * floor((2 * 10^d * |s| + n) / (2n)) / 10^d``.
    """
    scale = 10**digits
    s = total.cast("long")
    n = count.cast("long")
    magnitude = F.call_function("div", F.abs(s) * F.lit(2 * scale) + n, n * F.lit(2))
    signed = F.when(s < 0, -magnitude).otherwise(magnitude)
    return F.when(n > 0, signed.cast("double") / F.lit(float(scale)))
