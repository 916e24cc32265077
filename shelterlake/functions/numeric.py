"""Exact rounding of ratios and means.

Doubles round 201/200 inconsistently between engines, so half-up rounding is
done in integer arithmetic: ``(2 * num * 10^d + den) div (2 * den)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_up(num: Column, den: Column, digits: int) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` decimals; NULL when ``den`` is 0 or NULL."""
    scale = 10 ** digits
    n = num.cast("long")
    d = den.cast("long")
    twice_den = F.lit(2) * F.abs(d)
    mag = F.lit(2 * scale) * F.abs(n) + F.abs(d)
    whole = (mag - F.pmod(mag, twice_den)).cast("decimal(38,0)") / twice_den.cast("decimal(38,0)")
    sign = F.when((n < 0) != (d < 0), F.lit(-1.0)).otherwise(F.lit(1.0))
    return F.when(d != 0, sign * whole.cast("long").cast("double") / F.lit(float(scale)))


def mean_half_up(values: Column, digits: int) -> Column:
    """Aggregate: mean of the non-NULL integer ``values`` rounded half up; NULL if none."""
    return ratio_half_up(F.sum(values.cast("long")), F.count(values), digits)
