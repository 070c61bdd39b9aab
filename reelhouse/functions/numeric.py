"""Exact, reproducible rounding.

Reports round means and ratios half up on the exact decimal value rather than
on a binary double, so results do not depend on row order or on how a double
happens to sit next to a tie (1.005 rounds to 1.01).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale used when a double is taken at its shortest decimal form.
_SCALE = 6


def as_decimal(c: Column, precision: int = 28, scale: int = _SCALE) -> Column:
    """A numeric column at its shortest decimal form, as DECIMAL (NULL if it does not fit)."""
    return c.try_cast(f"decimal({precision},{scale})")


def rounded_mean(c: Column, places: int) -> Column:
    """Aggregate: mean of the non-NULL values, rounded half up on the exact mean.

    The sum is taken exactly as DECIMAL and divided once by the count at a
    scale of 22 places, far below any rounding boundary, then rounded.  Values
    or sums too large for that have no digits near the rounding boundary; the
    mean is then taken in DOUBLE, over all values.
    """
    d = as_decimal(c)
    total = F.try_sum(d).try_cast("decimal(22,6)")
    n = F.count(d).cast("decimal(19,0)")
    exact = F.when(F.count(d) == F.count(c), F.round(total / n, places).cast("double"))
    return F.when(F.count(c) > 0, F.coalesce(exact, F.round(F.avg(c.cast("double")), places)))


def pearson(x: Column, y: Column) -> Column:
    """Aggregate: Pearson correlation, NULL for fewer than two rows or a constant column."""
    xd, yd = x.cast("double"), y.cast("double")
    both = xd.isNotNull() & yd.isNotNull()
    xs, ys = F.when(both, xd), F.when(both, yd)
    n = F.count(xs)
    varying = (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
    return F.when(
        (n >= 2) & varying,
        F.covar_pop(xs, ys) / (F.stddev_pop(xs) * F.stddev_pop(ys)),
    )
