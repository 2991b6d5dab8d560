"""Exact means, rates and rounding.

Rounded figures are rounded half away from zero on the exact value, never on a double (a
double would turn 1.005 into 1.00) and never twice (a decimal division keeps only a few
digits, then a second rounding can be off by one unit).  The ratio ``num / den`` of two
whole numbers is rounded to ``places`` with integer arithmetic on DECIMAL(38,0):

    round(num / den) = sign * floor((2 * |num| * 10^places + |den|) / (2 * |den|)) / 10^places

Means of money work on whole cents, so they stay exact however many rows a group has.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(num, den, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places``, as DECIMAL(38, places).

    ``num`` and ``den`` must hold whole numbers.  Null when either is null or ``den`` is 0.
    """
    n = _col(num).cast(WHOLE)
    d = _col(den).cast(WHOLE)
    scale = F.lit(10**places).cast(WHOLE)
    two_d = F.abs(d) * F.lit(2).cast(WHOLE)
    top = F.abs(n) * scale * F.lit(2).cast(WHOLE) + F.abs(d)
    quotient = ((top - top % two_d) / two_d).cast(WHOLE)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -quotient).otherwise(quotient)
    rounded = (signed / scale).cast(f"decimal(38,{places})")
    return F.when(d != 0, rounded)


def scaled_whole(amount, scale: int) -> Column:
    """An exact decimal with ``scale`` places as a whole number of its smallest unit."""
    return (_col(amount) * F.lit(10**scale)).cast(WHOLE)


def mean_rounded(amount, places: int, scale: int = 2) -> Column:
    """Aggregate: mean of ``amount`` over non-null values, rounded exactly (DECIMAL).

    ``scale`` is the number of decimals ``amount`` carries (2 for money, 0 for counts and
    days).  Null when the group has no value.
    """
    c = _col(amount)
    total = F.sum(scaled_whole(c, scale))
    count = F.count(c) * F.lit(10**scale)
    return rounded_ratio(total, count, places)


def mean_exact(amount, scale: int = 2) -> Column:
    """Aggregate: unrounded mean as a double, from the exact sum and the count."""
    c = _col(amount)
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def share(part, whole) -> Column:
    """Unrounded ``part / whole`` as a double; null when ``whole`` is 0 or null."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))


def percent_change(value, previous, places: int = 2, scale: int = 2) -> Column:
    """``100 * (value - previous) / previous`` rounded exactly; null if previous is 0 or null."""
    v = scaled_whole(_col(value), scale)
    p = scaled_whole(_col(previous), scale)
    return rounded_ratio((v - p) * F.lit(100), p, places)


def as_double(c) -> Column:
    return _col(c).cast("double")
