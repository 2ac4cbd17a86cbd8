"""Safe division and exact rounding.

Spark runs with ANSI semantics, so a division by zero raises; every ratio here is guarded and
returns NULL instead. Percentages that are reported rounded are computed on exact decimals and
rounded half away from zero, so results never depend on floating-point summation order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the division is undefined (NULL operand or zero divisor)."""
    return F.coalesce(ratio(num, den), F.lit(0.0))


def mean(value) -> Column:
    """Mean of the non-NULL values as a double, from an exact sum; NULL when there are none."""
    value = F.col(value) if isinstance(value, str) else value
    return ratio(F.sum(value), F.count(value))


def percent_change(current: Column, previous: Column) -> Column:
    """(current - previous) / previous * 100, unrounded; NULL when previous is NULL or 0."""
    return F.when(previous != 0,
                  (current - previous).cast("double") / previous.cast("double") * 100.0)


def _unscaled(value: Column) -> Column:
    # Values with at most two decimals become exact integers of hundredths.
    return (value.cast("decimal(30,2)") * 100).cast("decimal(38,0)")


def half_up_percent(num: Column, den: Column, digits: int = 2) -> Column:
    """num / den * 100 rounded half away from zero to `digits` places, computed exactly.

    Works for counts and for money with up to two decimals. NULL when den is 0 or NULL.
    """
    n = _unscaled(num)
    d = _unscaled(den)
    abs_n, abs_d = F.abs(n), F.abs(d)
    # floor((2|n| * 10^(2+digits) + |d|) / (2|d|)) is |n/d| * 10^(2+digits) rounded half up.
    top = abs_n * (2 * 10 ** (2 + digits)) + abs_d
    bottom = abs_d * 2
    units = (top - F.pmod(top, bottom)) / bottom
    signed = F.when((n < 0) != (d < 0), -units).otherwise(units)
    # Adding 0.0 turns a negative zero into zero.
    return F.when(d != 0, signed.cast("double") / float(10 ** digits) + F.lit(0.0))
