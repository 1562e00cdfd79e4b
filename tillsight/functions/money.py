"""Exact money arithmetic: net sums and half-to-even rounding.

Money columns are decimals, so sums do not depend on partitioning or on the
order rows arrive in. Means are divided as integers of the smallest unit and
rounded half to even by hand, which stays exact for any number of rows; a
decimal division would first round the quotient to a limited scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.schema import MONEY


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(amount: Column | str = "amount") -> Column:
    """A money value (2 decimals or fewer) as a whole number of cents."""
    return (_col(amount) * F.lit(100)).cast("long")


def cents_to_money(total_cents: Column, dtype: T.DataType = MONEY) -> Column:
    return (total_cents.cast("decimal(38,0)") / F.lit(100)).cast(dtype)


def sum_cents(amount: Column | str = "amount") -> Column:
    """Aggregate: exact sum in cents, null when every amount is null.

    Summing longs keeps Spark's hash aggregate on its fast primitive path; a
    decimal(24,2) sum would keep a BigDecimal per group. ANSI mode turns an
    overflow into an error, never into a wrong total.
    """
    return F.sum(cents(amount))


def net_revenue(amount: Column | str = "amount", dtype: T.DataType = MONEY) -> Column:
    """Aggregate: sum of amounts, returns included, nulls skipped, 0 when all are null."""
    return cents_to_money(F.coalesce(sum_cents(amount), F.lit(0)), dtype)


def round_half_even(value: Column | str, places: int) -> Column:
    """Round a decimal half to even at ``places`` (2.5 -> 2, 3.5 -> 4, 0.25 -> 0.2)."""
    return F.bround(_col(value), places)


def to_units(value: Column | str, scale: int) -> Column:
    """A decimal as a whole number of 10**-scale units (cents for scale 2)."""
    return (_col(value) * F.lit(10**scale)).cast("decimal(38,0)")


def divide_half_even(numerator: Column, denominator: Column) -> Column:
    """Integer quotient of two whole decimals, rounded half to even; exact.

    Both inputs are decimal(38,0) or integral; the result is decimal(38,0).
    A zero or null denominator gives null.
    """
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    an = F.abs(n)
    ad = F.abs(d)
    # The decimal quotient is rounded to a few places, so its floor can be one
    # too high when the true fraction is just below 1; the remainder shows it.
    q0 = F.floor(an / ad).cast("decimal(38,0)")
    q = F.when(an - q0 * ad < 0, q0 - 1).otherwise(q0).cast("decimal(38,0)")
    r = an - q * ad
    twice = r * 2
    up = (twice > ad) | ((twice == ad) & (q % 2 == 1))
    rounded = q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    return F.when(d != 0, (rounded * sign).cast("decimal(38,0)"))


def exact_mean(total: Column, count: Column, scale: int, places: int) -> Column:
    """``total / count`` rounded half to even at ``places``, computed exactly.

    ``total`` is a sum of decimals with ``scale`` fractional digits (or fewer),
    ``count`` the number of values summed. The quotient is formed in units of
    10**-places so no intermediate rounding can move it across a tie.
    """
    shift = places - scale
    if shift >= 0:
        num = to_units(total, scale) * F.lit(10**shift)
        den = count
    else:
        num = to_units(total, scale)
        den = count * F.lit(10 ** (-shift))
    units = divide_half_even(num.cast("decimal(38,0)"), den.cast("decimal(38,0)"))
    return (units / F.lit(10**places)).cast(T.DecimalType(24, places))
