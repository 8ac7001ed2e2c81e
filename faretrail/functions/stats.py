"""Aggregate expressions whose results do not depend on summation order.

A plain ``avg`` over doubles depends on how rows are split across tasks, so two runs
(or two engines) may differ in the last bits. These helpers add up the recorded decimal
values exactly and divide once. Nothing is rounded before it is summed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,16)"
_LIMIT = 1e12


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parts(x: Column) -> tuple[Column, Column]:
    """The sum of the non-null values in two parts: an exact decimal and a double.

    Whole hundredths, as money is recorded, are counted as integers, which Spark adds up
    fastest; other values enter as wide decimals. The double part holds what no decimal
    can: NaN, infinities and magnitudes of 10^12 or more. A part without values is NULL.
    """
    hundredths = F.round(x * 100.0)
    small = F.abs(x) < _LIMIT
    whole = small & (hundredths / 100.0 == x)
    counted = F.sum(F.when(whole, hundredths.cast("long").cast("decimal(18,0)")))
    wide = F.sum(F.when(small & ~whole, x.cast(_WIDE)))
    zero = F.lit(0).cast(_WIDE)
    exact = F.coalesce((counted / 100).cast(_WIDE), zero) + F.coalesce(wide, zero)
    return exact, F.sum(F.when(~small, x))


def exact_sum(c: str | Column) -> Column:
    """Sum of the non-null values as a double; NULL when there is none."""
    x = _col(c)
    exact, rest = _parts(x)
    return F.when(F.count(x) > 0, exact.cast("double") + F.coalesce(rest, F.lit(0.0)))


def exact_mean(c: str | Column) -> Column:
    """Mean of the non-null values: an exact sum divided once by the count.

    NULL when the group has no non-null value; one NaN makes the mean NaN.
    """
    x = _col(c)
    return F.when(F.count(x) > 0, exact_sum(x) / F.count(x))


def rounded_exact_mean(c: str | Column, places: int) -> Column:
    """Mean of the non-null values, rounded half away from zero to ``places`` digits.

    The division happens in decimals, so a mean that lies exactly between two results
    isn't tipped over by a binary fraction.
    """
    x = _col(c)
    exact, rest = _parts(x)
    mean = F.round(exact / F.count(x).cast("decimal(20,0)"), places).cast("double")
    return (
        F.when(F.count(x) == 0, F.lit(None).cast("double"))
        .when(rest.isNull(), mean)
        .otherwise(F.round(exact_mean(x), places))
    )
