"""Exact rounding helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_even(c: Column, places: int = 2) -> Column:
    """Round a double half to even at ``places`` decimals (NumPy's rule)."""
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def _ratio_half_even(numer: Column, denom: Column) -> Column:
    """Round the exact ratio of two longs (denominator > 0) half to even."""
    rem = F.pmod(numer, denom)
    quot = ((numer - rem) / denom).cast("long")
    twice = rem * F.lit(2)
    return (F.when(twice > denom, quot + 1)
            .when(twice == denom, quot + F.pmod(quot, F.lit(2)))
            .otherwise(quot))


def exact_units(value: Column, unit_places: int = 6) -> Column:
    """A number in whole units of ``10**-unit_places``, whose sums are exact in any order."""
    return F.round(value * F.lit(float(10 ** unit_places))).cast("long")


def mean_of_units(total: Column, count: Column, places: int = 2, unit_places: int = 6) -> Column:
    """The mean of ``count`` values that add up to ``total`` exact units, rounded half to even.

    A floating-point mean of grades such as 0.7 and 0.85 lands next to, not
    on, the rounding tie 0.775, and which side depends on summation order and
    so on partitioning.  Sums of whole units are exact, and the tie is decided
    on the exact ratio.  NULL when there are no values.
    """
    rounded = _ratio_half_even(total, count * F.lit(10 ** (unit_places - places)))
    return F.when(count > 0, rounded / F.lit(float(10 ** places)))


def mean_half_even(value: Column, places: int = 2, unit_places: int = 6) -> Column:
    """Aggregate: the exact mean of non-NULL values, rounded half to even."""
    units = exact_units(value, unit_places)
    return mean_of_units(F.sum(units), F.count(units), places, unit_places)
