"""Rounding, ratio and conditional aggregate expressions for report metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places by scaling, rounding half to even, and scaling back.

    Adding zero normalizes the ``-0.0`` produced by small negative values to ``0.0``.
    """
    scale = 10**decimals
    return F.rint(value * scale) / scale + 0.0


def percent_change(
    current: Column | str, previous: Column | str, decimals: int
) -> Column:
    """Return the percent change, or null if either value is null or ``previous`` is zero."""
    return round_half_even((F.try_divide(current, previous) - 1) * 100, decimals)


def sum_if(condition: Column, column: str) -> Column:
    """Sum ``column`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))


def value_if(condition: Column, column: str) -> Column:
    """Aggregate ``column`` to its value in the single matching row, or null if no row matches."""
    return F.max(F.when(condition, F.col(column)))
