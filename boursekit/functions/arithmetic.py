"""Exactly rounded ratios and null-safe sums."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

WHOLE_DECIMAL = DecimalType(20, 0)


def rounded_ratio(
    numerator: Column, denominator: Column, result_type: DecimalType
) -> Column:
    """Divide two decimals, rounding once, half away from zero. Returns null on division by zero.

    Decimal division already rounds, and double rounding can be off by one in the last
    digit. Subtracting the remainder first makes the division exact to one decimal
    place beyond the target scale.
    """
    step = denominator * F.lit(Decimal(1).scaleb(-result_type.scale - 1))
    truncated = F.try_divide(numerator - F.try_mod(numerator, step), denominator)
    return truncated.cast(result_type)


def exact_mean(value: Column, scale: int) -> Column:
    """Average the non-null values of a decimal column, rounding once to `scale` decimal places."""
    return rounded_ratio(
        F.sum(value), F.count(value).cast(WHOLE_DECIMAL), DecimalType(24, scale)
    )


def unrounded_mean(value: Column) -> Column:
    """Average the non-null values of a decimal column as a double, independent of summation order."""
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def total(column: str) -> Column:
    """Sum an integer column, returning 0 if all values are null."""
    return F.coalesce(F.sum(column), F.lit(0))


def money_total(value: Column | str) -> Column:
    """Sum a monetary column as decimal(38,4), returning 0 if all values are null."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(DecimalType(38, 4))


def percent_of(numerator: Column, denominator: Column) -> Column:
    """Return `100 * numerator / denominator` as a double, or null if `denominator` is null or 0."""
    return F.try_divide(numerator.cast("double") * 100, denominator.cast("double"))


def percent_change(value: Column, base: Column) -> Column:
    """Return the percent change from `base` to `value`, or null if either is null or `base` is 0."""
    return percent_of(value - base, base)
