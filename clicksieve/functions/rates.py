"""Ratio expressions that handle division by zero. Rounded ratios use decimal arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from clicksieve.functions.columns import fill_null

REPORTED_RATE_TYPE = DecimalType(18, 4)
PERCENT_TYPE = DecimalType(18, 2)


def decimal_ratio(
    numerator: Column, denominator: Column, result: DecimalType = REPORTED_RATE_TYPE
) -> Column:
    """Divide and round half away from zero to the scale of ``result``. Return null on division by zero.

    The numerator may have up to four decimal places, and the denominator is expected to be an integer.
    """
    return F.try_divide(
        numerator.cast(DecimalType(25, 4)), denominator.cast(DecimalType(19, 0))
    ).cast(result)


def percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole`` to two decimal places, or null if ``whole`` is 0."""
    return decimal_ratio(part.cast(DecimalType(23, 4)) * 100, whole, PERCENT_TYPE)


def share(part: Column | str, whole: Column | str) -> Column:
    """Return ``part / whole`` without rounding, or 0 if ``whole`` is 0 or either input is null."""
    return fill_null(F.try_divide(part, whole), 0.0)
