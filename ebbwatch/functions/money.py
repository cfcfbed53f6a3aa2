"""Decimal arithmetic that rounds once, to cents, using HALF_UP (ties away from zero)."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, try_divide

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"

_GUARD_DIGITS = 9


def rounded_quotient(numerator: Column, divisor: Column) -> Column:
    """Return ``numerator / divisor`` to two decimals, or null if the divisor is zero or null.

    Spark can reduce the scale of a high-precision decimal quotient to six, which causes double
    rounding: 0.0049999996 becomes 0.005 and then 0.01. Scaling the divisor down first preserves
    nine extra digits.
    """
    scale_factor = lit(Decimal(1).scaleb(-_GUARD_DIGITS))
    scaled_quotient = F.round(
        try_divide(numerator, divisor * scale_factor), 2 - _GUARD_DIGITS
    )
    return (scaled_quotient * scale_factor).cast(MONEY_TOTAL_TYPE)


def rounded_ratio(numerator: Column, divisor: Column) -> Column:
    """Return :func:`rounded_quotient` cast to double."""
    return rounded_quotient(numerator, divisor).cast("double")


def mean_amount(column: str) -> Column:
    """Return an aggregate expression for the mean of non-null amounts, rounded to cents."""
    return rounded_quotient(F.sum(column), count(column)).cast(MONEY_TYPE)
