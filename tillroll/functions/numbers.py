"""Exact decimal arithmetic for monetary amounts, and 0/1 flags."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

TOTAL_TYPE = DecimalType(38, 2)
AMOUNT_TYPE = DecimalType(12, 2)
RATE_TYPE = DecimalType(18, 4)

# Leaves room for five more digits before Spark's decimals would start to lose precision.
_OPERAND_TYPE = "decimal(31,2)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0, preserving the numeric type."""
    return F.coalesce(value, F.lit(0))


def total(amount: Column | str) -> Column:
    """Return the exact sum of a monetary amount, or null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def ratio(
    numerator: Column | str, denominator: Column | str, result_type: DecimalType
) -> Column:
    """Divide and round once, half away from zero. Return null if the denominator is 0.

    Spark's decimal division already rounds, so double rounding can turn 0.00499975 into 0.01.
    Instead, the quotient is truncated one digit beyond the result's scale, which cannot move it
    across a rounding boundary, and then rounded. Operands must have at most two decimal places.
    """
    digits = result_type.scale + 1
    scaled = _to_column(numerator).cast(_OPERAND_TYPE) * 10**digits
    divisor = _to_column(denominator).cast(_OPERAND_TYPE)
    truncated = F.try_divide(scaled - F.try_mod(scaled, divisor), divisor).cast(
        "decimal(32,0)"
    )
    return (truncated * Decimal(1).scaleb(-digits)).cast(result_type)


def mean(value: Column | str, result_type: DecimalType = AMOUNT_TYPE) -> Column:
    """Return the exact mean of the non-null values, rounded once."""
    return ratio(F.sum(value), F.count(value), result_type)


def share(condition: Column) -> Column:
    """Return the fraction of all rows that match the condition, to four decimal places."""
    return ratio(F.count_if(condition), F.count("*"), RATE_TYPE)
