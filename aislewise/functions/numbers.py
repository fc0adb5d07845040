"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring_index, try_divide, when
from pyspark.sql.types import DecimalType

from aislewise.schemas import BIGINT, DOUBLE, INT, QUANTITY_SUM

_NUMBER_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_ORDER_NUMBER_PATTERN = r"\A[0-9]{1,9}(?:\.0)?\z"


def parse_abs_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Parse the absolute value of a numeric string, rounded half up; null if invalid or too large.

    The string is cast directly to decimal, so rounding is exact. The double cast only guards
    against extreme exponents such as ``1e-999999999``, which would take minutes to expand.
    """
    magnitude = F.abs(text.try_cast(DOUBLE))
    return (
        when(~text.rlike(_NUMBER_PATTERN), None)
        .when(magnitude < 10.0 ** -(decimal_type.scale + 1), lit(0).cast(decimal_type))
        .when(
            magnitude < 10.0**decimal_type.precision, F.abs(text.try_cast(decimal_type))
        )
    )


def parse_abs_int(text: Column) -> Column:
    """Parse like :func:`parse_abs_decimal`, rounding to a 32-bit integer."""
    return parse_abs_decimal(text, DecimalType(10, 0)).try_cast(INT)


def parse_order_number(text: Column) -> Column:
    """Parse an order number such as ``3`` or ``3.0`` as a positive integer; null if invalid."""
    number = substring_index(text, ".", 1).try_cast(BIGINT)
    return when(text.rlike(_ORDER_NUMBER_PATTERN) & (number > 0), number)


def sum_quantity(quantity: Column | str = "add_to_cart_order") -> Column:
    """Return the exact sum of quantities, or null if there are no non-null values."""
    return F.sum(quantity).cast(QUANTITY_SUM)


def ratio(numerator: str, denominator: str) -> Column:
    """Divide two columns as doubles; null if either is null or ``denominator`` is zero."""
    return try_divide(col(numerator).cast(DOUBLE), col(denominator).cast(DOUBLE))
