"""Exact decimal arithmetic for monetary amounts.

Amounts arrive as doubles that represent decimal values. They are converted to decimals before any
arithmetic, so totals do not depend on partitioning or row order, and are cast back to doubles only
for output.

Spark silently reduces the scale when a result's precision would exceed 38 digits. The types below
leave enough headroom for one more sum and one more subtraction without losing scale.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT = "decimal(12,2)"
MARGIN = "decimal(6,3)"
RATE = "decimal(8,4)"
SALES_TOTAL = "decimal(22,2)"
GROSS_MARGIN = "decimal(24,5)"
COMMISSION = "decimal(27,9)"
WHOLE_NUMBER = "decimal(26,0)"

CENT = Decimal("0.01")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def exact_amount(amount: Column | str) -> Column:
    """Convert an amount with at most two decimal places to an exact decimal.

    A direct double-to-decimal cast goes through a string, which costs as much as the rest of a
    commission query. Converting through integer cents gives the same value.
    """
    cents = F.rint(_to_column(amount) * 100).cast("long")
    return (cents * CENT).cast(AMOUNT)


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return or_zero(F.sum(value))


def decimal_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide a decimal of scale 4 or less by an integer count or quota; return null on division by zero.

    The result has scale 18, so later rounding to a few places cannot mistake a near tie for a tie.
    """
    return F.try_divide(
        _to_column(numerator).cast("decimal(24,4)"),
        _to_column(denominator).cast(WHOLE_NUMBER),
    )


def round_to_cent(value: Column | str) -> Column:
    """Round a decimal to the nearest cent using half-even (banker's) rounding."""
    return F.bround(value, 2).cast(SALES_TOTAL)


def prorate(
    amount: Column | str, weight: Column | str, total_weight: Column | str
) -> Column:
    """Return amount * weight / total_weight, truncated toward zero to cents; null if `total_weight` is 0.

    All three inputs must have at most two decimal places. The calculation uses integer arithmetic,
    so no precision is lost before the final truncation.
    """
    amount, weight, total_weight = (
        (_to_column(value).cast(SALES_TOTAL) * 100).cast(WHOLE_NUMBER)
        for value in (amount, weight, total_weight)
    )
    cents = F.call_function("div", amount * weight, F.nullif(total_weight, F.lit(0)))
    return (cents * CENT).cast(SALES_TOTAL)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio as a double, or null on division by zero."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def as_doubles(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double for output."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
