"""Exact monetary arithmetic and rounding.

Floating-point sums depend on row order, and a one-bit difference can move a prescriber into another
quartile. Amounts are therefore summed as integer cents and converted to dollars at the end.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, rint, try_divide, when


def to_cents(column: str) -> Column:
    """Convert a dollar column to integer cents."""
    return expr(f"CAST(rint(`{column}` * 100) AS BIGINT)")


def to_dollars(amount_in_cents: Column) -> Column:
    """Convert integer cents to dollars."""
    return (amount_in_cents / 100).cast("double")


def to_wide_decimal(value: Column) -> Column:
    """Cast a bigint to decimal, for products and grand totals that could overflow 64 bits."""
    return value.cast("decimal(19,0)")


def sum_dollars(column: str, where: Column | None = None) -> Column:
    """Aggregate a dollar column to its exact sum, or 0 if there are no values."""
    amount = to_cents(column) if where is None else when(where, to_cents(column))
    return to_dollars(coalesce(F.sum(to_wide_decimal(amount)), lit(0)))


def ratio_half_even(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide two integers and round to ``places`` decimals, with ties to even.

    Scaling before dividing leaves a single floating-point operation, which preserves exact ties.
    """
    scale = 10.0**places
    return rint(try_divide(numerator * scale, denominator)) / scale


def ratio_half_up(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide two integers and round to ``places`` decimals, with ties away from zero."""
    scale = 10.0**places
    return F.round(try_divide(numerator * scale, denominator)) / scale


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part * 100.0, total)
