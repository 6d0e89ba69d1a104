"""Exact arithmetic for ratios and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, nullif, rint


def quotient(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, or null when the divisor is 0."""
    return call_function("div", dividend, nullif(divisor, lit(0)))


def rounded_share(part: Column, total: Column) -> Column:
    """Round ``part / total`` half up to two decimals, using integer arithmetic so that 29/200 gives 0.15."""
    return quotient(200 * part + total, 2 * total) / 100


def to_cents(amount: Column) -> Column:
    """Convert an amount stored as a double to the nearest integer number of cents."""
    return rint(amount * 100).cast("long")
