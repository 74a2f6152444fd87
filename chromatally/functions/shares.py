"""Percentage expressions, and exact sort keys for fractions that avoid floating-point error."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from chromatally.functions.columns import ColumnOrName, as_column, integer_divide


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part / total * 100``, evaluated in that order, or null when ``total`` is zero."""
    return F.try_divide(part, total) * 100


def reaches_percent(part: ColumnOrName, total: ColumnOrName, percent: int) -> Column:
    """Check whether ``part`` is at least ``percent`` of ``total``, using integer arithmetic."""
    return (
        as_column(part).cast("bigint") * 100
        >= as_column(total).cast("bigint") * percent
    )


def format_percentage(value: ColumnOrName) -> Column:
    """Format a non-negative double with one decimal place and a percent sign, rounding exactly like Python's ``.1f``.

    Spark's own formatting rounds the shortest decimal representation, so it treats 0.15 as a tie even though the
    stored value is slightly lower. Splitting ``value * 10`` into the exact products ``value * 8`` and ``value * 2``
    recovers the rounding error, whose sign determines which way an apparent tie should round.
    """
    value = as_column(value)
    tenths = value * 10
    rounding_error = value * 8 - tenths + value * 2
    is_false_tie = (tenths - F.floor(tenths) == 0.5) & (rounding_error != 0)
    corrected = F.floor(tenths) + (rounding_error > 0).cast("int")
    rounded = F.when(is_false_tie, corrected).otherwise(F.rint(tenths).cast("bigint"))
    return F.concat((rounded * Decimal("0.1")).cast("string"), F.lit("%"))


def fraction_sort_keys(
    numerator: ColumnOrName, denominator: ColumnOrName, denominator_bits: int
) -> list[Column]:
    """Return integer sort keys that order non-negative fractions exactly when compared lexicographically.

    Two distinct fractions whose denominators fit in ``denominator_bits`` differ within twice as many binary places,
    so long division to that precision distinguishes them, while equal fractions stay tied.
    """
    if denominator_bits <= 31:
        numeric_type, digit_bits = "bigint", 31
    else:
        numeric_type = "decimal(38,0)"
        digit_bits = min(62, 126 - denominator_bits)
    remainder = as_column(numerator).cast(numeric_type)
    denominator = as_column(denominator)
    digits = [integer_divide(remainder, denominator)]
    for _ in range(0, 2 * denominator_bits, digit_bits):
        remainder = remainder % denominator * (1 << digit_bits)
        digits.append(integer_divide(remainder, denominator))
    return digits


def share_sort_key(pixel_count: ColumnOrName, total_pixels: ColumnOrName) -> Column:
    """Return a single integer sort key that orders ``pixel_count / total_pixels`` exactly."""
    integer_part, high, low = fraction_sort_keys(
        pixel_count, total_pixels, denominator_bits=31
    )
    return F.shiftleft(integer_part, 62) + F.shiftleft(high, 31) + low


def descending_order(sort_keys: list[Column]) -> list[Column]:
    """Return descending sort expressions for ``sort_keys``, so that the largest fraction comes first."""
    return [key.desc() for key in sort_keys]
