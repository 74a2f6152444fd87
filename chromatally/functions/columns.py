"""General column helpers that ``pyspark.sql.functions`` lacks."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``. A ``Column`` is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row, even inside a lambda or a pushed-down filter."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Return the integer part of ``dividend / divisor`` without using floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def array_sum(values: ColumnOrName, result_type: str = "bigint") -> Column:
    """Return the sum of an array's elements, or null for a null array."""
    return F.aggregate(values, F.lit(0).cast(result_type), lambda acc, x: acc + x)


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each named column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]
