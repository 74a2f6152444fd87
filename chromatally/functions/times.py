"""UTC calendar arithmetic that does not depend on the session's time zone. Durations are in microseconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chromatally.functions.columns import ColumnOrName, integer_divide

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def period_start(timestamp: ColumnOrName, period_micros: int) -> Column:
    """Floor ``timestamp`` to the start of its epoch-aligned period of length ``period_micros``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, period_micros))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def epoch_day(timestamp: ColumnOrName) -> Column:
    """Return the number of days from the epoch to the UTC date of ``timestamp``."""
    return integer_divide(
        F.unix_micros(period_start(timestamp, MICROS_PER_DAY)), MICROS_PER_DAY
    )


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(epoch_day(timestamp).cast("int"))


def utc_week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the UTC week containing ``timestamp``."""
    return F.trunc(utc_day(timestamp), "week")
