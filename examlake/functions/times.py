"""Time arithmetic in integer microseconds and UTC, independent of the session time zone.

Durations stay in microseconds (columns ending in ``_us``) and are converted only on output. This
keeps sums independent of row order and prevents rounding errors from marking an attempt that ends
exactly on its deadline as late.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from examlake.functions.integers import floor_div
from examlake.schema import END_TIME, START_TIME

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# A function returning the microseconds between two timestamps: ``elapsed`` or ``clock_hours``.
DurationFn = Callable[[Column | str, Column | str], Column]


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def elapsed(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def visit_duration_micros() -> Column:
    """Return the duration of a session log row in microseconds."""
    return elapsed(START_TIME, END_TIME)


def sum_durations(micros: Column | str) -> Column:
    """Sum microsecond durations as doubles.

    Doubles sum whole microseconds exactly up to 285 years and, unlike a bigint, cannot overflow
    on the total duration of a very popular test.
    """
    return F.sum(_to_column(micros).cast("double"))


def micros_to_hours(micros: Column | str) -> Column:
    """Convert microseconds to fractional hours."""
    return _to_column(micros) / float(HOUR)


def minutes(micros: Column | str) -> Column:
    """Convert microseconds to fractional minutes."""
    return _to_column(micros) / float(MINUTE)


def micros_to_seconds(micros: Column | str) -> Column:
    """Convert microseconds to fractional seconds."""
    return _to_column(micros) / float(SECOND)


def time_bucket(timestamp: Column | str, width_us: int) -> Column:
    """Return the timestamp's bucket index, counting ``width_us``-wide buckets from the epoch."""
    return floor_div(unix_micros(timestamp), width_us)


def count_hour_boundaries(start: Column | str, end: Column | str) -> Column:
    """Count the hour boundaries between ``start`` and ``end``, e.g. 1 for 10:59 to 11:01."""
    return time_bucket(end, HOUR) - time_bucket(start, HOUR)


def clock_hours(start: Column | str, end: Column | str) -> Column:
    """Return a duration in microseconds that counts one full hour per hour boundary crossed.

    This matches how ``datediff`` counts hours in many SQL warehouses.
    """
    return count_hour_boundaries(start, end) * HOUR


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return pmod(time_bucket(timestamp, HOUR), lit(24)).cast("int")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(time_bucket(timestamp, HOUR) * HOUR)


def format_interval(micros: int) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{micros} microseconds"
