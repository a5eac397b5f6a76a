"""Calendar fields and time arithmetic for ``timestamp_ntz`` columns in UTC.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` are avoided because they convert these timestamps
through the session time zone and return incorrect results around DST transitions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, expr, lit, pmod, weekday, when

HOURS_PER_DAY = 24
MINUTE_MICROS = 60_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = HOURS_PER_DAY * HOUR_MICROS

DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def date_of(timestamp: str = "period_start") -> Column:
    return col(timestamp).cast("date")


def is_weekend(timestamp: Column | str = "period_start") -> Column:
    return weekday(timestamp) >= DAY_NAMES.index("Saturday")


def day_type(timestamp: Column | str = "period_start") -> Column:
    return when(is_weekend(timestamp), "Weekend").otherwise("Weekday")


def day_name(timestamp: Column | str = "period_start") -> Column:
    return lit(DAY_NAMES)[weekday(timestamp)]


def add_minutes(timestamp: Column, minutes: Column) -> Column:
    return timestamp + expr("INTERVAL 1 MINUTE") * minutes


def minutes_between(start: Column, end: Column) -> Column:
    """Return the number of whole minutes from ``start`` to ``end``."""
    return call_function("div", end - start, expr("INTERVAL 1 MINUTE"))


def to_micros(timestamp: Column) -> Column:
    """Convert to epoch microseconds so intervals can be split and measured with integer arithmetic."""
    return call_function("div", timestamp - _epoch(), expr("INTERVAL 1 MICROSECOND"))


def from_micros(micros: Column) -> Column:
    return _epoch() + expr("INTERVAL 1 MICROSECOND") * micros


def floor_to(micros: Column, unit_micros: int) -> Column:
    """Round ``micros`` down to a multiple of ``unit_micros``, such as the start of the hour or day."""
    return micros - pmod(micros, lit(unit_micros))


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
