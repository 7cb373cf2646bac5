"""Date and time arithmetic on timezone-naive timestamps (``timestamp_ntz``).

``date_trunc`` and ``timestampdiff`` convert these through the session time zone, which shifts values that
fall in a daylight-saving gap. The expressions here ignore the time zone, so every day has 24 hours.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timestamp,
    floor,
    hour,
    lit,
    make_dt_interval,
    timestamp_add,
    translate,
    trunc,
    unix_micros,
)

from orderlake.functions.values import as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), timestamp_ntz_literal(_EPOCH)
    )


def utc_now() -> Column:
    """Return the start time of the query or micro-batch in UTC."""
    return to_utc_ntz(current_timestamp())


def iso_utc(timestamp: Column | str) -> Column:
    """Format a UTC ``timestamp_ntz`` as an ISO 8601 string with a UTC offset."""
    return concat(
        translate(as_column(timestamp).cast("string"), " ", "T"), lit("+00:00")
    )


def date_of(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def month_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(date_of(timestamp), "month")


def hour_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return date_of(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_HOUR


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional days from ``start`` to ``end``."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the timestamp's tumbling window of length ``seconds``, counted from the Unix epoch."""
    return floor(
        floor(seconds_between(timestamp_ntz_literal(_EPOCH), timestamp)).cast("bigint")
        / seconds
    )
