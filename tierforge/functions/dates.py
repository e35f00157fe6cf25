"""Date and time arithmetic on UTC ``timestamp_ntz`` columns.

Spark's ``date_trunc`` and ``timestampdiff`` convert through the session time zone and shift
timestamps that fall in a daylight-saving gap. These helpers do not depend on the session time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    extract,
    hour,
    lit,
    make_dt_interval,
    minute,
    unix_date,
    weekday,
)

HOURS_PER_DAY = 24
_EPOCH = datetime(1970, 1, 1)


def utc_timestamp(timestamp: datetime) -> Column:
    """Return a UTC ``timestamp_ntz`` literal. A naive ``timestamp`` is assumed to be UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_epoch_hour(timestamp: Column) -> Column:
    """Convert ``timestamp`` to hours since the Unix epoch, rounded down."""
    return unix_date(timestamp.cast("date")) * HOURS_PER_DAY + hour(timestamp)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Convert a ``to_epoch_hour`` value to the timestamp at the start of that hour."""
    return utc_timestamp(_EPOCH) + make_dt_interval(hours=epoch_hour)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of its hour."""
    return from_epoch_hour(to_epoch_hour(timestamp))


def seconds_past_hour(timestamp: Column) -> Column:
    """Return the seconds since the start of the hour, including the fractional part."""
    return minute(timestamp) * 60 + extract(lit("second"), timestamp).cast("double")


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert ``timestamp`` to whole seconds since the Unix epoch."""
    return (timestamp - utc_timestamp(_EPOCH)).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, including the fractional part."""
    return (end - start).cast("decimal(18,6)").cast("double")


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, weekday(day))
