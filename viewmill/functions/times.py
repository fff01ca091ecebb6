"""Column expressions for event timestamps, the refresh schedule and the rolling window.

Timestamps are timezone-naive, so results do not depend on the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    hour,
    lit,
    make_ym_interval,
    minute,
    month,
    regexp_extract,
    timestamp_add,
    unix_date,
    unix_micros,
    weekday,
    when,
)
from pyspark.sql.types import DataType, StringType, TimestampType

from viewmill.settings import REFRESH_HOURS, WINDOW_MONTHS

EPOCH = datetime(1970, 1, 1)
REFRESHES_PER_DAY = 24 // REFRESH_HOURS

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_TIMESTAMP_PATTERN = rf"\A *({_DATE_PATTERN}(?= *\z)|{_DATE_PATTERN}[ T]{_TIME_PATTERN}(?={_ZONE_PATTERN}? *\z))"


def moment(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``F.lit`` would apply the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a naive UTC timestamp."""
    return timestamp_add("MICROSECOND", micros, moment(EPOCH))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds. ``F.timestamp_diff`` would apply the session time zone."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def parse_time(text: Column | str) -> Column:
    """Parse an ISO date or datetime string as a timestamp, or return null if invalid.

    Any UTC offset is dropped without conversion, since features use the viewer's local time.
    """
    return regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def to_naive_timestamp(column: Column, data_type: DataType) -> Column:
    """Convert strings, dates and timestamps to ``timestamp_ntz``, reading instants in UTC."""
    if isinstance(data_type, StringType):
        return parse_time(column)
    if isinstance(data_type, TimestampType):
        return from_epoch_micros(unix_micros(column))
    return column.cast("timestamp_ntz")


def time_parts(timestamp: Column | str) -> dict[str, Column]:
    """Extract calendar features, keyed by column name. Weekdays start at Monday = 0."""
    extractors = {
        "ts_hour": hour,
        "ts_minute": minute,
        "ts_weekday": weekday,
        "ts_day": dayofmonth,
        "ts_month": month,
    }
    return {
        name: extract(timestamp).cast("long") for name, extract in extractors.items()
    }


def window_start(as_of: Column, months: int = WINDOW_MONTHS) -> Column:
    """Subtract calendar months from ``as_of``, keeping the time and clamping to month end."""
    return as_of - make_ym_interval(months=lit(months))


def in_window(timestamp: Column, as_of: Column, months: int = WINDOW_MONTHS) -> Column:
    """Return whether ``timestamp`` is in the rolling window (start exclusive, end inclusive)."""
    return (
        timestamp.isNotNull()
        & (timestamp > window_start(as_of, months))
        & (timestamp <= as_of)
    )


def expiry_date(day: Column, months: int = WINDOW_MONTHS) -> Column:
    """Return the first date whose window starts on or after ``day``.

    This inverts the month subtraction. For example, no three-month window starts on 31 January
    because there is no 31 April, so that day expires on 1 May.
    """
    shifted = add_months(day, months)
    return when(dayofmonth(shifted) == dayofmonth(day), shifted).otherwise(
        date_add(shifted, 1)
    )


def first_refresh_number(day: Column) -> Column:
    """Return the number of the midnight refresh on ``day``, counted from the Unix epoch."""
    return unix_date(day).cast("long") * REFRESHES_PER_DAY


def refresh_number(timestamp: Column) -> Column:
    """Return the number of the latest refresh at or before ``timestamp``."""
    return first_refresh_number(timestamp.cast("date")) + floor(
        hour(timestamp) / REFRESH_HOURS
    )


def next_refresh_number(timestamp: Column) -> Column:
    """Return the number of the first refresh at or after ``timestamp``."""
    return refresh_number(timestamp - expr("INTERVAL 1 MICROSECOND")) + 1


def refresh_date(number: Column) -> Column:
    """Return the scheduled date for a refresh number."""
    return date_from_unix_date(floor(number / REFRESHES_PER_DAY).cast("int"))


def refresh_time(number: Column) -> Column:
    """Return the scheduled timestamp for a refresh number."""
    return timestamp_add("HOUR", number * REFRESH_HOURS, moment(EPOCH))
