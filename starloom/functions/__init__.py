"""Column expressions for packed stamps, calendar and clock keys."""

from starloom.functions.stamps import (
    CALENDAR_DAYS,
    CALENDAR_FIRST_DAY,
    CALENDAR_LAST_DAY,
    CLOCK_SECONDS,
    calendar_parts,
    clock_hour,
    date_id,
    format_date_key,
    format_time_key,
    minute_time,
    stamp_date,
    stamp_time,
    time_id,
)

__all__ = [
    "CALENDAR_DAYS",
    "CALENDAR_FIRST_DAY",
    "CALENDAR_LAST_DAY",
    "CLOCK_SECONDS",
    "calendar_parts",
    "clock_hour",
    "date_id",
    "format_date_key",
    "format_time_key",
    "minute_time",
    "stamp_date",
    "stamp_time",
    "time_id",
]
