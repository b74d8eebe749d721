"""Packed stamps and the keys of the calendar and clock dimensions.

Source stamps are text: ``yyyyMMddHHmmss`` (14 digits) or ``yyyyMMddHHmm`` (12).
They are cut by position without validation; validation happens only when a
piece is resolved to a calendar or clock id.

The calendar and clock are generated by rule (one row per day from 1900-01-01
to 2036-12-31, one per second of a day), so a key resolves to its id by the same
rule: :func:`date_id` and :func:`time_id` give exactly the id a join against the
stored dimension would give, with no join and no shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The calendar's first and last day, and its size (1900-01-01 .. 2036-12-31 inclusive).
CALENDAR_FIRST_DAY = _dt.date(1900, 1, 1)
CALENDAR_LAST_DAY = _dt.date(2036, 12, 31)
CALENDAR_DAYS = (CALENDAR_LAST_DAY - CALENDAR_FIRST_DAY).days + 1  # 50,039
# One clock row per second of a day.
CLOCK_SECONDS = 24 * 60 * 60  # 86,400

_EIGHT_DIGITS = "^[0-9]{8}$"
_CLOCK_KEY = "^([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stamp_date(stamp: Column | str) -> Column:
    """Characters 1-8 of a packed stamp, unvalidated (null stays null)."""
    return F.substring(_col(stamp), 1, 8)


def stamp_time(stamp: Column | str) -> Column:
    """Characters 9-14 of a packed stamp; short text gives short or empty text."""
    return F.substring(_col(stamp), 9, 6)


def minute_time(stamp: Column | str) -> Column:
    """Clock key of a 12-digit minute stamp: its last four characters then ``00``.

    Kept exactly as the billing loads have always derived it, quirks included:
    text of fewer than four characters gives ``0``, null gives ``None00``, and a
    14-digit stamp yields minutes and seconds read as hours and minutes. The two
    odd values never resolve to a clock id.
    """
    c = _col(stamp)
    return (
        F.when(c.isNull(), F.lit("None00"))
        .when(F.length(c) < 4, F.lit("0"))
        .otherwise(F.concat(F.substring(c, -4, 4), F.lit("00")))
    )


def date_id(date_key: Column | str) -> Column:
    """Calendar id (days since 1900-01-01) of 8-digit ``yyyyMMdd`` text, else null.

    Only real Gregorian days from 1900-01-01 to 2036-12-31 resolve.
    """
    c = _col(date_key)
    day = F.try_to_date(c, "yyyyMMdd")
    n = F.datediff(day, F.lit(CALENDAR_FIRST_DAY))
    return F.when(c.rlike(_EIGHT_DIGITS) & n.between(0, CALENDAR_DAYS - 1), n.cast("bigint"))


def time_id(time_key: Column | str) -> Column:
    """Clock id (seconds since midnight) of 6-digit ``HHmmss`` text, else null."""
    c = _col(time_key)
    h = F.substring(c, 1, 2).try_cast("bigint")
    m = F.substring(c, 3, 2).try_cast("bigint")
    s = F.substring(c, 5, 2).try_cast("bigint")
    return F.when(c.rlike(_CLOCK_KEY), h * 3600 + m * 60 + s)


def format_date_key(day: Column | str) -> Column:
    """``yyyyMMdd`` text of a date."""
    return F.date_format(_col(day), "yyyyMMdd")


def calendar_parts(date_key: Column | str) -> tuple[Column, Column, Column]:
    """(day, month, year) of ``yyyyMMdd`` text, as zero-padded text."""
    c = _col(date_key)
    return F.substring(c, 7, 2), F.substring(c, 5, 2), F.substring(c, 1, 4)


def format_time_key(hour: Column, minute: Column, second: Column) -> Column:
    """Zero-padded ``HHmmss`` text of clock parts."""
    return F.format_string("%02d%02d%02d", hour, minute, second)


def clock_hour(time_key: Column | str) -> Column:
    """Zero-padded hour (the first two characters) of ``HHmmss`` text."""
    return F.substring(_col(time_key), 1, 2)
