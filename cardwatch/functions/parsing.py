"""Strict readers for the text values of the delivery files.

All of them are column expressions, so they stay inside whole-stage codegen.
A value that does not read becomes NULL; callers tell a NULL input from an
unreadable one by testing the input column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss, nothing before or after.
TIMESTAMP_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
# A plain decimal number: digits with at most one point, no sign or exponent.
DECIMAL_PATTERN = r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# Listing date of the blacklist: yyyy-MM-dd, optionally followed by ' 00:00:00'.
LISTING_DATE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})( 00:00:00)?\z"


def _digits(c: Column, pos: int, length: int) -> Column:
    return F.substring(c, pos, length).try_cast("int")


def _calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The date for year/month/day when it exists (year 1 or later), else NULL."""
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return F.when((year >= 1) & (F.month(parsed) == month) & (F.dayofmonth(parsed) == day), parsed)


def exact_timestamp(c: Column) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` exactly into ``timestamp_ntz``; NULL otherwise.

    One pattern test fixes the layout, so the fields are taken by position.
    """
    year, second = _digits(c, 1, 4), _digits(c, 18, 2)
    ts = F.try_make_timestamp_ntz(year, _digits(c, 6, 2), _digits(c, 9, 2), _digits(c, 12, 2), _digits(c, 15, 2), second)
    return F.when(c.rlike(TIMESTAMP_PATTERN) & (year >= 1) & (second < 60), ts)


def decimal_amount(c: Column) -> Column:
    """Read an amount with a decimal comma or point into ``decimal(14,2)``.

    Every ',' becomes '.'; the result must be a plain decimal number.  Digits
    beyond the second place round half away from zero; a value too large for
    the type reads as NULL.
    """
    text = F.translate(c, ",", ".")
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("decimal(14,2)"))


def file_date(c: Column) -> Column:
    """Read the eight digits of a delivery name as DDMMYYYY; NULL for no real date."""
    return F.when(c.rlike(r"^\d{8}\z"), _calendar_date(_digits(c, 5, 4), _digits(c, 3, 2), _digits(c, 1, 2)))


def listing_date(c: Column) -> Column:
    """Read a blacklist listing date, ``yyyy-MM-dd`` optionally with `` 00:00:00``."""
    return F.when(c.rlike(LISTING_DATE_PATTERN), _calendar_date(_digits(c, 1, 4), _digits(c, 6, 2), _digits(c, 9, 2)))


def exact_window_bound(c: Column) -> Column:
    """Read a report-window bound written as ``yyyy-MM-dd HH:mm:ss``."""
    return exact_timestamp(c)


def ntz(value: dt.datetime) -> Column:
    """A wall-clock ``timestamp_ntz`` literal, independent of the session time zone.

    A Python datetime literal would pass through a zoned timestamp; its text
    form does not.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def midnight(c: Column) -> Column:
    """Midnight of a date or timestamp as ``timestamp_ntz``."""
    return F.to_date(c).cast("timestamp_ntz")


def day_after_midnight(c: Column) -> Column:
    """Midnight of the day after a date: the first instant a 'valid to' date no longer covers."""
    return F.date_add(c, 1).cast("timestamp_ntz")
