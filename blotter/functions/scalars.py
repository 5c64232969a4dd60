"""Column-level parsing of the feeds' text values.

Every function returns a native Spark ``Column`` (no Python UDF), and every
parse is a ``try_*`` form or guarded by a pattern, so malformed text becomes
null under ANSI mode and outside it alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text shapes the parsers accept.
US_DATE_PATTERN = r"^\d{2}/\d{2}/\d{4}\z"
CLOCK_PATTERN = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
INTEGER_TEXT_PATTERN = r"^\s*([+-]?\d+)(\.\d*)?\s*\z"
DECIMAL_TEXT_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
US_DATETIME_12H_PATTERN = r"^(\d{2}/\d{2}/\d{4}) (\d{2}):(\d{2}):(\d{2}) ([AaPp][Mm])\z"
ISO_DATETIME_PATTERN = r"^(\d{4}-\d{2}-\d{2}) (\d{2}):(\d{2}):(\d{2})\z"


def to_double(col: Column) -> Column:
    """Decimal text -> double; anything else, such as '12d' or 'Infinity', -> null."""
    number = F.when(col.rlike(DECIMAL_TEXT_PATTERN), col.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def to_int_truncating(col: Column) -> Column:
    """Integer text, or decimal text cut to its integer part ('25.7' -> 25); else null."""
    whole = F.regexp_extract(col, INTEGER_TEXT_PATTERN, 1)
    return F.when(col.rlike(INTEGER_TEXT_PATTERN), whole.try_cast("int"))


def derive_flag(col: Column, true_value: str) -> Column:
    """'true' when the text equals ``true_value`` exactly, otherwise 'false' (null included)."""
    return F.when(col == F.lit(true_value), F.lit("true")).otherwise(F.lit("false"))


def hhmm_to_clock(col: Column) -> Column:
    """'HHmm' digits without leading zeros -> 'HH:mm:00'.

    The text is left-padded with '0' to four characters (longer text is cut
    to four), so '5' -> '00:05:00', '930' -> '09:30:00', '12345' -> '12:34:00'.
    A missing clock gives '00', the value the published curated tables have
    always carried for it; ranges are not checked.
    """
    padded = F.lpad(col, 4, "0")
    clock = F.concat(F.substring(padded, 1, 2), F.lit(":"), F.substring(padded, 3, 2), F.lit(":00"))
    return F.when(col.isNull(), F.lit("00")).otherwise(clock)


def second_token(col: Column) -> Column:
    """The second space-separated token ('01/02/2020 03:15:00 PM' -> '03:15:00'); null if none."""
    return F.get(F.split(col, " "), 1)


def time_from_datetime(col: Column, meridiem: bool = False) -> Column:
    """Clock text of a 'date time [AM|PM]' value.

    By default the time token is taken as written, so an AM/PM marker is
    dropped ('01/02/2020 03:15:00 PM' -> '03:15:00'), as published curated
    tables have it.  With ``meridiem`` the marker is honoured and the result
    is a 24-hour clock ('03:15:00 PM' -> '15:15:00', '12:10:00 AM' ->
    '00:10:00'); text without a marker is taken as a 24-hour clock.
    """
    token = second_token(col)
    if not meridiem:
        return token
    marker = F.upper(F.get(F.split(col, " "), 2))
    hour = F.substring(token, 1, 2).try_cast("int")
    hour24 = F.when(marker == "PM", hour % 12 + 12).when(marker == "AM", hour % 12).otherwise(hour)
    clock = F.concat(F.lpad(hour24.cast("string"), 2, "0"), F.substring(token, 3, 6))
    return F.when(token.rlike(r"^\d{2}:\d{2}:\d{2}\z") & hour.isNotNull(), clock)


def strip_time(col: Column) -> Column:
    """Text before the first space: the date part of a 'date time' text."""
    return F.substring_index(col, " ", 1)


def parse_us_date(col: Column) -> Column:
    """'MM/dd/yyyy' (two-digit month and day, four-digit year) -> date; anything else null."""
    return F.when(col.rlike(US_DATE_PATTERN), F.try_to_date(col, "MM/dd/yyyy"))


def report_date(col: Column) -> Column:
    """A report or start date text, optionally followed by a time, as a date."""
    return parse_us_date(strip_time(col))


def clock_hour(col: Column) -> Column:
    """Hour 0-23 of an 'HH:mm:ss' clock text; null unless hour <= 23 and minute, second <= 59."""
    return F.when(col.rlike(CLOCK_PATTERN), F.substring(col, 1, 2).cast("int"))


def day_name(col: Column) -> Column:
    """Full English weekday name ('Monday') of a date or timestamp."""
    return F.date_format(col, "EEEE")


def absolute_age(col: Column) -> Column:
    """Makes a negative age positive; null where the result is no int."""
    return F.abs(col.cast("long")).try_cast("int")


def parse_timestamp_parts(col: Column) -> tuple[Column, Column]:
    """(date, hour) of an occurrence text in either of the two extract layouts.

    Accepts 'MM/dd/yyyy hh:mm:ss AM|PM' (12-hour clock; 12 AM is hour 0) and
    'yyyy-MM-dd HH:mm:ss'.  Text in neither layout, or naming no real date and
    time, gives nulls.  The hour is read from the text, so no session time
    zone can shift it.
    """
    us_ts = F.try_to_timestamp(col, F.lit("MM/dd/yyyy hh:mm:ss a"))
    iso_ts = F.try_to_timestamp(col, F.lit("yyyy-MM-dd HH:mm:ss"))
    us_ok = col.rlike(US_DATETIME_12H_PATTERN) & us_ts.isNotNull()
    iso_ok = col.rlike(ISO_DATETIME_PATTERN) & iso_ts.isNotNull()
    us_hour12 = F.regexp_extract(col, US_DATETIME_12H_PATTERN, 2).cast("int") % 12
    is_pm = F.upper(F.regexp_extract(col, US_DATETIME_12H_PATTERN, 5)) == "PM"
    us_hour = us_hour12 + F.when(is_pm, 12).otherwise(0)
    iso_hour = F.regexp_extract(col, ISO_DATETIME_PATTERN, 2).cast("int")
    us_date = F.try_to_date(F.regexp_extract(col, US_DATETIME_12H_PATTERN, 1), "MM/dd/yyyy")
    iso_date = F.try_to_date(F.regexp_extract(col, ISO_DATETIME_PATTERN, 1), "yyyy-MM-dd")
    date = F.when(us_ok, us_date).when(iso_ok, iso_date)
    hour = F.when(us_ok, us_hour).when(iso_ok, iso_hour)
    return date, hour
