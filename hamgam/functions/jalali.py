"""Jalali (Persian) calendar conversions implemented with column arithmetic.

Months 1 to 6 have 31 days, 7 to 11 have 30, and month 12 has 29, or 30 in a leap year. Eight
leap years are spread evenly over each 33-year cycle, so converting between a year and its first
day takes a single integer division in either direction. No time zones are involved.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    get,
    greatest,
    hour,
    least,
    lit,
    lpad,
    minute,
    split,
    translate,
    unix_date,
    when,
)

from hamgam.functions.text import WHITESPACE_PATTERN, as_column

# Jalali 0001/01/01 in days since 1970-01-01, and the last Jalali year that maps to a four-digit Gregorian year.
JALALI_EPOCH_DAYS = (date(622, 3, 21) - date(1970, 1, 1)).days
LAST_YEAR = 9377

CYCLE_YEARS = 33
CYCLE_DAYS = 33 * 365 + 8
# Offset that makes years 1, 5, 9, 13, 17, 22, 26 and 30 of each cycle leap years.
LEAP_PHASE = 29

PERSIAN_DIGITS = "۰۱۲۳۴۵۶۷۸۹"
ARABIC_INDIC_DIGITS = "٠١٢٣٤٥٦٧٨٩"
_NUMBER = f"{WHITESPACE_PATTERN}[0-9]+{WHITESPACE_PATTERN}"
_DATE_PATTERN = rf"\A{_NUMBER}([/-]){_NUMBER}\1{_NUMBER}\z"


def parse_jalali(text: Column | str) -> Column:
    """Parse a user-entered Jalali 'year/month/day' or 'year-month-day' into a Gregorian date, or null if invalid."""
    normalized = translate(text, PERSIAN_DIGITS + ARABIC_INDIC_DIGITS, "0123456789" * 2)
    parts = split(when(normalized.rlike(_DATE_PATTERN), normalized), "[/-]")
    year, month, day = (
        get(parts, index).try_cast("int").cast("bigint") for index in range(3)
    )

    days = _days_before_year(year) + _days_before_month(month) + day - 1
    is_valid = (
        year.between(1, LAST_YEAR)
        & month.between(1, 12)
        & day.between(1, when(month <= 6, 31).otherwise(30))
        & (days < _days_before_year(year + 1))
    )
    return when(
        is_valid, date_from_unix_date((days + JALALI_EPOCH_DAYS).try_cast("int"))
    )


def jalali_to_iso(text: Column | str) -> Column:
    """Convert a Jalali date string to the CRM's 'yyyy-MM-ddT00:00:00' format, or null if invalid."""
    return concat(parse_jalali(text).cast("string"), lit("T00:00:00"))


def jalali_parts(moment: Column | str) -> tuple[Column, Column, Column]:
    """Return the Jalali year, month and day of a date or timestamp. All are null before Jalali year 1."""
    days = (
        unix_date(as_column(moment).try_cast("date")).cast("bigint") - JALALI_EPOCH_DAYS
    )
    year = when(
        days >= 0, _div((days + 1) * CYCLE_YEARS - LEAP_PHASE - 1, CYCLE_DAYS) + 1
    )
    day_of_year = days - _days_before_year(year)
    month = greatest(_div(day_of_year, 31), _div(day_of_year - 6, 30)) + 1
    return year, month, day_of_year - _days_before_month(month) + 1


def jalali_stamp(moment: Column | str) -> Column:
    """Format a date, timestamp or ISO string as the CRM's Jalali 'MM_dd_yyyy HH:mm', or null if invalid."""
    timestamp = as_column(moment).try_cast("timestamp_ntz")
    year, month, day = jalali_parts(moment)
    return concat(
        _zero_pad(month, 2),
        lit("_"),
        _zero_pad(day, 2),
        lit("_"),
        _zero_pad(year, 4),
        lit(" "),
        _zero_pad(hour(timestamp), 2),
        lit(":"),
        _zero_pad(minute(timestamp), 2),
    )


def jalali_month(moment: Column | str) -> Column:
    """Return the Jalali business month of a date or timestamp as 'yyyy/MM'."""
    year, month, _ = jalali_parts(moment)
    return concat(_zero_pad(year, 4), lit("/"), _zero_pad(month, 2))


def _days_before_year(year: Column) -> Column:
    return _div((year - 1) * CYCLE_DAYS + LEAP_PHASE, CYCLE_YEARS)


def _days_before_month(month: Column) -> Column:
    return (month - 1) * 30 + least(month - 1, lit(6))


def _div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")
