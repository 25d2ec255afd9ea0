"""Parsers for dates, times, amounts and flags entered manually in spreadsheets.

Unparseable input returns null and never raises, regardless of the session's ANSI mode.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract,
    replace,
    rpad,
    try_to_date,
    when,
)

YEAR = r"(?!0000)\d{4}"

# Supported date formats and their regex patterns. Two-digit years are rejected as ambiguous.
DATE_FORMATS = {
    "yyyy-MM-dd": rf"{YEAR}-\d\d-\d\d",
    "M/d/yyyy": rf"\d\d?/\d\d?/{YEAR}",
    "MMMM d, yyyy": rf"[A-Za-z]++ \d\d?, {YEAR}",
    "ddMMMyyyy": rf"\d\d[A-Za-z]{{3}}{YEAR}",
}

_PADDING = r"\p{IsWhite_Space}*+"
_CLOCK_24 = r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?"
_CLOCK_12 = r"(?:0?[1-9]|1[0-2]):[0-5]\d ?[AaPp][Mm]"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def parse_date(text: Column, formats: Mapping[str, str] = DATE_FORMATS) -> Column:
    """Parse the leading date, ignoring any time component after a space or ``T``."""
    candidates = []
    for date_format, pattern in formats.items():
        # Select the format by regex first, because a failed parse costs a Java exception per row.
        date_pattern = rf"\A{_PADDING}({pattern})(?:[ T]|{_PADDING}\z)"
        parsed = try_to_date(regexp_extract(text, date_pattern, 1), date_format)
        candidates.append(when(text.rlike(date_pattern), parsed))
    return coalesce(*candidates)


def parse_time(text: Column) -> Column:
    """Normalize a 24-hour or 12-hour time to ``HH:mm:ss``."""
    hour = regexp_extract(text, r"\d+", 0)
    minutes_seconds = regexp_extract(text, r":[\d:]+", 0)
    pm_offset = when(text.rlike("[Pp]"), 12).otherwise(0)
    hour_of_day = when(text.rlike(_padded_pattern(_CLOCK_24)), hour).when(
        text.rlike(_padded_pattern(_CLOCK_12)),
        (hour.try_cast("int") % 12 + pm_offset).cast("string"),
    )
    return rpad(concat(lpad(hour_of_day, 2, "0"), minutes_seconds), 8, ":00")


def money_text(text: Column) -> Column:
    """Extract the numeric string from an amount such as ``$1,234.50``.

    The result stays a string so that callers can distinguish overflow from unparseable input.
    """
    return _extract_trimmed(replace(replace(text, lit("$")), lit(",")), _DECIMAL)


def int_text(text: Column) -> Column:
    """Return the trimmed string if it is an integer of any size, otherwise null."""
    return _extract_trimmed(text, r"[+-]?\d++")


def to_decimal(number: Column, sql_type: str) -> Column:
    """Cast to decimal, rounding half away from zero and returning null on overflow."""
    # Check the magnitude first: expanding an exponent like 1e-999999999 would stall the task.
    magnitude = F.abs(number.try_cast("double"))
    decimal_value = number.try_cast(sql_type)
    return when(magnitude < 1e-38, lit(0).cast(sql_type)).when(
        magnitude < 1e38, decimal_value
    )


def parse_money(text: Column) -> Column:
    """An amount as ``decimal(10,2)``; null if unreadable or too large."""
    return to_decimal(money_text(text), "decimal(10,2)")


def parse_flag(text: Column) -> Column:
    """Return true for ``true`` (case-insensitive) and false for anything else, including null."""
    return lower(text).eqNullSafe("true")


def _padded_pattern(pattern: str) -> str:
    return rf"\A{_PADDING}({pattern}){_PADDING}\z"


def _extract_trimmed(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, _padded_pattern(pattern), 1), lit(""))
