"""Parse string columns from the source exports into typed values.

Values that do not fully match the expected format become null. Input is not trimmed, and parsing never raises,
whether or not ANSI mode is enabled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, left, length, lit, when

# Strings that represent null in the exports.
MISSING_MARKERS = ("", "NULL", "nan")

# Year range supported by the source system. Years outside it, such as 9999, are sentinel values.
FIRST_YEAR = 1678
LAST_YEAR = 2261


def missing_as_null(text: Column) -> Column:
    """Convert missing-value markers to null."""
    return when(~text.isin(*MISSING_MARKERS), text)


def code(text: Column) -> Column:
    """Strip the single trailing ``.0`` added when a code is exported as a number."""
    return when(text.endswith(".0"), left(text, length(text) - 2)).otherwise(text)


def number(text: Column) -> Column:
    """Parse a plain decimal number as a double."""
    return when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def year(text: Column) -> Column:
    """Parse a four-digit year as an integer. Implausibly early years are left for the caller to validate."""
    year_str = text.substr(1, 4)
    return when(
        text.rlike(r"\A[0-9]{4}(\.0)?\z") & (year_str <= str(LAST_YEAR)),
        year_str.try_cast("int"),
    )


def day(text: Column) -> Column:
    """Parse a date in ``YYYYMMDD`` format."""
    year_str = text.substr(1, 4)
    well_formed = text.rlike(r"\A[0-9]{8}(\.0)?\z") & year_str.between(
        str(FIRST_YEAR), str(LAST_YEAR)
    )
    return when(
        well_formed, _date_from_parts(year_str, text.substr(5, 2), text.substr(7, 2))
    )


def legacy_day(text: Column) -> Column:
    """Parse a date in ``YYYYMMDD`` or ``1YYMMDD`` format, where the leading 1 denotes the 2000s."""
    legacy_date = _date_from_parts(
        concat(lit("20"), text.substr(2, 2)), text.substr(4, 2), text.substr(6, 2)
    )
    return when(text.rlike(r"\A1[0-9]{6}(\.0)?\z"), legacy_date).otherwise(day(text))


def _date_from_parts(*year_month_day: Column) -> Column:
    return concat_ws("-", *year_month_day).try_cast("date")
