"""Shared churn, age and tenure definitions, as column expressions over the cleaned events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, datediff, lit, when, year

from ebbline.functions.arithmetic import flag
from ebbline.vocabulary import CLOSED, MAX_AGE


def closed_flag() -> Column:
    """Return 1 if the account status is exactly Closed, else 0. Other spellings count as distinct statuses."""
    return flag(col("account_status") == CLOSED)


def calendar_years_since(date_col: str, as_of: date) -> Column:
    """Return the calendar years from ``date_col`` to ``as_of``, ignoring month and day."""
    return as_of.year - year(date_col)


def client_age(as_of: date) -> Column:
    """Return the age in calendar years, or null if it is negative or exceeds ``MAX_AGE``."""
    age = calendar_years_since("date_of_birth", as_of)
    return when(age.between(0, MAX_AGE), age)


def account_tenure_days(as_of: date) -> Column:
    """Return the days from opening to closing, or to ``as_of`` for an open account. Negative values become null."""
    days = datediff(coalesce("acct_close_date", lit(as_of)), "acct_opening_date")
    return when(days >= 0, days)


def client_tenure_days(as_of: date) -> Column:
    """Return the days since the client's opening date. The result is negative if that date is after ``as_of``."""
    return datediff(lit(as_of), "cust_opening_date")
