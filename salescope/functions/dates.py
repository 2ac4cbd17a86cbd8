"""Calendar helpers. Year filters are written as half-open date ranges so they reach the scan."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    """Accept a date or an ISO yyyy-MM-dd string."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def in_years(order_date: Column, first_year: int, last_year: int) -> Column:
    """order_date within whole calendar years first_year..last_year, as a prunable range."""
    return ((order_date >= F.lit(dt.date(first_year, 1, 1)))
            & (order_date < F.lit(dt.date(last_year + 1, 1, 1))))


def in_year(order_date: Column, year: int) -> Column:
    return in_years(order_date, year, year)


def month_name(day: Column) -> Column:
    """English month name with a capital first letter."""
    return F.date_format(day, "MMMM")


def month_index(day: Column) -> Column:
    """Months since year 0: differences count month boundaries crossed."""
    return F.year(day) * 12 + F.month(day)
