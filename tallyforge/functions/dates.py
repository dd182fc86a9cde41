"""Date parsing and calendar columns for the reports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    month,
    raise_error,
    replace,
    substring,
    substring_index,
    try_to_date,
    weekofyear,
    when,
    year,
)

UNDATED = "undated"
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()

_MONTH_FIRST_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def parse_date(
    text: Column, pattern: str | None = None, strict: bool = False
) -> Column:
    """Parse ``text`` with a Spark date ``pattern``, or as exactly month/day/year by default.

    Invalid text returns null, or raises an error if ``strict`` is set.
    """
    if pattern:
        day = try_to_date(text, pattern)
    else:
        # Casting a year-month-day string is several times faster than parsing with a pattern.
        month_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
        year_first = concat_ws("-", substring_index(text, "/", -1), month_day)
        day = when(text.rlike(_MONTH_FIRST_PATTERN), year_first.try_cast("date"))
    if not strict:
        return day
    parse_error = raise_error(concat(lit("not a date: "), text))
    return coalesce(day, when(text.isNotNull(), parse_error))


def iso_week(day: Column) -> Column:
    """Return the ISO 8601 week number, from 1 to 53."""
    return weekofyear(day)


def month_name(day: Column) -> Column:
    """Return the full English month name."""
    return get(lit(MONTH_NAMES), month(day) - 1)


def calendar_year(day: Column) -> Column:
    """Return the calendar year, not the ISO year: 30 December 2019 is in week 1 but year 2019."""
    return year(day)


def calendar_columns(day: Column) -> dict[str, Column]:
    """Return ``week``, ``month`` and ``year`` expressions for ``withColumns``."""
    return {"week": iso_week(day), "month": month_name(day), "year": calendar_year(day)}


def year_month(day: Column) -> Column:
    """Format a date as ``yyyy-MM``, preserving nulls."""
    return substring(day.cast("string"), 1, 7)


def period(day: Column) -> Column:
    """Format a date as ``yyyy-MM``. Null becomes ``undated``, which sorts after every month."""
    return coalesce(year_month(day), lit(UNDATED))
