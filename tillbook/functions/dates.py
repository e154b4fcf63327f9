"""Date parsing and helpers for the retail calendar, whose weeks run from Saturday to Friday."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_sub,
    month,
    next_day,
    quarter,
    weekday,
    weekofyear,
    when,
    year,
)

DAYS_PER_WEEK = 7
FRIDAY = 4
SATURDAY = 5

_DAY_FIRST_PATTERN = r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"


def parse_day_first(column: str) -> Column:
    """Parse a strict ``dd/MM/yyyy`` string, returning null for other formats and invalid dates.

    Casting the rearranged string is independent of the session's time parser policy and never infers
    the format: a year-first date returns null instead of being parsed with day and month swapped.
    """
    date_str = col(column)
    iso_date_str = concat_ws(
        "-", date_str.substr(7, 4), date_str.substr(4, 2), date_str.substr(1, 2)
    )
    return when(date_str.rlike(_DAY_FIRST_PATTERN), iso_date_str.try_cast("date"))


def is_friday(date_col: Column | str) -> Column:
    return weekday(date_col) == FRIDAY


def friday_on_or_after(date_col: Column | str) -> Column:
    """Return the week-ending Friday for ``date_col``."""
    return next_day(date_sub(date_col, 1), "FRI")


def friday_on_or_before(date_col: Column | str) -> Column:
    return next_day(date_sub(date_col, DAYS_PER_WEEK), "FRI")


def calendar_features(date_col: Column | str) -> dict[str, Column]:
    """Return calendar features keyed by column name. Monday is day 0 and week numbers follow ISO 8601."""
    return {
        "cal_year": year(date_col),
        "cal_month": month(date_col),
        "cal_quarter": quarter(date_col),
        "iso_week": weekofyear(date_col),
        "day_of_week": weekday(date_col),
        "is_weekend": (weekday(date_col) >= SATURDAY).cast("int"),
    }
