"""Date keys and calendar attributes, independent of the session time zone and locale."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    dayofyear,
    element_at,
    expr,
    lit,
    month,
    quarter,
    weekday,
    weekofyear,
    year,
)

# English month and day names used in the calendar dimension.
MONTH_NAMES = "January February March April May June July August September October November December".split()
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
_MICROSECOND = "interval '0.000001' second"


def timestamp_literal(value: date | str) -> Column:
    """Convert a date, datetime or ISO string to a `timestamp_ntz` literal that supports predicate pushdown."""
    return lit(str(value)).cast("timestamp_ntz")


def date_key(column: str) -> Column:
    """Return the YYYYMMDD integer key of a date or `timestamp_ntz` column."""
    return expr(f"year(`{column}`) * 10000 + month(`{column}`) * 100 + day(`{column}`)")


def month_key(column: str) -> Column:
    """Return the YYYYMM integer key of a date or `timestamp_ntz` column."""
    return expr(f"year(`{column}`) * 100 + month(`{column}`)")


def date_from_key(column: str) -> Column:
    return expr(
        f"make_date(`{column}` div 10000, `{column}` div 100 % 100, `{column}` % 100)"
    )


def month_key_from_date_key(column: str) -> Column:
    return expr(f"int(`{column}` div 100)")


def year_from_date_key(column: str) -> Column:
    return expr(f"smallint(`{column}` div 10000)")


def to_micros(column: str) -> Column:
    """Convert a `timestamp_ntz` column to microseconds since the Unix epoch."""
    return expr(f"(`{column}` - {_EPOCH}) div {_MICROSECOND}")


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to `timestamp_ntz`. The inverse of `to_micros`."""
    return expr(_EPOCH) + expr(_MICROSECOND) * micros


def calendar_attributes(date_column: str) -> dict[str, Column]:
    """Return the calendar dimension attributes of a date column. Weeks are ISO weeks starting on Monday (day 1)."""
    day_of_week = weekday(date_column) + 1
    return {
        "date_key": date_key(date_column),
        "calendar_year": year(date_column),
        "calendar_quarter": quarter(date_column),
        "month_number_of_year": month(date_column),
        "month_name": element_at(lit(MONTH_NAMES), month(date_column)),
        "week_number_of_year": weekofyear(date_column),
        "day_number_of_year": dayofyear(date_column),
        "day_number_of_month": dayofmonth(date_column),
        "day_number_of_week": day_of_week,
        "day_name_of_week": element_at(lit(DAY_NAMES), day_of_week),
        "is_weekend": day_of_week >= 6,
    }
