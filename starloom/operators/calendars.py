"""Date spines and gap filling for daily, weekly or monthly series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    expr,
    lit,
    months_between,
    sequence,
    transform,
    when,
)

DAY = "interval 1 day"
WEEK = "interval 7 days"
MONTH = "interval 1 month"


def date_spine(start: Column, end: Column, step: str = DAY) -> Column:
    """Generate one row per step from `start` through `end`, or no rows if a bound is null or `start` > `end`."""
    if step == MONTH:
        month_offsets = sequence(lit(0), months_between(end, start).cast("int"))
        dates = transform(month_offsets, lambda offset: add_months(start, offset))
    else:
        dates = sequence(start, end, expr(step))
    return explode(when(start <= end, dates))


def get_date_bounds(df: DataFrame, column: str) -> tuple[date | None, date | None]:
    """Return the minimum and maximum of a date column."""
    min_date, max_date = df.agg(F.min(column), F.max(column)).first()
    return min_date, max_date


def fill_gaps(
    totals: DataFrame,
    keys: Sequence[str],
    column: str,
    bounds: tuple[date | None, date | None],
    step: str = DAY,
) -> DataFrame:
    """One row per key and date within `bounds`, with every other column summed and 0 where nothing happened."""
    start, end = (lit(bound).cast("date") for bound in bounds)
    spine = (
        totals.select(*keys).distinct().withColumn(column, date_spine(start, end, step))
    )
    padded = totals.where(col(column).between(start, end)).unionByName(
        spine, allowMissingColumns=True
    )
    measures = [name for name in totals.columns if name not in (*keys, column)]
    return padded.groupBy(*keys, column).agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in measures)
    )
