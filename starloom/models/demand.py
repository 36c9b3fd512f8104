"""Weekly online demand forecasts per category, using a linear trend with multiplicative seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_sub,
    datediff,
    explode,
    lit,
    pmod,
)

from starloom.functions.dates import date_from_key
from starloom.operators.calendars import WEEK, get_date_bounds, fill_gaps
from starloom.plans.star import StarSchema, join_fact_to_dimensions
from starloom.runtime.scratch import materialize
from starloom.warehouse.tables import open_star_schema

WEEKS_PER_YEAR = 52

# Half-life of the exponential decay that down-weights older weeks in the trend fit.
HALF_LIFE_WEEKS = 3 * WEEKS_PER_YEAR

# The seasonal index is smoothed over this many weeks on each side, and shrunk toward 1 by a prior of this many units.
SEASONAL_RADIUS_WEEKS = 2
SEASONAL_PRIOR_UNITS = 20


def demand_forecast(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: str = "2024-01-01",
) -> DataFrame:
    """Return forecast and actual units for the 52 weeks from `cutoff`, for each category with earlier sales."""
    cutoff_date = date.fromisoformat(cutoff)
    weekly_units = materialize(
        _aggregate_weekly_units(
            open_star_schema(spark, source_dir, warehouse_dir), cutoff_date
        )
    )
    history = weekly_units.where(col("week_start") < cutoff_date)
    first_week, _ = get_date_bounds(history, "week_start")
    date_range = first_week or cutoff_date, cutoff_date + timedelta(
        weeks=WEEKS_PER_YEAR - 1
    )

    series = fill_gaps(
        weekly_units.join(history, "category", "left_semi"),
        ["category"],
        "week_start",
        date_range,
        WEEK,
    )
    series = series.withColumn(
        "week", (datediff("week_start", lit(cutoff_date)) / 7).cast("int")
    )
    trend_df = materialize(
        _with_trend(series).withColumn("season", pmod("week", lit(WEEKS_PER_YEAR)))
    )
    forecast_df = trend_df.where("week >= 0").join(
        _compute_seasonal_index(trend_df.where("week < 0")),
        ["category", "season"],
        "left",
    )
    return forecast_df.selectExpr(
        "category.category_key",
        "week_start",
        "units as actual_units",
        "trend * coalesce(index, 1) as forecast_units",
    )


def _aggregate_weekly_units(star: StarSchema, cutoff_date: date) -> DataFrame:
    """Sum units by week and `category`. The category key is wrapped in a struct to make joins on it null-safe."""
    lines = join_fact_to_dimensions(
        star, "order_date_key", "quantity", product_key=["category_key"]
    ).where("quantity > 0")
    order_date = date_from_key("order_date_key")
    week_start = date_sub(
        order_date, pmod(datediff(order_date, lit(cutoff_date)), lit(7))
    ).alias("week_start")
    weekly_units = lines.groupBy("category_key", week_start).agg(
        F.sum("quantity").alias("units")
    )
    return weekly_units.selectExpr(
        "struct(category_key) as category", "week_start", "units"
    )


def _with_trend(series: DataFrame) -> DataFrame:
    """Add a linear `trend` per category, fitted by weighted least squares to the historical 52-week moving average.

    Full-year windows keep seasonality from biasing the slope. The trend is flat with less than one year of history,
    and its slope is damped with less than two.
    """
    year_window = (
        Window.partitionBy("category")
        .orderBy("week")
        .rowsBetween(1 - WEEKS_PER_YEAR, 0)
    )
    rolling_aggs = {"mean": avg("units"), "middle": avg("week"), "weeks": count("*")}
    rolling_df = series.where("week < 0").withColumns(
        {name: agg.over(year_window) for name, agg in rolling_aggs.items()}
    )
    rolling_df = rolling_df.where(f"weeks = {WEEKS_PER_YEAR} or week = -1")

    def weighted_avg(expr: str) -> str:
        return f"(sum({expr} * power(2, week / {HALF_LIFE_WEEKS})) / sum(power(2, week / {HALF_LIFE_WEEKS})))"

    covariance = f"{weighted_avg('mean * middle')} - {weighted_avg('mean')} * {weighted_avg('middle')}"
    variance = f"{weighted_avg('middle * middle')} - power({weighted_avg('middle')}, 2)"
    damping = f"least((count(*) - 1) / {WEEKS_PER_YEAR}, 1)"
    coefficients = rolling_df.groupBy("category").agg(
        F.expr(
            f"if(count(*) > 1, {damping} * try_divide({covariance}, {variance}), 0) as slope"
        ),
        F.expr(f"{weighted_avg('middle')} as middle"),
        F.expr(f"{weighted_avg('mean')} as level"),
    )
    return series.join(coefficients, "category").withColumn(
        "trend", F.expr("greatest(level + slope * (week - middle), 0)")
    )


def _compute_seasonal_index(history: DataFrame) -> DataFrame:
    """Compute the smoothed ratio of actual units to trend for each category and week of the year."""
    exploded = history.withColumn(
        "offset",
        explode(lit(list(range(-SEASONAL_RADIUS_WEEKS, SEASONAL_RADIUS_WEEKS + 1)))),
    )
    by_season = exploded.groupBy(
        "category", F.expr(f"pmod(season + offset, {WEEKS_PER_YEAR}) as season")
    )
    return by_season.agg(
        F.expr(
            f"(sum(units) + {SEASONAL_PRIOR_UNITS}) / (sum(trend) + {SEASONAL_PRIOR_UNITS}) as index"
        )
    )
