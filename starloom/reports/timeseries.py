"""Time series reports. Window functions run over daily or monthly aggregates, never over order lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_add, expr, lag, lead, least, trunc, year

from starloom.functions.dates import date_from_key, month_key
from starloom.functions.money import sum_money, ratio, total_revenue
from starloom.operators.calendars import MONTH, get_date_bounds, fill_gaps
from starloom.plans.model import DIM_DATE, FACT_ONLINE_SALES
from starloom.plans.star import join_fact_to_dimensions
from starloom.runtime.scratch import materialize
from starloom.sources.tables import Sources
from starloom.warehouse.tables import open_star_schema

REVENUE_WINDOW_DAYS = 7
BUYER_WINDOW_DAYS = 28


def order_to_ship_calendar(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate sales and average days to ship by order month, ship month and delivery method."""
    star = open_star_schema(spark, source_dir, warehouse_dir)
    keys = ("order_date_key", "ship_date_key", "delivery_method_key")
    fact = star.table(FACT_ONLINE_SALES, *keys, "quantity", "transaction_price")
    daily = fact.groupBy(*keys).agg(count("*").alias("lines"), total_revenue())
    date_dim = star.table(DIM_DATE, "date_key", "full_date", "is_weekend")
    for role in ("order", "ship"):
        role_dim = date_dim.toDF(f"{role}_date_key", f"{role}_day", f"{role}_weekend")
        daily = daily.join(role_dim, f"{role}_date_key", "left")
    month_cols = month_key("order_day").alias("order_month"), month_key(
        "ship_day"
    ).alias("ship_month")
    return daily.groupBy(*month_cols, "delivery_method_key").agg(
        F.sum("lines").alias("line_count"),
        sum_money("revenue").alias("revenue"),
        expr("sum(if(order_weekend, lines, 0)) as weekend_order_lines"),
        expr("sum(if(ship_weekend, lines, 0)) as weekend_ship_lines"),
        expr(
            "sum(datediff(ship_day, order_day) * lines) / sum(lines) as avg_days_to_ship"
        ),
    )


def monthly_revenue_trend(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each category's revenue for every month, with year-to-date totals and a year-over-year comparison."""
    star = open_star_schema(spark, source_dir, warehouse_dir)
    lines = join_fact_to_dimensions(
        star,
        "order_date_key",
        "quantity",
        "transaction_price",
        product_key=["category_key"],
    )
    month = trunc(date_from_key("order_date_key"), "month").alias("month")
    monthly = materialize(lines.groupBy("category_key", month).agg(total_revenue()))
    gap_filled = fill_gaps(
        monthly, ["category_key"], "month", get_date_bounds(monthly, "month"), MONTH
    )
    ytd_window = Window.partitionBy("category_key", year("month")).orderBy("month")
    trend = gap_filled.select(
        "category_key",
        month_key("month").alias("order_month"),
        "revenue",
        F.sum("revenue").over(ytd_window).alias("revenue_ytd"),
        lag("revenue", 12)
        .over(Window.partitionBy("category_key").orderBy("month"))
        .alias("prior_year_revenue"),
    )
    return trend.withColumn("year_ratio", ratio("revenue", "prior_year_revenue"))


def rolling_territory_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute daily revenue, rolling 7-day revenue and rolling 28-day distinct buyers per territory.

    A buyer is active from each purchase date until 28 days later or their next purchase, whichever is first.
    A running sum of the +1/-1 deltas at those boundaries gives the exact distinct count without exploding each
    row 28 times.
    """
    fact = open_star_schema(spark, source_dir, warehouse_dir).table(
        FACT_ONLINE_SALES,
        "sales_territory_key",
        "customer_key",
        "order_date_key",
        "quantity",
        "transaction_price",
    )
    purchases = fact.groupBy(
        "sales_territory_key", "customer_key", "order_date_key"
    ).agg(total_revenue())
    order_date = date_from_key("order_date_key")
    next_date = lead(order_date).over(
        Window.partitionBy("sales_territory_key", "customer_key").orderBy(
            "order_date_key"
        )
    )
    intervals = purchases.withColumns(
        {
            "enters": order_date,
            "leaves": least(next_date, date_add(order_date, BUYER_WINDOW_DAYS)),
        }
    )
    deltas = intervals.withColumn(
        "known", expr("int(customer_key is not null)")
    ).selectExpr(
        "sales_territory_key",
        "stack(2, enters, revenue, known, leaves, null, -known) as (full_date, revenue, buyers)",
    )
    daily = materialize(
        deltas.groupBy("sales_territory_key", "full_date").agg(
            F.sum("revenue").alias("revenue"), F.sum("buyers").alias("buyers")
        )
    )
    date_bounds = get_date_bounds(daily.where("revenue is not null"), "full_date")
    territory_window = Window.partitionBy("sales_territory_key").orderBy("full_date")
    return fill_gaps(daily, ["sales_territory_key"], "full_date", date_bounds).select(
        "sales_territory_key",
        "full_date",
        "revenue",
        F.sum("revenue")
        .over(territory_window.rowsBetween(1 - REVENUE_WINDOW_DAYS, 0))
        .alias("revenue_7d"),
        F.sum("buyers").over(territory_window).alias("customers_28d"),
    )


def open_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute daily online orders placed and the end-of-day backlog of unshipped orders per delivery method.

    Each order adds +1 on its order date and -1 on its ship date, so a running sum gives the daily backlog.
    """
    headers = Sources(spark, source_dir).online_orders()
    orders = headers.selectExpr(
        "ship_method_id",
        "date(order_date) as enters",
        "if(ship_date is not null, date(greatest(ship_date, order_date)), null) as leaves",
        "coalesce(sub_total, 0) as value",
    )
    deltas = orders.selectExpr(
        "ship_method_id",
        "stack(2, enters, 1, value, leaves, -1, -value) as (full_date, orders, value)",
    )
    daily = materialize(
        deltas.groupBy("ship_method_id", "full_date").agg(
            expr("count_if(orders = 1) as placed_orders"),
            F.sum("orders").alias("orders"),
            F.sum("value").alias("value"),
        )
    )
    date_bounds = get_date_bounds(daily.where("placed_orders > 0"), "full_date")
    running_window = Window.partitionBy("ship_method_id").orderBy("full_date")
    return fill_gaps(daily, ["ship_method_id"], "full_date", date_bounds).select(
        "ship_method_id",
        "full_date",
        "placed_orders",
        F.sum("orders").over(running_window).alias("open_orders"),
        F.sum("value").over(running_window).cast("decimal(38,4)").alias("open_value"),
    )
