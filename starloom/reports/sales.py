"""The denormalized sales table and summary aggregates for dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, expr

from starloom.functions.dates import month_key, year_from_date_key
from starloom.functions.money import (
    MONEY_TOTAL_TYPE,
    extended_amount,
    sum_money,
    ratio,
    total_revenue,
)
from starloom.operators.skew import repartition_for_fanout
from starloom.plans.fact import order_totals
from starloom.plans.model import FACT_ONLINE_SALES
from starloom.plans.star import join_fact_to_dimensions
from starloom.sources.tables import Sources
from starloom.warehouse.tables import open_star_schema

# Dimension attributes in the denormalized table, by foreign key. The two joins that may need a shuffle come
# first, while the rows are still narrow.
STAR_ATTRIBUTES = {
    "customer_key": ("first_name", "last_name"),
    "product_key": ("product_name", "subcategory_name", "category_name"),
    "order_date_key": ("full_date",),
    "sales_territory_key": ("sales_territory_name", "country_code"),
    "channel_key": ("channel_name",),
    "payment_method_key": ("payment_method_name",),
    "delivery_method_key": ("delivery_method_name",),
}

# Maps each cube dimension to its bit in the `rolled_up` bitmask.
CUBE_GROUPING_BITS = {
    "calendar_year": 8,
    "sales_territory_key": 4,
    "payment_method_key": 2,
    "delivery_method_key": 1,
}


def sales_star(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join every fact row to its seven dimensions. Attributes are null for unmatched keys."""
    star = open_star_schema(spark, source_dir, warehouse_dir)
    measures = ("quantity", "transaction_price", "delivery_cost", "product_cost")
    return join_fact_to_dimensions(
        star, *FACT_ONLINE_SALES.key, *measures, **STAR_ATTRIBUTES
    ).select(
        *FACT_ONLINE_SALES.key,
        "full_date",
        "customer_key",
        *STAR_ATTRIBUTES["customer_key"],
        "product_key",
        *STAR_ATTRIBUTES["product_key"],
        *STAR_ATTRIBUTES["sales_territory_key"],
        "channel_name",
        "payment_method_name",
        "delivery_method_name",
        *measures,
        extended_amount("transaction_price").cast(MONEY_TOTAL_TYPE).alias("revenue"),
    )


def sales_summary(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate online sales by year and category, summing amounts and averaging unit prices and percentages."""
    star = open_star_schema(spark, source_dir, warehouse_dir)
    price_cols = (
        "catalog_price",
        "discount_amount",
        "discount_pctg",
        "transaction_price",
        "delivery_cost",
    )
    category_cols = ("category_key", "category_name")
    lines = join_fact_to_dimensions(
        star,
        "order_key",
        "order_date_key",
        "quantity",
        *price_cols,
        product_key=category_cols,
    )
    return lines.groupBy(
        year_from_date_key("order_date_key").alias("calendar_year"), *category_cols
    ).agg(
        count("*").alias("line_count"),
        count_distinct("order_key").alias("order_count"),
        F.sum("quantity").alias("units"),
        total_revenue(),
        sum_money(extended_amount("discount_amount")).alias("discount_total"),
        sum_money("delivery_cost").alias("delivery_total"),
        expr("double(sum(catalog_price)) / count(*) as avg_catalog_price"),
        avg("discount_pctg").alias("avg_discount_pctg"),
    )


def sales_cube(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute totals and exact distinct counts for all 16 grouping sets of year, territory, payment and delivery method.

    The `rolled_up` bitmask marks the dimensions a row aggregates over. All dimensions are order-level, so order
    counts are additive and lines are pre-aggregated to one row per cube cell and customer. Those rows are exploded
    into the 16 grouping sets within their customer's partition, where the distinct count needs no shuffle; `cube`
    would shuffle all the exploded rows.
    """
    order_cols = (
        "order_key",
        "customer_key",
        "order_date_key",
        *(dim for dim in CUBE_GROUPING_BITS if dim.endswith("_key")),
    )
    fact = open_star_schema(spark, source_dir, warehouse_dir).table(
        FACT_ONLINE_SALES, *order_cols, "quantity", "transaction_price"
    )
    grouped = fact.withColumn(
        "calendar_year", year_from_date_key("order_date_key")
    ).groupBy(*CUBE_GROUPING_BITS, "customer_key")
    preaggregated = grouped.agg(
        count("*").alias("line_count"),
        count_distinct("order_key").alias("order_count"),
        total_revenue(),
    )

    exploded = repartition_for_fanout(preaggregated, "customer_key").withColumn(
        "rolled_up", expr("explode(sequence(0, 15))")
    )
    grouping_cols = [
        expr(f"if(rolled_up & {bit} = 0, {dim}, null) as {dim}")
        for dim, bit in CUBE_GROUPING_BITS.items()
    ]
    count_aggs = F.sum("line_count").alias("line_count"), F.sum("order_count").alias(
        "order_count"
    )
    revenue = sum_money("revenue").alias("revenue")
    per_customer = exploded.groupBy("customer_key", "rolled_up", *grouping_cols).agg(
        *count_aggs, revenue
    )
    customer_count = count("customer_key").alias("customer_count")
    return per_customer.groupBy("rolled_up", *CUBE_GROUPING_BITS).agg(
        *count_aggs, customer_count, revenue
    )


def channel_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare online and in-store orders per month and territory. Reads the sources, as the fact table is online-only."""
    sources = Sources(spark, source_dir)
    orders = sources["sales_order_header"].join(
        order_totals(sources), "sales_order_id", "left"
    )
    channel_totals = orders.groupBy(
        month_key("order_date").alias("order_month"), "territory_id"
    ).agg(
        expr("count_if(online_order_flag) as online_orders"),
        expr(
            "coalesce(sum(lines_total) filter (where online_order_flag), 0) as online_value"
        ),
        expr("count_if(not online_order_flag) as store_orders"),
        expr(
            "coalesce(sum(lines_total) filter (where not online_order_flag), 0) as store_value"
        ),
    )
    with_total = channel_totals.withColumn(
        "both_values", expr("online_value + store_value")
    )
    return with_total.withColumn(
        "online_share", ratio("online_value", "both_values")
    ).drop("both_values")
