"""Product reports: margins, discounts, best sellers and ABC classification."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, lit, struct, when

from starloom.functions.dates import year_from_date_key
from starloom.functions.money import (
    MONEY_TOTAL_TYPE,
    extended_amount,
    sum_money,
    ratio,
    total_revenue,
)
from starloom.operators.lookups import top_per_key
from starloom.operators.ordered import with_sliced_window_results, sum_before
from starloom.plans.model import DIM_PRODUCT, FACT_ONLINE_SALES
from starloom.plans.star import join_fact_to_dimensions, with_attributes
from starloom.runtime.scratch import materialize
from starloom.warehouse.tables import open_star_schema

TOP_PRODUCTS = 10

# Cumulative revenue share thresholds, in percent, for classes A and B.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def margin_rollup(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Roll up revenue, costs and margin by product, subcategory and category, with a grand total."""
    star = open_star_schema(spark, source_dir, warehouse_dir)
    fact = star.table(
        FACT_ONLINE_SALES,
        "product_key",
        "quantity",
        "transaction_price",
        "product_cost",
        "delivery_cost",
    )
    product_sales = fact.groupBy("product_key").agg(
        total_revenue(),
        sum_money(extended_amount("product_cost")).alias("goods_cost"),
        sum_money("delivery_cost").alias("delivery_total"),
    )
    hierarchy = ("category_key", "subcategory_key", "product_key")
    level = "case grouping_id() when 0 then 'product' when 1 then 'subcategory' when 3 then 'category' else 'total' end"
    amount_cols = ("revenue", "goods_cost", "delivery_total")
    grouped = with_attributes(
        product_sales, star, "product_key", "category_key", "subcategory_key"
    ).rollup(*hierarchy)
    totals = grouped.agg(
        expr(level).alias("hierarchy_level"),
        *(sum_money(name).alias(name) for name in amount_cols)
    )
    margin = (
        expr("revenue - goods_cost - delivery_total")
        .cast(MONEY_TOTAL_TYPE)
        .alias("margin")
    )
    margins = totals.select("hierarchy_level", *hierarchy, *amount_cols, margin)
    return margins.withColumn("margin_ratio", ratio("margin", "revenue"))


def discount_effect(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute discount cost, margin and quantity lift over undiscounted lines, per subcategory and discount level."""
    star = open_star_schema(spark, source_dir, warehouse_dir)
    price_cols = (
        "discount_pctg",
        "discount_amount",
        "transaction_price",
        "product_cost",
    )
    lines = join_fact_to_dimensions(
        star, "quantity", *price_cols, product_key=["subcategory_key"]
    ).where("quantity > 0")
    by_discount = lines.groupBy("subcategory_key", "discount_pctg").agg(
        count("*").alias("line_count"),
        avg("quantity").alias("avg_quantity"),
        sum_money(extended_amount("discount_amount")).alias("discount_total"),
        sum_money(expr("(transaction_price - product_cost) * quantity")).alias(
            "gross_margin"
        ),
    )
    baseline = F.max(expr("if(discount_pctg = 0, avg_quantity, null)"))
    with_baseline = by_discount.withColumn(
        "usual_quantity", baseline.over(Window.partitionBy("subcategory_key"))
    )
    return with_baseline.withColumn(
        "quantity_lift", ratio("avg_quantity", "usual_quantity")
    ).drop("usual_quantity")


def top_products(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the top ten products by revenue for each year and territory, with their revenue share."""
    star = open_star_schema(spark, source_dir, warehouse_dir)
    fact = star.table(
        FACT_ONLINE_SALES,
        "order_date_key",
        "sales_territory_key",
        "product_key",
        "quantity",
        "transaction_price",
    )
    grouped = fact.groupBy(
        year_from_date_key("order_date_key").alias("calendar_year"),
        "sales_territory_key",
        "product_key",
    )
    product_sales = materialize(
        grouped.agg(F.sum("quantity").alias("units"), total_revenue())
    )
    # Use a struct as the join key so that rows with a null territory still match.
    product_sales = product_sales.withColumn(
        "market", struct("calendar_year", "sales_territory_key")
    )
    market_totals = product_sales.groupBy("market").agg(
        F.sum("revenue").alias("market_revenue")
    )
    sort_order = [desc("revenue"), "product_key"]
    top_ranked = top_per_key(
        product_sales,
        ["calendar_year", "sales_territory_key"],
        sort_order,
        TOP_PRODUCTS,
        "sales_rank",
    )
    return with_attributes(
        top_ranked.join(market_totals, "market"), star, "product_key", "product_name"
    ).select(
        "market.*",
        "sales_rank",
        "product_key",
        "product_name",
        "units",
        "revenue",
        ratio("revenue", "market_revenue").alias("revenue_share"),
    )


def product_abc_classes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative share. Products without revenue get 'none'.

    The class depends on the cumulative revenue of higher-ranked products only, so the product that crosses a
    threshold stays in the higher class.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    fact = star.table(FACT_ONLINE_SALES, "product_key", "quantity", "transaction_price")
    product_sales = fact.groupBy("product_key").agg(total_revenue())
    catalogue = star.table(DIM_PRODUCT, "product_key").join(
        product_sales, "product_key", "left"
    )
    products = materialize(
        catalogue.withColumn("revenue", expr("coalesce(revenue, 0)"))
    )

    with_revenue = products.where("revenue > 0").withColumn(
        "descending", -col("revenue")
    )
    total = with_revenue.agg(F.sum("revenue")).scalar()
    preceding_sums = {
        "better_ranks": sum_before(lit(1)),
        "better_revenue": sum_before(col("revenue")),
    }
    scaled_revenue = col("better_revenue") * 100
    abc_class = when(scaled_revenue < total * CLASS_A_PERCENT, "A").when(
        scaled_revenue < total * CLASS_B_PERCENT, "B"
    )
    ranked = with_sliced_window_results(
        with_revenue, [], ["descending", "product_key"], **preceding_sums
    ).select(
        "product_key",
        "revenue",
        expr("better_ranks + 1 as sales_rank"),
        expr("better_revenue + revenue")
        .cast(MONEY_TOTAL_TYPE)
        .alias("running_revenue"),
        abc_class.otherwise("C").alias("abc_class"),
    )
    unranked = products.where("revenue <= 0").withColumn("abc_class", lit("none"))
    return ranked.unionByName(unranked, allowMissingColumns=True)
