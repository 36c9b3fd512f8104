"""Customer reports: geography, cross-territory sales, RFM scores and cohort retention."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    when,
)

from starloom.functions.dates import date_from_key, month_key_from_date_key
from starloom.functions.money import MONEY_TOTAL_TYPE, sum_money, ratio, total_revenue
from starloom.operators.ordered import with_sliced_window_results, sum_before
from starloom.plans.model import DIM_CUSTOMER, FACT_ONLINE_SALES
from starloom.plans.star import StarSchema, with_attributes
from starloom.runtime.scratch import materialize
from starloom.warehouse.tables import open_star_schema

# The ranking expression for each score. Higher is better.
RFM_SCORE_EXPRESSIONS = {
    "recency_score": "-recency_days",
    "frequency_score": "order_count",
    "monetary_score": "revenue",
}
MAX_RFM_SCORE = 5


def customer_geography(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return every customer with their city, country and home territory."""
    star = open_star_schema(spark, source_dir, warehouse_dir)
    geography_columns = (
        "city_name",
        "country_code",
        "country_name",
        "sales_territory_key",
    )
    with_geography = with_attributes(
        star.table(DIM_CUSTOMER), star, "geography_key", *geography_columns
    )
    with_territory = with_attributes(
        with_geography, star, "sales_territory_key", "sales_territory_name"
    )
    return with_territory.select(
        *DIM_CUSTOMER.columns, *geography_columns, "sales_territory_name"
    )


def cross_territory_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate orders, customers and revenue by the customer's home territory and the order's territory."""
    star = open_star_schema(spark, source_dir, warehouse_dir)
    fact = star.table(
        FACT_ONLINE_SALES,
        "customer_key",
        "sales_territory_key",
        "order_key",
        "quantity",
        "transaction_price",
    )
    # An order has one customer and one territory, so these counts are additive. Pre-aggregating also reduces
    # a high-volume customer to one row per territory.
    customer_sales = fact.groupBy(
        "customer_key", col("sales_territory_key").alias("order_territory_key")
    ).agg(count_distinct("order_key").alias("orders"), total_revenue())
    customers = star.table(DIM_CUSTOMER, "customer_key", "geography_key")
    home_territories = with_attributes(
        customers, star, "geography_key", "sales_territory_key"
    )
    home_territories = home_territories.selectExpr(
        "customer_key", "sales_territory_key as home_territory_key"
    )
    grouped = customer_sales.join(home_territories, "customer_key", "left").groupBy(
        "home_territory_key", "order_territory_key"
    )
    return grouped.agg(
        F.expr("home_territory_key = order_territory_key as is_home"),
        F.sum("orders").alias("order_count"),
        count("customer_key").alias("customer_count"),
        sum_money("revenue").alias("revenue"),
    )


def buyer_profiles(star: StarSchema) -> DataFrame:
    """Return each online buyer's `recency_days` (as of the latest order overall), `order_count` and `revenue`."""
    fact = star.table(
        FACT_ONLINE_SALES,
        "customer_key",
        "order_key",
        "order_date_key",
        "quantity",
        "transaction_price",
    )
    buyers = materialize(
        fact.groupBy("customer_key").agg(
            F.max("order_date_key").alias("latest"),
            count_distinct("order_key").alias("order_count"),
            total_revenue(),
        )
    )
    as_of_date = lit(buyers.agg(F.max(date_from_key("latest"))).first()[0])
    recency = datediff(as_of_date, date_from_key("latest")).alias("recency_days")
    return buyers.where("customer_key is not null").select(
        "customer_key", recency, "order_count", "revenue"
    )


def customer_rfm(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Score each online buyer from 1 to 5 on recency, frequency and spend, by the share of buyers ranked strictly lower.

    Only distinct values are ranked. This gives the exact lower threshold of each score, so customers are
    scored by comparing against the thresholds, without a sort or a join.
    """
    buyers = buyer_profiles(open_star_schema(spark, source_dir, warehouse_dir))
    metrics = buyers.selectExpr(
        *(
            f"cast({expr} as {MONEY_TOTAL_TYPE}) as {name}"
            for name, expr in RFM_SCORE_EXPRESSIONS.items()
        )
    )
    value_counts = (
        metrics.unpivot([], list(RFM_SCORE_EXPRESSIONS), "name", "merit")
        .groupBy("name", "merit")
        .count()
    )
    ranked_df = with_sliced_window_results(
        value_counts, ["name"], ["merit"], worse=sum_before(col("count"))
    )
    scored_df = ranked_df.withColumn(
        "score",
        F.expr(f"int(1 + {MAX_RFM_SCORE} * worse div {max(buyers.count(), 1)})"),
    )
    # Safe to collect: at most five rows for each of the three scores.
    thresholds = (
        scored_df.groupBy("name", "score").agg(F.min("merit").alias("floor")).collect()
    )

    def build_score_column(name: str) -> Column:
        candidate_scores = [
            when(F.expr(RFM_SCORE_EXPRESSIONS[name]) >= row.floor, row.score)
            for row in thresholds
            if row.name == name
        ]
        return array_max(array(lit(1), *candidate_scores))

    return buyers.withColumns(
        {name: build_score_column(name) for name in RFM_SCORE_EXPRESSIONS}
    )


def cohort_retention(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute monthly active customers, retention and revenue for cohorts defined by first online purchase month."""
    fact = open_star_schema(spark, source_dir, warehouse_dir).table(
        FACT_ONLINE_SALES,
        "customer_key",
        "order_date_key",
        "quantity",
        "transaction_price",
    )
    customer_sales = fact.where("customer_key is not null")
    # In both windows, each partition has at most one row per calendar month.
    monthly_sales = customer_sales.groupBy(
        "customer_key", month_key_from_date_key("order_date_key").alias("month")
    ).agg(total_revenue())
    with_cohort = monthly_sales.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_key"))
    )
    months_since_expr = "int((month div 100 - cohort_month div 100) * 12 + month % 100 - cohort_month % 100) as months_since"
    cohorts = with_cohort.groupBy("cohort_month", F.expr(months_since_expr)).agg(
        count("*").alias("active_customers"), sum_money("revenue").alias("revenue")
    )
    with_cohort_size = cohorts.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    retention = ratio("active_customers", "cohort_size").alias("retention_rate")
    return with_cohort_size.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        retention,
        "revenue",
    )
