"""Approximate reports based on sketches, whose size does not grow with the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from starloom.functions.dates import month_key, year_from_date_key
from starloom.functions.money import total_revenue
from starloom.plans.model import FACT_ONLINE_SALES
from starloom.sources.tables import Sources
from starloom.warehouse.tables import Warehouse, open_star_schema

BUYER_SKETCHES = "buyer_sketches"

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 10_000


def approx_distinct_customers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store HyperLogLog sketches of online buyers per territory and month, and estimate distinct counts from them."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    orders = Sources(spark, source_dir).online_orders().where("customer_id is not null")
    sketches = orders.groupBy(
        "territory_id", month_key("order_date").alias("order_month")
    ).agg(
        count("*").alias("orders"),
        hll_sketch_agg("customer_id", _REGISTER_BITS).alias("buyers"),
    )
    warehouse.commit(warehouse.stage(BUYER_SKETCHES, sketches))
    return estimate_buyers(warehouse.read(BUYER_SKETCHES))


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers from any subset of sketches at the 'month' (per territory), 'territory' and 'all' grains."""
    estimates = sketches.rollup("territory_id", "order_month").agg(
        expr(
            "case grouping_id() when 0 then 'month' when 1 then 'territory' else 'all' end as report_grain"
        ),
        F.sum("orders").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("customer_estimate"),
    )
    return estimates.select(
        "report_grain",
        "territory_id",
        "order_month",
        "order_count",
        "customer_estimate",
    )


def approx_order_value_quantiles(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of online order value per year and territory."""
    order_cols = ("order_key", "order_date_key", "sales_territory_key")
    fact = open_star_schema(spark, source_dir, warehouse_dir).table(
        FACT_ONLINE_SALES, *order_cols, "quantity", "transaction_price"
    )
    orders = fact.groupBy(*order_cols).agg(total_revenue())
    quantiles = percentile_approx("revenue", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return orders.groupBy(
        year_from_date_key("order_date_key").alias("calendar_year"),
        "sales_territory_key",
    ).agg(
        count("*").alias("order_count"),
        F.min("revenue").alias("min_value"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(("p50", "p90", "p99"))
        ),
        F.max("revenue").alias("max_value"),
    )
