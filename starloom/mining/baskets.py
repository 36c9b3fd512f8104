"""Market basket analysis. A basket is the set of products purchased in one online order, excluding credits."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from starloom.operators.cooccurrence import count_cooccurring_items
from starloom.operators.graph import basket_pagerank
from starloom.operators.itemsets import frequent_itemsets, frequent_pairs
from starloom.plans.star import SourceStarSchema
from starloom.runtime.scratch import materialize
from starloom.runtime.session import run_in_parallel
from starloom.sources.tables import Sources

MIN_PAIR_BASKETS = 3

# Minimum support for a bundle: both an absolute basket count and a relative rate of 1 in N baskets.
MIN_BUNDLE_BASKETS = 10
BASKETS_PER_BUNDLE = 10_000


def online_baskets(sources: Sources) -> DataFrame:
    """Return one row per online order (`basket`) and distinct purchased product (`item`)."""
    purchases = (
        SourceStarSchema(sources)
        .sales_lines("sales_order_id", "product_id", "quantity")
        .where("quantity > 0")
    )
    return materialize(
        purchases.selectExpr(
            "sales_order_id as basket", "product_id as item"
        ).distinct()
    )


def basket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return product pairs bought together at least three times, with confidence and lift, for cross-selling."""
    items = online_baskets(Sources(spark, source_dir))
    return frequent_pairs(items, MIN_PAIR_BASKETS).selectExpr(
        "a as product_a",
        "b as product_b",
        "baskets as pair_orders",
        "baskets_a as orders_a",
        "baskets_b as orders_b",
        "baskets / baskets_a as confidence",
        f"double(baskets) * {_count_baskets(items)} / (double(baskets_a) * baskets_b) as lift",
    )


def frequent_bundles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all frequent itemsets of two or more products in online orders, with their support."""
    items = online_baskets(Sources(spark, source_dir))
    num_baskets = _count_baskets(items)
    return frequent_itemsets(
        items, max(MIN_BUNDLE_BASKETS, math.ceil(num_baskets / BASKETS_PER_BUNDLE))
    ).select(
        array_join(col("itemset").cast("array<string>"), ",").alias("bundle"),
        size("itemset").alias("bundle_size"),
        col("baskets").alias("order_count"),
        (col("baskets") / num_baskets).alias("support"),
    )


def product_copurchase_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each product's degree, total edge weight and PageRank in the co-purchase graph."""
    items = online_baskets(Sources(spark, source_dir))
    degrees, ranks = run_in_parallel(
        spark,
        [
            lambda: materialize(count_cooccurring_items(items)),
            lambda: basket_pagerank(items),
        ],
    )
    return ranks.join(degrees, "item").selectExpr(
        "item as product_id",
        "partners as partner_count",
        "weight as total_weight",
        "score as rank_score",
    )


def _count_baskets(items: DataFrame) -> int:
    return items.select("basket").distinct().count()
