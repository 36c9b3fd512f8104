"""Product recommendations based on product popularity and each customer's subcategory affinity.

A product's score is its buyer count multiplied by a lift, which reflects how much the customer buys from its
subcategory relative to the average. Within a subcategory, and among all products without a lift, the ranking is
the same for every customer. The exact top ten can therefore be taken from the top of a few shared rankings,
which avoids a cross join of customers with the whole catalogue.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, expr, lit, when

from starloom.functions.dates import timestamp_literal
from starloom.operators.compare import union_all
from starloom.operators.lookups import skew_aware_join, top_per_key
from starloom.operators.ordered import with_sliced_window_results, sum_before
from starloom.operators.skew import repartition_by_row_count, repartition_for_fanout
from starloom.plans.star import SourceStarSchema
from starloom.runtime.scratch import materialize
from starloom.sources.tables import Sources

TOP_K = 10

# Weight, in purchases, of the prior that smooths a customer's affinities toward the global distribution.
PRIOR_PURCHASES = 30

# Key of the product group (`shelf`) containing all products. Each product also belongs to its subcategory's group.
_ALL_PRODUCTS_KEY = "*"
_RANKS_PER_ROW = 1000

# Most customers need only the top ranks of each group, which are small enough to broadcast.
_NUM_TOP_RANKS = 100


def product_recommendations(
    spark: SparkSession, source_dir: str, cutoff: str = "2024-07-01"
) -> DataFrame:
    """Recommend the top ten products for each online customer, among those only others bought before `cutoff`."""
    purchases = materialize(_get_purchases(Sources(spark, source_dir), cutoff))
    group_purchases = purchases.withColumn(
        "shelf", explode(array("subcategory", lit(_ALL_PRODUCTS_KEY)))
    )
    popularity = group_purchases.groupBy("shelf", "product_id").agg(
        count("*").alias("buyers")
    )
    with_sort_key = popularity.withColumn("descending", -col("buyers"))
    ranked = with_sliced_window_results(
        with_sort_key, ["shelf"], ["descending", "product_id"], place=sum_before(lit(1))
    )
    rankings = materialize(ranked.drop("descending"))
    affinities = materialize(
        group_purchases.groupBy("customer_id", "shelf").agg(count("*").alias("bought"))
    )

    num_candidates = affinities.agg(F.sum(col("bought") + TOP_K)).first()[0] or 0
    candidate_ranks = _generate_candidate_ranks(_with_lift(affinities), num_candidates)
    is_top_rank = col("place") < _NUM_TOP_RANKS
    splits = [
        (candidate_ranks.where(condition), materialize(rankings.where(condition)))
        for condition in (is_top_rank, ~is_top_rank)
    ]
    candidates = union_all(
        skew_aware_join(ranks, products, ["shelf", "place"], skewed_like=ranks)
        for ranks, products in splits
    )
    scores = candidates.selectExpr(
        "customer_id", "product_id", "buyers * lift as score"
    ).unionByName(purchases.selectExpr("customer_id", "product_id", "null as score"))
    scores = repartition_by_row_count(
        scores, num_candidates + purchases.count(), "customer_id", "product_id"
    )
    # A null score excludes the product. It marks either an existing purchase or a rank past the end of the group.
    score = expr("if(count(score) = count(*), max(score), null) as score")
    eligible = (
        scores.groupBy("customer_id", "product_id")
        .agg(score)
        .where("score is not null")
    )
    top_products = top_per_key(
        eligible, ["customer_id"], [desc("score"), "product_id"], TOP_K, "list_rank"
    )
    return top_products.select("customer_id", "list_rank", "product_id", "score")


def _get_purchases(sources: Sources, cutoff: str) -> DataFrame:
    """Return the distinct catalogue products that each customer bought online before `cutoff`."""
    lines = SourceStarSchema(sources).sales_lines(
        "customer_id", "product_id", "order_date", "quantity"
    )
    purchase_lines = lines.where(col("order_date") < timestamp_literal(cutoff)).where(
        "quantity > 0 and customer_id is not null"
    )
    subcategory = "coalesce(string(product_subcategory_id), '') as subcategory"
    catalogue = sources["product"].selectExpr("product_id", subcategory)
    purchases = purchase_lines.select("customer_id", "product_id").distinct()
    return skew_aware_join(
        purchases,
        catalogue,
        "product_id",
        "inner",
        skewed_like=sources["sales_order_detail"],
    )


def _with_lift(affinities: DataFrame) -> DataFrame:
    """Add `lift`, the score multiplier derived from a customer's purchases in each product group."""
    group_totals = affinities.groupBy("shelf").agg(
        F.sum("bought").alias("shelf_purchases")
    )
    total = (
        affinities.where(col("shelf") == _ALL_PRODUCTS_KEY)
        .agg(F.sum("bought"))
        .scalar()
    )
    expected = PRIOR_PURCHASES * col("shelf_purchases") / total
    lift = when(col("shelf") == _ALL_PRODUCTS_KEY, 1.0).otherwise(
        1 + col("bought") / expected
    )
    return skew_aware_join(affinities, group_totals, "shelf").withColumn("lift", lift)


def _generate_candidate_ranks(affinities: DataFrame, num_candidates: int) -> DataFrame:
    """Generate the ranks in each group that could reach a customer's top ten: their purchase count there plus ten.

    Rank ranges are chunked and repartitioned before being exploded, so that heavy buyers don't cause skew.
    """
    last_rank = f"bought + {TOP_K - 1}"
    chunks = affinities.withColumn(
        "first", expr(f"explode(sequence(0L, {last_rank}, {_RANKS_PER_ROW}))")
    )
    rank_expr = f"explode(sequence(first, least(first + {_RANKS_PER_ROW - 1}, {last_rank}))) as place"
    repartitioned = repartition_by_row_count(
        repartition_for_fanout(chunks, "customer_id", "first"),
        num_candidates,
        "customer_id",
        "first",
    )
    return repartitioned.selectExpr("customer_id", "shelf", "lift", rank_expr)
