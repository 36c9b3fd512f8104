"""Predict a product's subcategory from the tokens in its name and its price or cost.

Each token votes for the subcategories it appears in, weighted by how often its products share a subcategory.
"Tent" therefore has a high weight and a colour almost none. Votes are then weighted by the likelihood of
the product's price in each subcategory. The model is two tables, so its vocabulary has no size limit.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    avg,
    col,
    explode,
    expr,
    lit,
    ln,
    lower,
    regexp_replace,
    split,
    upper,
    when,
)

from starloom.functions.dates import timestamp_literal
from starloom.operators.lookups import skew_aware_join
from starloom.operators.skew import repartition_for_fanout
from starloom.plans.dimensions import products
from starloom.runtime.scratch import materialize
from starloom.sources.tables import Sources

# The standard deviation of log prices within a subcategory, and the minimum weight given to an outlier price.
PRICE_SPREAD = 0.4
OUTLIER_WEIGHT = 0.01

# Weight of the prior, split across subcategories by size. A perfectly predictive token has weight 1.
EMPTY_WORD_STRENGTH = 0.001


def subcategory_prediction(
    spark: SparkSession, source_dir: str, cutoff: str = "2024-01-01"
) -> DataFrame:
    """Train on the categorized products last modified before `cutoff`, and predict for all other products."""
    features = products(Sources(spark, source_dir)).select(
        "product_id",
        col("subcategory_key").alias("actual_key"),
        _tokenize_name("product_name").alias("words"),
        ln("list_price").alias("price"),
        ln("standard_cost").alias("cost"),
        (
            col("subcategory_key").isNotNull()
            & (col("modified_date") < timestamp_literal(cutoff))
        ).alias("teaches"),
    )
    training = features.where("teaches").withColumnRenamed("actual_key", "candidate")
    tokens = repartition_for_fanout(
        features.where("not teaches"), "product_id"
    ).withColumn("word", explode("words"))

    z_score = f"coalesce(price - usual_price, cost - usual_cost, 0) / {PRICE_SPREAD}"
    evidence = expr(
        f"sum(vote * (exp(-pow({z_score}, 2) / 2) + {OUTLIER_WEIGHT})) as evidence"
    )
    votes = skew_aware_join(
        tokens,
        materialize(_compute_word_votes(training)),
        "word",
        skewed_like=tokens,
        salt_by=["product_id"],
    )
    candidates = votes.groupBy("product_id", "actual_key", "candidate").agg(evidence)
    return candidates.groupBy("product_id", "actual_key").agg(
        # Compare at float precision, because the last digits of a sum depend on the summation order.
        expr("max_by(candidate, struct(float(evidence), candidate)) as predicted_key"),
        expr("coalesce(max(evidence) / sum(evidence), 0) as confidence"),
    )


def _tokenize_name(column: str) -> Column:
    """Return the distinct tokens of a name, plus an empty token that gives every subcategory a small prior."""
    # Lowercasing and then uppercasing also case-folds letters that expand to two letters, such as U+00DF (sharp s).
    normalized = regexp_replace(lower(column), r"[^\p{L}\p{M}\p{N}]+", " ")
    tokens = split(upper(normalized), " ")
    return array_union(tokens, lit([""]))


def _compute_word_votes(training: DataFrame) -> DataFrame:
    """Return each word's `vote` for each `candidate` subcategory, with that subcategory's mean log price and cost."""
    word_counts = (
        training.select("candidate", explode("words").alias("word"))
        .groupBy("word", "candidate")
        .count()
    )
    word_window = Window.partitionBy("word")
    word_total = F.sum(expr("double(count)")).over(word_window)
    # The smoothed probability that two products with this word are in the same subcategory.
    agreement = (F.sum(expr("count * (count - 1D)")).over(word_window) + 0.2) / (
        word_total * (word_total - 1) + 2
    )
    word_weight = when(col("word") == "", EMPTY_WORD_STRENGTH).otherwise(agreement**2)
    votes = word_counts.select(
        "word", "candidate", (col("count") / word_total * word_weight).alias("vote")
    )
    averages = training.groupBy("candidate").agg(
        avg("price").alias("usual_price"), avg("cost").alias("usual_cost")
    )
    return skew_aware_join(votes, averages, "candidate")
