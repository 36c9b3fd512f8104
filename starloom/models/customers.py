"""Customer behaviour models: repeat purchase prediction and RFM segmentation."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    datediff,
    expr,
    lit,
    log1p,
)

from starloom.reports.customers import buyer_profiles
from starloom.runtime.scratch import materialize
from starloom.sources.tables import Sources
from starloom.warehouse.tables import open_star_schema

HALF_YEAR = timedelta(days=184)
BEHAVIOR_FEATURES = ("recency_days", "tenure_days", "prior_orders", "recent_orders")

NUM_SEGMENTS = 5
SEGMENT_FEATURES = (
    "ln(1 + recency_days)",
    "ln(1 + order_count)",
    "ln(1 + greatest(revenue, 0))",
)


def repeat_purchase_prediction(
    spark: SparkSession, source_dir: str, cutoff: str = "2024-07-01"
) -> DataFrame:
    """Estimate each online customer's probability of ordering in the six months starting at `cutoff`.

    Trains a logistic regression on features as of six months earlier, labelled by who reordered in that period.
    """
    orders = Sources(spark, source_dir).online_orders().where("customer_id is not null")
    cutoff_date = date.fromisoformat(cutoff)
    train_df = materialize(
        _build_behavior_features(orders, cutoff_date - HALF_YEAR).withColumn(
            "label", expr("double(ordered_again)")
        )
    )
    num_customers, num_repeat = train_df.agg(
        count("*"), count_if("ordered_again")
    ).first()

    scoring_df = _build_behavior_features(orders, cutoff_date)
    if 0 < num_repeat < num_customers:
        features = array_to_vector(array(*map(log1p, BEHAVIOR_FEATURES)))
        estimator = GeneralizedLinearRegression(
            family="binomial",
            regParam=0.001,
            tol=1e-3,
            predictionCol="repeat_probability",
        )
        model = estimator.fit(train_df.withColumn("features", features))
        predictions = model.transform(scoring_df.withColumn("features", features))
    else:
        # The training data doesn't contain both classes, so fall back to the Laplace-smoothed base rate.
        predictions = scoring_df.withColumn(
            "repeat_probability", lit((num_repeat + 1) / (num_customers + 2))
        )
    return predictions.select(
        "customer_id",
        "prior_orders",
        "recency_days",
        "ordered_again",
        "repeat_probability",
    )


def _build_behavior_features(orders: DataFrame, as_of: date) -> DataFrame:
    """Build customer features from orders before `as_of`, and the `ordered_again` label from the next six months."""
    order_ages = orders.select(
        "customer_id", datediff(lit(as_of), col("order_date").cast("date")).alias("age")
    )
    customers = order_ages.groupBy("customer_id").agg(
        expr("count_if(age > 0) as prior_orders"),
        expr("count_if(age between 1 and 365) as recent_orders"),
        expr("min(age) filter (where age > 0) as recency_days"),
        expr("max(age) as tenure_days"),
        expr(f"bool_or(age <= 0 and -age < {HALF_YEAR.days}) as ordered_again"),
    )
    return customers.where("prior_orders > 0")


def customer_segments(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster online buyers into five segments by standardized log recency, frequency and spend.

    Segments are numbered from 1 in ascending order of centroid spend.
    """
    buyers = buyer_profiles(open_star_schema(spark, source_dir, warehouse_dir))
    stats = buyers.selectExpr(
        *(
            f"struct(avg({feature}), stddev_pop({feature}))"
            for feature in SEGMENT_FEATURES
        )
    ).first()
    if not any(stddev for _, stddev in stats):
        return buyers.withColumn("segment_id", lit(1))

    scaled = [
        (expr(feature) - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(SEGMENT_FEATURES, stats)
    ]
    features_df = buyers.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=NUM_SEGMENTS, seed=0, tol=0.02).fit(features_df)
    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][-1]
    )
    segment_id = array_position(lit(clusters_by_spend), col("prediction")).cast("int")
    return model.transform(features_df).select(
        *buyers.columns, segment_id.alias("segment_id")
    )
