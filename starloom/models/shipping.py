"""Prediction of the number of days an online order will take to ship."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, count, lit, percentile_approx

from starloom.functions.dates import timestamp_literal
from starloom.runtime.scratch import materialize, allocate_scratch_folder
from starloom.sources.tables import Sources

# Categorical features available at order time. Each value has its own additive effect, in days.
FEATURE_EXPRESSIONS = {
    "method": "ship_method_id",
    "territory": "territory_id",
    "weekday": "weekday(order_date)",
}

# Overrides CountVectorizer's default vocabulary limit, so that every feature value gets a coefficient.
_MAX_VOCAB_SIZE = 2**31 - 1


def ship_lag_prediction(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    cutoff: str = "2024-01-01",
) -> DataFrame:
    """Train on orders shipped before `cutoff`, save the model, and score later orders with the saved model.

    `model_dir` must not already exist.
    """
    orders = Sources(spark, source_dir).online_orders()
    orders = orders.withColumn(
        "actual_days", F.expr("datediff(date(ship_date), date(order_date))")
    )
    scoring_df = orders.where(col("order_date") >= timestamp_literal(cutoff))
    model = train_ship_lag_model(
        orders.where(
            (col("order_date") < timestamp_literal(cutoff))
            & (col("ship_date") < timestamp_literal(cutoff))
        )
    )
    if model is None:
        return scoring_df.selectExpr(
            "sales_order_id", "actual_days", "double(null) as predicted_days"
        )
    model_dir = model_dir or allocate_scratch_folder(spark, "ship-lag-model")
    model.save(model_dir)
    return predict_ship_lag(scoring_df, model_dir).select(
        "sales_order_id", "actual_days", "predicted_days"
    )


def train_ship_lag_model(shipped_orders: DataFrame) -> PipelineModel | None:
    """Fit a linear model to orders with `actual_days`, or return None if there are no orders.

    The target is the median of each feature combination, which makes the fit robust to outliers such as stuck
    shipments. It is solved with the normal equations when there are few coefficients, and with L-BFGS otherwise.
    """
    feature_cols = [
        F.expr(expr).alias(name) for name, expr in FEATURE_EXPRESSIONS.items()
    ]
    median_days = percentile_approx("actual_days", 0.5).alias("typical_days")
    train_df = materialize(
        shipped_orders.groupBy(*feature_cols).agg(
            median_days, count("*").alias("orders")
        )
    )
    if train_df.isEmpty():
        return None
    encoder = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=_MAX_VOCAB_SIZE
    )
    regressor = LinearRegression(
        labelCol="typical_days",
        weightCol="orders",
        predictionCol="predicted_days",
        solver="auto",
        regParam=0.01,
    )
    return Pipeline(stages=[encoder, regressor]).fit(_with_feature_tokens(train_df))


def predict_ship_lag(orders: DataFrame, model_dir: str) -> DataFrame:
    """Add `predicted_days` using a saved model. Feature values not seen in training contribute nothing."""
    features_df = orders.withColumns(
        {name: F.expr(expr) for name, expr in FEATURE_EXPRESSIONS.items()}
    )
    return (
        PipelineModel.load(model_dir)
        .transform(_with_feature_tokens(features_df))
        .drop("traits", "features", *FEATURE_EXPRESSIONS)
    )


def _with_feature_tokens(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "traits",
        array(*(concat_ws("=", lit(name), name) for name in FEATURE_EXPRESSIONS)),
    )
