"""Audits of the effective-dated cost history and how the fact table uses it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, count_distinct, expr, lit

from starloom.functions.dates import to_micros, year_from_date_key
from starloom.functions.money import extended_amount, sum_money
from starloom.operators.intervals import MAX_TIME
from starloom.operators.ordered import max_before, scan_groups
from starloom.operators.skew import find_hot_keys
from starloom.plans.fact import cost_versions
from starloom.plans.star import SourceStarSchema
from starloom.sources.tables import Sources

# The source ends a version at 00:00 on the day before the next one starts, so a one-day difference is not a gap.
TYPICAL_DISTANCE_MICROS = 24 * 3600 * 10**6


def cost_history_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each product's cost versions, duplicate rows, inverted periods, overlaps and gaps."""
    history = Sources(spark, source_dir)["product_cost_history"]
    end_micros = coalesce(to_micros("end_date"), lit(MAX_TIME)).alias("ends")
    versions = history.groupBy(
        "product_id",
        to_micros("start_date").alias("starts"),
        end_micros,
        "standard_cost",
    ).count()
    max_prior_end = max_before(expr("if(ends >= starts, ends, null)"))
    order_by = ["starts", "ends", "standard_cost"]
    windowed_df = scan_groups(
        versions,
        "product_id",
        order_by,
        find_hot_keys(history, "product_id"),
        reach=max_prior_end,
    )
    return windowed_df.groupBy("product_id").agg(
        expr("count(*) as version_count"),
        expr("sum(count - 1) as repeated_rows"),
        expr("count_if(ends < starts) as inverted_count"),
        expr("count_if(ends >= starts and starts <= reach) as overlap_count"),
        expr(
            f"count_if(ends >= starts and starts > reach + {TYPICAL_DISTANCE_MICROS}) as gap_count"
        ),
    )


def cost_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten overlapping cost versions into the disjoint periods used for the fact table's cost lookup."""
    periods = cost_versions(Sources(spark, source_dir)).in_force()
    return periods.select("product_id", "valid_from", "valid_to", "standard_cost")


def cost_source_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each year's sales by cost source: cost history, current cost, or none.

    `has_history` distinguishes a gap in a product's cost history from a product with no history.
    """
    lines = SourceStarSchema(Sources(spark, source_dir)).sales_lines(
        "order_date_key",
        "cost_source",
        "has_history",
        "product_key",
        "product_cost",
        "quantity",
    )
    return lines.groupBy(
        year_from_date_key("order_date_key").alias("calendar_year"),
        "cost_source",
        "has_history",
    ).agg(
        count("*").alias("line_count"),
        count_distinct("product_key").alias("product_count"),
        sum_money(extended_amount("product_cost")).alias("goods_cost"),
    )
