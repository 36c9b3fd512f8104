"""Additive sales aggregates, which let a stored summary be updated incrementally from only the changed rows."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starloom.functions.dates import date_from_key, month_key_from_date_key
from starloom.functions.money import total_revenue
from starloom.operators.compare import union_all
from starloom.operators.lookups import skew_aware_join
from starloom.plans.star import SourceStarSchema, join_fact_to_dimensions
from starloom.sources.tables import Sources

MEASURES = ("line_count", "units", "revenue")

_SALE_COLUMNS = ("order_date_key", "quantity", "transaction_price")


def monthly_sales(sources: Sources) -> DataFrame:
    """Aggregate online order lines by month and territory."""
    lines = join_fact_to_dimensions(
        SourceStarSchema(sources), *_SALE_COLUMNS, "sales_territory_key"
    )
    return _aggregate_totals(
        lines.groupBy(
            month_key_from_date_key("order_date_key").alias("order_month"),
            "sales_territory_key",
        )
    )


def daily_sales(sources: Sources, categories: DataFrame) -> DataFrame:
    """Aggregate online order lines by order day and `category_key`, joining `categories` on `product_key`."""
    star = SourceStarSchema(sources)
    sales = star.sales_lines(*_SALE_COLUMNS, "product_key")
    lines = skew_aware_join(
        sales, categories, "product_key", skewed_like=star.key_mix("product_key")
    )
    return _aggregate_totals(
        lines.groupBy(
            date_from_key("order_date_key").alias("order_day"), "category_key"
        )
    )


def negate_totals(totals: DataFrame) -> DataFrame:
    return totals.withColumns({name: -col(name) for name in MEASURES})


def merge_totals(*summaries: DataFrame) -> DataFrame:
    """Sum the measures of summaries with the same schema, dropping groups that have no lines left."""
    combined_df = union_all(summaries)
    grouped = combined_df.groupBy(
        *(name for name in combined_df.columns if name not in MEASURES)
    )
    return grouped.agg(*(F.sum(name).alias(name) for name in MEASURES)).where(
        "line_count > 0"
    )


def _aggregate_totals(grouped_lines: GroupedData) -> DataFrame:
    return grouped_lines.agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        total_revenue(),
    )
