"""Audits of surrogate keys looked up by city name or raw card type, or assigned by country sort order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, max_by

from starloom.plans.fact import with_payment_method
from starloom.plans.geography import (
    CITY_JOIN_KEYS,
    get_customer_accounts,
    geography,
    with_city_join_keys,
    with_primary_address,
)
from starloom.plans.model import DIM_GEOGRAPHY, DIM_PAYMENT_METHOD, DIM_SALES_TERRITORY
from starloom.sources.tables import Sources
from starloom.warehouse.tables import open_star_schema


def geography_ambiguity(spark: SparkSession, source_dir: str) -> DataFrame:
    """List city names that match multiple geography rows, and count the customers assigned to the wrong state."""
    sources = Sources(spark, source_dir)
    geography_df = geography(sources)
    grouped_by_city = with_city_join_keys(
        geography_df, "city_name", "country_code"
    ).groupBy(*CITY_JOIN_KEYS)
    ambiguous_cities = grouped_by_city.agg(
        count("*").alias("member_count"),
        count_distinct("state_province_id").alias("state_count"),
        F.max("geography_key").alias("chosen_key"),
        max_by("state_province_id", "geography_key").alias("chosen_state"),
    ).where("member_count > 1")

    customers = with_primary_address(
        get_customer_accounts(sources), sources, geography_df
    )
    customer_counts = customers.groupBy(
        col("geography_key").alias("chosen_key"), "state_province_id"
    ).count()
    joined_df = ambiguous_cities.join(customer_counts, "chosen_key", "left")
    return joined_df.groupBy(
        *CITY_JOIN_KEYS, "member_count", "state_count", "chosen_key"
    ).agg(
        expr("coalesce(sum(count), 0) as customer_count"),
        expr(
            "coalesce(sum(count) filter (where state_province_id != chosen_state), 0) as misplaced_customers"
        ),
    )


def payment_method_audit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the payment method key that each raw card type resolves to, with card and online order counts.

    The dimension stores cleaned names but the fact table joins on raw ones, so a padded card type has no match.
    """
    sources = Sources(spark, source_dir)
    orders_per_card = sources.online_orders().groupBy("credit_card_id").count()
    grouped_by_type = (
        sources["credit_card"]
        .join(orders_per_card, "credit_card_id", "left")
        .groupBy("card_type")
    )
    counts = grouped_by_type.agg(
        count("*").alias("card_count"), expr("coalesce(sum(count), 0) as online_orders")
    )
    payment_methods = open_star_schema(spark, source_dir, warehouse_dir).table(
        DIM_PAYMENT_METHOD
    )
    resolved_df = with_payment_method(counts, payment_methods)
    return resolved_df.select(
        "card_type", "payment_method_key", "card_count", "online_orders"
    )


def country_key_conformance(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each country's key across the geography and territory dimensions, with row counts for both.

    Each dimension assigns country keys independently, so joining the two on `country_key` can give wrong results.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    country_dfs = []
    for name, table in (
        ("geography", DIM_GEOGRAPHY),
        ("territory", DIM_SALES_TERRITORY),
    ):
        countries = (
            star.table(table, "country_code", "country_key")
            .groupBy("country_code", "country_key")
            .count()
        )
        country_dfs.append(
            countries.toDF("country_code", f"{name}_country_key", f"{name}_rows")
        )
    joined_df = (
        country_dfs[0]
        .join(country_dfs[1], "country_code", "full")
        .fillna(0, ["geography_rows", "territory_rows"])
    )
    return joined_df.withColumn(
        "is_conformed", expr("geography_country_key <=> territory_country_key")
    )
