"""The calendar, channel, territory, delivery, payment and product dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when, year

from starloom.functions.dates import calendar_attributes
from starloom.functions.text import clean_text
from starloom.operators.calendars import date_spine
from starloom.operators.ordered import number_rows
from starloom.plans.geography import build_numbered_countries
from starloom.runtime.session import create_literal_df
from starloom.sources.tables import Sources

# The key and name of each sales channel.
ONLINE_KEY, ONLINE_NAME = 1, "Online"
IN_STORE_KEY, IN_STORE_NAME = 2, "In-Store"

# The default payment method for orders without a card.
NO_CARD_KEY, NO_CARD_NAME = 0, "None"


def calendar(sources: Sources) -> DataFrame:
    """Build one row per day for the years spanned by online order and ship dates, padded by a year on each side."""
    year_range_df = sources.online_orders().agg(
        year(F.min("order_date")).alias("first_year"),
        year(F.max(coalesce("ship_date", "order_date"))).alias("last_year"),
    )
    dates = date_spine(
        expr("make_date(first_year - 1, 1, 1)"),
        expr("make_date(last_year + 1, 12, 31)"),
    )
    return year_range_df.select(dates.alias("full_date")).withColumns(
        calendar_attributes("full_date")
    )


def channel_key() -> Column:
    return (
        when(col("online_order_flag"), ONLINE_KEY)
        .otherwise(IN_STORE_KEY)
        .cast("smallint")
    )


def order_channels(sources: Sources) -> DataFrame:
    """Return the sales channels that have at least one order."""
    channel_name = when(col("online_order_flag"), ONLINE_NAME).otherwise(IN_STORE_NAME)
    flags_df = (
        sources["sales_order_header"].select("online_order_flag").dropna().distinct()
    )
    return flags_df.select(
        channel_key().alias("order_channel_key"), channel_name.alias("channel_name")
    )


def sales_territories(sources: Sources) -> DataFrame:
    """Return the territories joined to their countries, excluding those with an unknown country."""
    territories_df = sources.members("sales_territory").select(
        col("member_id").alias("sales_territory_key"),
        clean_text("member_name").alias("sales_territory_name"),
        "country_region_code",
    )
    return territories_df.join(
        build_numbered_countries(sources, territories_df), "country_region_code"
    )


def delivery_methods(sources: Sources) -> DataFrame:
    """Return all ship methods, including unused ones, keyed by their source IDs."""
    return sources.members("ship_method").select(
        col("member_id").alias("delivery_method_key"),
        clean_text("member_name").alias("delivery_method_name"),
    )


def payment_methods(sources: Sources) -> DataFrame:
    """Return the distinct raw card types, keyed from 1, plus a default member for orders without a card.

    Names are cleaned after keys are assigned, so the same name can appear under several keys.
    """
    card_types_df = sources["credit_card"].select("card_type").distinct()
    members_df = number_rows(card_types_df, ["card_type"], "payment_method_key")
    default_df = create_literal_df(
        sources.spark,
        [(NO_CARD_KEY, NO_CARD_NAME)],
        "payment_method_key int, card_type string",
    )
    return default_df.unionByName(members_df).withColumn(
        "payment_method_name", clean_text("card_type")
    )


def products(sources: Sources) -> DataFrame:
    """Return every product with its subcategory and category. If the subcategory is missing, the category is null too.

    The remaining source columns are passed through for the jobs that track product history.
    """
    subcategories_df = sources.members("product_subcategory").selectExpr(
        "member_id as subcategory_key", "member_name as subcategory_name", "parent_id"
    )
    categories_df = sources.members("product_category").selectExpr(
        "member_id as category_key", "member_name as category_name"
    )
    return (
        product_names(sources)
        .join(
            subcategories_df, expr("product_subcategory_id = subcategory_key"), "left"
        )
        .join(categories_df, expr("parent_id = category_key"), "left")
    )


def product_names(sources: Sources) -> DataFrame:
    """Return products with the dimension columns that need no join: key, cleaned code and cleaned name."""
    return sources["product"].withColumns(
        {
            "product_key": col("product_id"),
            "product_code": clean_text("product_number"),
            "product_name": clean_text("product_name"),
        }
    )
