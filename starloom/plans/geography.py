"""The geography and customer dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank

from starloom.functions.text import clean_text, fold_case, match_key
from starloom.operators.lookups import (
    first_per_key,
    lookup_max_surrogate_key,
    skew_aware_join,
)
from starloom.operators.ordered import number_rows
from starloom.sources.tables import Sources

# Sort order for assigning city keys. The state breaks ties between same-named cities in a country.
CITY_SORT_COLUMNS = ("country_region_code", "city", "state_province_id")
CITY_JOIN_KEYS = ("city_match", "country_match")


def build_numbered_countries(sources: Sources, referencing_df: DataFrame) -> DataFrame:
    """Return the countries whose `country_region_code` is in `referencing_df`, keyed from 1 in code order."""
    countries_df = sources.members("country_region").withColumn(
        "country_region_code", col("member_code")
    )
    referenced_countries_df = countries_df.join(
        referencing_df.select("country_region_code").distinct(), "country_region_code"
    )
    return referenced_countries_df.select(
        "country_region_code",
        dense_rank()
        .over(Window.partitionBy("list_name").orderBy("member_code"))
        .alias("country_key"),
        clean_text("member_name").alias("country_name"),
        clean_text("member_code").alias("country_code"),
    )


def get_states(sources: Sources) -> DataFrame:
    return sources.members("state_province").selectExpr(
        "member_id as state_province_id",
        "country_region_code",
        "parent_id as sales_territory_key",
    )


def get_distinct_cities(sources: Sources) -> DataFrame:
    """Return the distinct raw cities of each state that belongs to a known country."""
    countries_df = sources.members("country_region").selectExpr(
        "member_code as country_region_code"
    )
    valid_states_df = get_states(sources).join(
        countries_df, "country_region_code", "left_semi"
    )
    cities_df = sources["postal_address"].select("city", "state_province_id").distinct()
    return cities_df.join(valid_states_df, "state_province_id")


def geography(sources: Sources) -> DataFrame:
    """Build one row per raw city and state. Names are cleaned after keys are assigned, so they may not be unique."""
    return _assign_geography_keys(
        sources, get_distinct_cities(sources), CITY_SORT_COLUMNS
    )


def build_collated_geography(sources: Sources) -> DataFrame:
    """Build the geography dimension, merging city `spellings` that differ only in case or trailing spaces."""
    state_columns = ["state_province_id", "country_region_code", "sales_territory_key"]
    grouped_cities = get_distinct_cities(sources).groupBy(
        fold_case("city").alias("folded_city"), *state_columns
    )
    deduplicated_df = grouped_cities.agg(
        F.min("city").alias("city"), count("*").alias("spellings")
    )
    return _assign_geography_keys(
        sources,
        deduplicated_df,
        ["country_region_code", "folded_city", "state_province_id"],
    )


def _assign_geography_keys(
    sources: Sources, cities_df: DataFrame, order: Sequence[str]
) -> DataFrame:
    numbered_df = number_rows(cities_df, order, "geography_key")
    with_country_df = numbered_df.join(
        build_numbered_countries(sources, numbered_df), "country_region_code"
    )
    return with_country_df.withColumns(
        {"city_key": col("geography_key"), "city_name": clean_text("city")}
    )


def with_city_join_keys(
    df: DataFrame, city_column: str, country_column: str
) -> DataFrame:
    """Add the join keys used to match addresses to geography rows, and drop rows with a blank city."""
    keyed_df = df.withColumns(
        {
            "city_match": match_key(city_column),
            "country_match": match_key(country_column),
        }
    )
    return keyed_df.where("city_match != ''")


def get_primary_addresses(sources: Sources, dim_geography: DataFrame) -> DataFrame:
    """Return the primary address's `state_province_id` and `geography_key` for each `person_id` that has one.

    The primary address is the existing address with the lowest type, then the lowest ID. Its key is looked up by
    city and country, not by state, so it may resolve to a same-named city in another state.
    """
    addresses_df = sources["postal_address"].select(
        "address_id", "city", "state_province_id"
    )
    address_links_df = sources["business_entity_address"].withColumnRenamed(
        "business_entity_id", "person_id"
    )
    person_addresses_df = skew_aware_join(
        address_links_df,
        addresses_df,
        "address_id",
        "inner",
        skewed_like=address_links_df,
    )
    primary_df = first_per_key(
        person_addresses_df, ["person_id"], ["address_type_id", "address_id"]
    )

    def with_address_join_keys(df: DataFrame) -> DataFrame:
        return with_city_join_keys(
            df.join(get_states(sources), "state_province_id"),
            "city",
            "country_region_code",
        )

    lookup_df = with_city_join_keys(dim_geography, "city_name", "country_code")
    keyed_df = lookup_max_surrogate_key(
        with_address_join_keys(primary_df),
        lookup_df,
        CITY_JOIN_KEYS,
        "geography_key",
        skewed_like=with_address_join_keys(addresses_df),
    )
    return keyed_df.select("person_id", "state_province_id", "geography_key")


def get_customer_accounts(sources: Sources) -> DataFrame:
    return sources["sales_customer"].selectExpr(
        "customer_id as customer_key", "person_id"
    )


def with_customer_names(customers_df: DataFrame, sources: Sources) -> DataFrame:
    """Add the account holder's raw names. They are null for store and guest accounts."""
    people_df = sources["person"].withColumnRenamed("business_entity_id", "person_id")
    return skew_aware_join(
        customers_df, people_df, "person_id", skewed_like=get_customer_accounts(sources)
    )


def with_primary_address(
    customers_df: DataFrame, sources: Sources, dim_geography: DataFrame
) -> DataFrame:
    return skew_aware_join(
        customers_df,
        get_primary_addresses(sources, dim_geography),
        "person_id",
        skewed_like=get_customer_accounts(sources),
    )
