"""Stable surrogate keys for the geography dimension.

A full refresh numbers cities by sort position, so a new city shifts all subsequent keys. Systems that store
geography keys outside the warehouse use this key map instead, since its keys never change once assigned.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starloom.functions.text import clean_text
from starloom.operators.ordered import number_rows
from starloom.plans.geography import CITY_SORT_COLUMNS, get_distinct_cities
from starloom.sources.tables import Sources
from starloom.warehouse.store import TableStore

KEY_MAP_TABLE = "geography_keys"


def assign_geography_keys(sources: Sources, store: TableStore) -> DataFrame:
    """Assign the next available keys to unmapped cities, and return the key map with those rows flagged `is_new`."""
    cities = get_distinct_cities(sources).select(*CITY_SORT_COLUMNS)
    max_key = 0
    if KEY_MAP_TABLE in store:
        existing_keys = store.read(KEY_MAP_TABLE)
        max_key = existing_keys.agg(F.max("geography_key")).first()[0] or 0
        join_condition = expr(
            "member.city <=> issued.city and member.state_province_id = issued.state_province_id"
        )
        cities = cities.alias("member").join(
            existing_keys.alias("issued"), join_condition, "left_anti"
        )
    new_keys = number_rows(
        cities, CITY_SORT_COLUMNS, "geography_key", first=max_key + 1
    )
    store.commit(store.stage_merge(KEY_MAP_TABLE, new_keys, "geography_key"))
    return store.read(KEY_MAP_TABLE).select(
        "geography_key",
        clean_text("city").alias("city_name"),
        "state_province_id",
        clean_text("country_region_code").alias("country_code"),
        (col("geography_key") > max_key).alias("is_new"),
    )
