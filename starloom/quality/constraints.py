"""Checks that count violations of the warehouse constraints.

Each check reads the stored tables if it is given `warehouse_dir`. Otherwise it checks the tables as a load
would build them from the sources, before anything is published.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, isnull, lit

from starloom.functions.text import is_blank
from starloom.operators.compare import union_with_label, union_all
from starloom.operators.constraints import (
    violates_type,
    count_violations,
    profile_foreign_keys,
    profile_key,
)
from starloom.plans.model import (
    DIM_CUSTOMER,
    DIM_DELIVERY_METHOD,
    DIM_GEOGRAPHY,
    DIM_PAYMENT_METHOD,
    DIM_PRODUCT,
    DIM_SALES_TERRITORY,
    FACT_ONLINE_SALES,
    TABLES,
    Table,
)
from starloom.plans.star import get_parent_keys
from starloom.runtime.session import run_in_parallel, create_literal_df
from starloom.sources.tables import Sources
from starloom.warehouse.tables import open_star_schema

# Columns covered by each value check. 'unresolved' counts nulls in nullable foreign keys.
VALUE_CHECKS = {
    "not_null": {
        DIM_PRODUCT: ["product_key"],
        DIM_CUSTOMER: ["customer_key"],
        FACT_ONLINE_SALES: ["order_key", "product_key", "order_date_key", "quantity"],
    },
    "not_blank": {
        DIM_PRODUCT: ["product_code", "product_name"],
        DIM_CUSTOMER: ["last_name"],
        DIM_GEOGRAPHY: ["city_name"],
        DIM_PAYMENT_METHOD: ["payment_method_name"],
    },
    "unresolved": {
        DIM_CUSTOMER: ["geography_key"],
        FACT_ONLINE_SALES: [
            "customer_key",
            "sales_territory_key",
            "payment_method_key",
            "delivery_method_key",
        ],
    },
}

# Primary keys, and the natural keys that lookups rely on.
WAREHOUSE_KEYS = (
    (DIM_PRODUCT, DIM_PRODUCT.key),
    (DIM_PRODUCT, ("product_code",)),
    (DIM_CUSTOMER, DIM_CUSTOMER.key),
    (DIM_GEOGRAPHY, DIM_GEOGRAPHY.key),
    (DIM_GEOGRAPHY, ("city_name", "country_code")),
    (DIM_PAYMENT_METHOD, ("payment_method_name",)),
    (FACT_ONLINE_SALES, FACT_ONLINE_SALES.key),
)
SOURCE_KEYS = (
    ("product_cost_history", ("product_id", "start_date")),
    ("business_entity_address", ("business_entity_id", "address_type_id")),
)

# Columns whose source values are likely to overflow the declared type.
BOUNDED_COLUMNS = {
    DIM_PRODUCT: [
        "product_key",
        "product_code",
        "product_name",
        "subcategory_name",
        "category_name",
    ],
    DIM_CUSTOMER: ["first_name", "last_name"],
    DIM_GEOGRAPHY: ["geography_key", "city_name", "country_name", "country_code"],
    DIM_SALES_TERRITORY: ["sales_territory_name"],
    DIM_PAYMENT_METHOD: ["payment_method_name"],
    DIM_DELIVERY_METHOD: ["delivery_method_name"],
    FACT_ONLINE_SALES: [
        "order_key",
        "order_line_number",
        "catalog_price",
        "discount_amount",
        "transaction_price",
        "delivery_cost",
        "product_cost",
    ],
}


def check_required_values(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count empty tables, nulls in required columns, blank names and unresolved keys, in one scan per table."""
    star = open_star_schema(spark, source_dir, warehouse_dir)

    def check_table(table: Table) -> DataFrame:
        column_checks = [
            (name, column)
            for name, tables in VALUE_CHECKS.items()
            for column in tables.get(table, ())
        ]
        rules = {("non_empty", "*"): expr("bigint(count(*) = 0)")}
        for name, column in column_checks:
            rules[name, column] = count_if(
                is_blank(column) if name == "not_blank" else isnull(column)
            )
        df = star.table(table, *dict.fromkeys(column for _, column in column_checks))
        return count_violations(df, ["check_name", "column_name"], rules)

    return _run_check_per_table(spark, check_table, TABLES)


def check_primary_keys(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check primary and natural keys for uniqueness, with exact counts of distinct and duplicate values."""
    star = open_star_schema(spark, source_dir, warehouse_dir)
    sources = Sources(spark, source_dir)
    key_dfs = run_in_parallel(
        spark, [partial(star.table, table, *key) for table, key in WAREHOUSE_KEYS]
    )
    key_checks = [
        (table.name, df, key) for (table, key), df in zip(WAREHOUSE_KEYS, key_dfs)
    ]
    key_checks += [(name, sources[name], key) for name, key in SOURCE_KEYS]
    profiles = union_all(
        profile_key(df, key).select(
            lit(name).alias("table_name"), lit(",".join(key)).alias("key_columns"), "*"
        )
        for name, df, key in key_checks
    )
    return profiles.drop("incomplete_rows").withColumn(
        "is_unique", col("repeated_keys") == 0
    )


def check_foreign_keys(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count orphan rows and distinct missing keys for every foreign key in the star schema. Nulls are allowed."""
    star = open_star_schema(spark, source_dir, warehouse_dir)

    def check_table(table: Table) -> DataFrame:
        parent_keys = get_parent_keys(star, table)
        key_profile = profile_foreign_keys(star.table(table, *parent_keys), parent_keys)
        counts = key_profile.groupBy("column_name").agg(
            expr("sum(key_rows) as checked_rows"),
            expr("sum(key_rows) filter (where is_orphan) as violations"),
            expr("count_if(is_orphan) as missing_keys"),
        )
        relationship_rows = [
            (column, parent.name) for column, parent in table.foreign_keys.items()
        ]
        relationships = create_literal_df(
            spark, relationship_rows, "column_name string, parent_table string"
        )
        return relationships.join(counts, "column_name", "left").fillna(0)

    return _run_check_per_table(
        spark, check_table, [table for table in TABLES if table.foreign_keys]
    )


def check_type_bounds(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the values that exceed the declared lengths, integer ranges and precisions."""
    star = open_star_schema(spark, source_dir, warehouse_dir)

    def check_table(table: Table) -> DataFrame:
        columns = BOUNDED_COLUMNS[table]
        df = star.offered(table, *columns)
        rules = {
            (column,): count_if(violates_type(df, column, table[column].declared_type))
            for column in columns
        }
        return count_violations(df, ["column_name"], rules)

    return _run_check_per_table(spark, check_table, list(BOUNDED_COLUMNS))


def _run_check_per_table(
    spark: SparkSession, check: Callable[[Table], DataFrame], tables: Sequence[Table]
) -> DataFrame:
    results = run_in_parallel(spark, [partial(check, table) for table in tables])
    return union_with_label(
        {table.name: df for table, df in zip(tables, results)}, "table_name"
    )
