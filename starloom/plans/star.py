"""Query interface for the star schema, whether it is stored or derived from the sources on demand."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.operators.constraints import OVERFLOWS_COLUMN
from starloom.operators.lookups import skew_aware_join
from starloom.plans import dimensions, fact, geography, model
from starloom.plans.model import Table
from starloom.runtime.scratch import materialize
from starloom.runtime.session import fits_broadcast, run_in_parallel, memoize_action
from starloom.sources.tables import Sources


class StarSchema(Protocol):
    spark: SparkSession

    def table(self, table: Table, *columns: str) -> DataFrame:
        """Return the given columns of a warehouse table, or all columns by default."""

    def offered(self, table: Table, *columns: str) -> DataFrame:
        """Like `table`, but for validation: report stored-type overflows in `OVERFLOWS_COLUMN` instead of failing."""

    def key_mix(self, key: str) -> DataFrame | None:
        """Return a cheap-to-scan `key` column with the same skew as the fact table's, or None if unavailable."""


_STANDALONE_PLANS = {
    model.DIM_DATE: dimensions.calendar,
    model.DIM_ORDER_CHANNEL: dimensions.order_channels,
    model.DIM_SALES_TERRITORY: dimensions.sales_territories,
    model.DIM_DELIVERY_METHOD: dimensions.delivery_methods,
    model.DIM_PAYMENT_METHOD: dimensions.payment_methods,
    model.DIM_GEOGRAPHY: geography.geography,
    model.DIM_PRODUCT: dimensions.products,
}

# Tables that reference another table's surrogate keys. All other keys are source IDs or dates, which are stable.
KEY_LOOKUP_DEPENDENCIES = {
    model.DIM_CUSTOMER: model.DIM_GEOGRAPHY,
    model.FACT_ONLINE_SALES: model.DIM_PAYMENT_METHOD,
}

# Source table and column for the keys of the two dimensions that can be too large to broadcast.
_SOURCE_COLUMN_BY_KEY = {
    "product_key": ("sales_order_detail", "product_id"),
    "customer_key": ("sales_order_header", "customer_id"),
}

# The source tables that each plan reads.
SOURCES_BY_TABLE = {
    model.DIM_DATE: ("sales_order_header",),
    model.DIM_ORDER_CHANNEL: ("sales_order_header",),
    model.DIM_SALES_TERRITORY: ("lookup_member",),
    model.DIM_DELIVERY_METHOD: ("lookup_member",),
    model.DIM_PAYMENT_METHOD: ("credit_card",),
    model.DIM_GEOGRAPHY: ("postal_address", "lookup_member"),
    model.DIM_PRODUCT: ("product", "lookup_member"),
    model.DIM_CUSTOMER: (
        "sales_customer",
        "person",
        "business_entity_address",
        "postal_address",
        "lookup_member",
    ),
    model.FACT_ONLINE_SALES: (
        "sales_order_header",
        "sales_order_detail",
        "credit_card",
        "product",
        "product_cost_history",
    ),
}


class SourceStarSchema:
    """Derives warehouse tables from the sources, computing only what the requested columns need.

    The customer dimension and the fact table look up surrogate keys in the dimensions returned by `stored`,
    or in freshly derived dimensions if `stored` is not given.
    """

    def __init__(
        self, sources: Sources, stored: Callable[[Table], DataFrame] | None = None
    ) -> None:
        self.spark = sources.spark
        self.sources = sources
        self._upstream = stored or self.table
        self._standalone = {
            table: memoize_action(partial(plan, sources))
            for table, plan in _STANDALONE_PLANS.items()
        }
        self.lookups = fact.FactLookups(
            payment_methods=lambda: self._upstream(model.DIM_PAYMENT_METHOD),
            costs=memoize_action(lambda: fact.product_costs(sources).materialized()),
        )

    def table(self, table: Table, *columns: str) -> DataFrame:
        columns = columns or tuple(table.columns)
        if table == model.FACT_ONLINE_SALES:
            df = self.sales_lines(*columns)
        elif table == model.DIM_CUSTOMER:
            df = self._customers(columns)
        elif table == model.DIM_PRODUCT and set(columns) <= {
            "product_key",
            "product_code",
            "product_name",
        }:
            df = dimensions.product_names(self.sources)
        else:
            df = self._standalone[table]()
        return table.typed(df, *columns)

    def offered(self, table: Table, *columns: str) -> DataFrame:
        if table != model.FACT_ONLINE_SALES:
            return self.table(table, *columns)
        columns = columns or tuple(table.columns)
        df = self.sales_lines(*columns, OVERFLOWS_COLUMN)
        return df.withColumns(
            {name: col(name).cast(table[name].stored_type) for name in columns}
        )

    def key_mix(self, key: str) -> DataFrame | None:
        if key not in _SOURCE_COLUMN_BY_KEY:
            return None
        table, column = _SOURCE_COLUMN_BY_KEY[key]
        return self.sources[table].selectExpr(f"{column} as {key}")

    def sales_lines(self, *columns: str) -> DataFrame:
        """Return fact rows with any combination of fact columns and their underlying source columns."""
        return fact.sales_lines(self.sources, self.lookups, columns)

    def costed_fact_with(
        self, columns: Sequence[str], dimension_dfs: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Return fact `columns` with attributes from `dimension_dfs`, keyed by `customer_key` or `product_key`.

        To reuse the fact table's own shuffles, customers are joined to the order headers before the join to
        order lines, and products are joined to the cost timeline.
        """
        lookups = replace(self.lookups, customers=dimension_dfs.get("customer_key"))
        if "product_key" in dimension_dfs:
            products = dimension_dfs["product_key"].withColumnRenamed(
                "product_key", "product_id"
            )
            lookups = replace(
                lookups,
                costs=lambda: self.lookups.costs()
                .with_attributes(products)
                .materialized(),
            )
        attributes = [
            name
            for key, df in dimension_dfs.items()
            for name in df.columns
            if name != key
        ]
        cast_columns = [
            col(name).cast(model.FACT_ONLINE_SALES[name].stored_type)
            for name in columns
        ]
        return fact.sales_lines(self.sources, lookups, [*columns, *attributes]).select(
            *cast_columns, *attributes
        )

    def _customers(self, columns: Sequence[str]) -> DataFrame:
        customers = geography.get_customer_accounts(self.sources)
        if "first_name" in columns or "last_name" in columns:
            customers = geography.with_customer_names(customers, self.sources)
        if "geography_key" in columns:
            customers = geography.with_primary_address(
                customers, self.sources, self._upstream(model.DIM_GEOGRAPHY)
            )
        return customers


def get_parent_keys(star: StarSchema, table: Table) -> dict[str, DataFrame]:
    """Return the referenced primary key values for each of a table's foreign key columns."""
    return {
        column: star.table(parent, *parent.key)
        for column, parent in table.foreign_keys.items()
    }


def join_fact_to_dimensions(
    star: StarSchema, *columns: str, **attributes: Sequence[str]
) -> DataFrame:
    """Return fact `columns` joined to dimension attributes. `attributes` maps each foreign key to attribute names."""
    columns = tuple(dict.fromkeys([*columns, *attributes]))
    dimension_loaders = [
        partial(_get_dimension_for_key, star, key, names)
        for key, names in attributes.items()
    ]
    prejoined_dimensions = {}
    if isinstance(star, SourceStarSchema) and "product_cost" in columns:
        _, *dimension_dfs = run_in_parallel(
            star.spark, [star.lookups.costs, *dimension_loaders]
        )
        large_dimensions = {
            key: df
            for key, df in zip(attributes, dimension_dfs)
            if not fits_broadcast(df)
        }
        prejoined_dimensions = {
            key: df
            for key, df in large_dimensions.items()
            if key in _SOURCE_COLUMN_BY_KEY
        }
        fact_df = star.costed_fact_with(columns, prejoined_dimensions)
    else:
        load_fact = partial(star.table, model.FACT_ONLINE_SALES, *columns)
        fact_df, *dimension_dfs = run_in_parallel(
            star.spark, [load_fact, *dimension_loaders]
        )
    for key, dimension_df in zip(attributes, dimension_dfs):
        if key not in prejoined_dimensions:
            fact_df = skew_aware_join(
                fact_df, dimension_df, key, skewed_like=star.key_mix(key)
            )
    return fact_df


def with_attributes(
    df: DataFrame, star: StarSchema, key: str, *attributes: str
) -> DataFrame:
    """Add attributes from the dimension referenced by the foreign key `key`, without dropping or duplicating rows.

    If the dimension is too large to broadcast, hot keys, such as null or a large city, are detected and salted.
    """
    dimension_df = _get_dimension_for_key(star, key, attributes)
    if not fits_broadcast(dimension_df):
        df = materialize(df)
    return skew_aware_join(df, dimension_df, key, skewed_like=df)


def _get_dimension_for_key(
    star: StarSchema, key: str, attributes: Sequence[str]
) -> DataFrame:
    table = next(
        table.foreign_keys[key] for table in model.TABLES if key in table.foreign_keys
    )
    dimension_df = star.table(table, *table.key, *attributes).toDF(key, *attributes)
    # The planner greatly overestimates join output size. Materializing the dimension gives accurate size statistics.
    return dimension_df if fits_broadcast(dimension_df) else materialize(dimension_df)
