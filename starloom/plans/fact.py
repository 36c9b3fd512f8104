"""The online sales fact table, with one row per online order line.

Lines are shuffled at most twice: once by order, for the header join, line numbering and freight allocation,
and once by product for the cost lookup, unless the product's costs are broadcast.
Cards and payment methods are joined to the headers, which have several times fewer rows than the lines.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline_outer,
    isnull,
    lit,
    rint,
    struct,
    when,
)

from starloom.functions.dates import date_key
from starloom.functions.money import to_double_or_zero, with_money_columns
from starloom.operators.allocation import allocate
from starloom.operators.compare import union_all
from starloom.operators.constraints import OVERFLOWS_COLUMN
from starloom.operators.intervals import Timeline, flatten_versions
from starloom.operators.lookups import (
    lookup_max_surrogate_key,
    skew_aware_join,
    profiling,
)
from starloom.operators.skew import (
    find_hot_keys,
    repartition_by_row_count,
    split_by_hot_keys,
)
from starloom.plans.dimensions import NO_CARD_NAME, channel_key
from starloom.plans.model import FACT_ONLINE_SALES
from starloom.runtime.scratch import materialize
from starloom.runtime.session import run_in_parallel
from starloom.sources.schemas import (
    AMOUNT_TYPE,
    HEADER_STATE_COLUMNS,
    LINE_STATE_COLUMNS,
)
from starloom.sources.tables import Sources

# Columns that require a join or a window. That step is skipped if no column in its set is requested.
_CARD_COLUMNS = {"card_type", "payment_method_key"}
_PER_ORDER_COLUMNS = {"order_line_number", "delivery_cost"}
_COST_COLUMNS = {"product_cost", "effective_cost", "cost_source", "has_history"}

# These are populated for every line, so a null can only mean that the amount overflowed its type.
_AMOUNT_COLUMNS = (
    "catalog_price",
    "discount_amount",
    "transaction_price",
    "delivery_cost",
    "product_cost",
)

_LINE_ID_COLUMNS = ("sales_order_detail_id",)


@dataclass(frozen=True)
class FactLookups:
    """Lazy providers of the fact's payment keys and costs. Each is called only if a requested column needs it.

    `customers` holds additional columns keyed by `customer_key`, which are looked up once per order.
    """

    payment_methods: Callable[[], DataFrame]
    costs: Callable[[], Timeline]
    customers: DataFrame | None = None

    def prepared(self) -> "FactLookups":
        """Evaluate the lookups eagerly instead of on first use."""
        self.payment_methods()
        self.costs()
        return self


def cost_versions(sources: Sources) -> Timeline:
    """Return each product's cost history as non-overlapping periods."""
    return flatten_versions(
        sources["product_cost_history"],
        "product_id",
        "start_date",
        "end_date",
        "standard_cost",
    )


def product_costs(sources: Sources) -> Timeline:
    """Return the cost history together with `current_cost`, the fallback for gaps in that history."""
    current_costs_df = sources["product"].selectExpr(
        "product_id", "standard_cost as current_cost"
    )
    return cost_versions(sources).with_attributes(current_costs_df)


def exact_lines_total() -> Column:
    """Aggregate source lines into an unrounded `lines_total`, treating nulls as 0."""
    return expr("cast(sum(coalesce(line_total, 0)) as decimal(38,6)) as lines_total")


def order_totals(sources: Sources) -> DataFrame:
    """Return `line_count` and `lines_total` for every order that has lines, across both channels."""
    lines_df = sources["sales_order_detail"]
    return lines_df.groupBy("sales_order_id").agg(
        count("*").alias("line_count"), exact_lines_total()
    )


def sales_lines(
    sources: Sources, lookups: FactLookups, columns: Sequence[str] = ()
) -> DataFrame:
    """Build online order lines with the given `columns`, which default to the fact table's columns.

    Callers can also request any line or header column, `card_type`, and the unrounded `effective_cost`
    with its `cost_source` and `has_history`.

    An amount that overflows its type fails the job, as can happen when line totals nearly cancel out. If
    `OVERFLOWS_COLUMN` is requested, such amounts are null instead and their names are listed in that column.
    """
    columns = columns or FACT_ONLINE_SALES.columns
    requested_columns = set(columns)
    headers_df = sources.online_orders().select(*HEADER_STATE_COLUMNS)
    details_df = sources["sales_order_detail"].select(*LINE_STATE_COLUMNS)
    payment_methods_df, costs, large_order_ids_df = run_in_parallel(
        sources.spark,
        [
            lambda: (
                lookups.payment_methods()
                if "payment_method_key" in requested_columns
                else None
            ),
            lambda: lookups.costs() if requested_columns & _COST_COLUMNS else None,
            lambda: (
                _find_large_orders(details_df)
                if requested_columns & _PER_ORDER_COLUMNS
                else None
            ),
        ],
    )
    orders_df = headers_df
    if requested_columns & _CARD_COLUMNS:
        orders_df = skew_aware_join(
            orders_df, sources["credit_card"], "credit_card_id", skewed_like=headers_df
        )
        orders_df = orders_df.fillna({"card_type": NO_CARD_NAME})
    if payment_methods_df is not None:
        orders_df = with_payment_method(orders_df, payment_methods_df)
    orders_df = with_order_keys(
        orders_df.withColumnRenamed("sales_order_number", "order_key")
    )
    if lookups.customers is not None:
        # Collect to one row per key, so that duplicate customers can't affect line numbering or freight allocation.
        customer_records = collect_list(
            struct(*lookups.customers.drop("customer_key").columns)
        ).alias("_customers")
        grouped_customers_df = lookups.customers.groupBy("customer_key").agg(
            customer_records
        )
        orders_df = skew_aware_join(
            orders_df,
            grouped_customers_df,
            "customer_key",
            skewed_like=with_order_keys(headers_df),
        )

    if large_order_ids_df is None:
        lines_df = _join_orders(details_df, orders_df, requested_columns, huge=False)
    else:
        regular_df, hot_df = split_by_hot_keys(
            details_df, "sales_order_id", large_order_ids_df
        )
        large_orders_df = materialize(
            orders_df.join(large_order_ids_df, "sales_order_id", "left_semi")
        )
        joined_dfs = _join_orders(
            regular_df, orders_df, requested_columns, huge=False
        ), _join_orders(hot_df, large_orders_df, requested_columns, huge=True)
        lines_df = union_all(joined_dfs)
    if costs is not None:
        lines_df = _with_cost(
            costs.join_to(
                lines_df, "order_date", skewed_like=details_df, salt_by=_LINE_ID_COLUMNS
            )
        )
    if lookups.customers is not None:
        lines_df = lines_df.select("*", inline_outer("_customers"))
    if OVERFLOWS_COLUMN not in requested_columns:
        return with_overflow_checks(lines_df).select(*columns)
    overflow_names = [
        when(isnull(name), name)
        for name in _AMOUNT_COLUMNS
        if name in requested_columns
    ]
    return lines_df.withColumn(
        OVERFLOWS_COLUMN, array_compact(array(*overflow_names).cast("array<string>"))
    ).select(*columns)


def with_overflow_checks(lines_df: DataFrame) -> DataFrame:
    """Add checks that raise an error identifying the order when an overflowed amount is read."""
    amount_columns = [name for name in _AMOUNT_COLUMNS if name in lines_df.columns]
    error_template = (
        "raise_error(concat_ws(' ', '{} is beyond its type in order', order_key))"
    )
    return lines_df.withColumns(
        {
            name: expr(f"coalesce({name}, {error_template.format(name)})")
            for name in amount_columns
        }
    )


def few_sales_lines(
    sources: Sources, lookups: FactLookups, columns: Sequence[str] = ()
) -> DataFrame:
    """Build `sales_lines` from sources filtered to a small set of complete orders, as in an incremental load.

    Headers and lines are read several times, so they should be materialized. Cards and costs are filtered to the
    rows that these orders reference, and only those rows are shuffled.
    """
    headers_df = sources.online_orders()
    details_df = sources["sales_order_detail"]
    cards_df = sources["credit_card"].join(
        headers_df.select("credit_card_id").distinct(), "credit_card_id", "left_semi"
    )
    filtered_sources = sources.replacing(credit_card=cards_df)
    return sales_lines(
        filtered_sources,
        replace(lookups, costs=lambda: lookups.costs().only_keys_of(details_df)),
        columns,
    )


def _find_large_orders(details_df: DataFrame) -> DataFrame | None:
    """Find hot order IDs. The same scan profiles product skew, so that product joins need no extra scan."""
    with profiling(details_df, "product_id") as observed_df:
        return find_hot_keys(observed_df, "sales_order_id")


def _join_orders(
    details_df: DataFrame, orders_df: DataFrame, requested_columns: set[str], huge: bool
) -> DataFrame:
    """Join lines to their orders and add prices, plus line numbers and allocated freight if requested."""
    if requested_columns & _PER_ORDER_COLUMNS and not huge:
        # There are no hot orders here. The window needs a shuffle by order anyway, so the join reuses that shuffle.
        lines_df = repartition_by_row_count(
            details_df, details_df.count(), "sales_order_id"
        )
        lines_df = lines_df.join(orders_df.hint("merge"), "sales_order_id")
    else:
        lines_df = skew_aware_join(
            details_df,
            orders_df,
            "sales_order_id",
            "inner",
            skewed_like=details_df,
            salt_by=_LINE_ID_COLUMNS,
        )
    # Compute prices before the window and costs after it. In a single codegen stage, the generated method would
    # exceed the JVM's size limit for compilation.
    lines_df = with_prices(lines_df)
    if requested_columns & _PER_ORDER_COLUMNS:
        lines_df = with_delivery_cost(
            lines_df, "sales_order_id", "sales_order_detail_id", huge
        )
    return lines_df


def with_payment_method(
    orders_df: DataFrame, dim_payment_method: DataFrame
) -> DataFrame:
    """Add `payment_method_key` by exact match on raw `card_type`. Null or empty means no card; unknown types get null."""
    method_name = coalesce(expr("nullif(card_type, '')"), lit(NO_CARD_NAME))
    with_name_df = orders_df.withColumn("payment_method_name", method_name)
    return lookup_max_surrogate_key(
        with_name_df,
        dim_payment_method,
        ["payment_method_name"],
        "payment_method_key",
        with_name_df,
    )


def with_delivery_cost(
    lines_df: DataFrame, order: str, sort_column: str, huge: bool
) -> DataFrame:
    """Number each order's lines by `sort_column`, and allocate its freight in proportion to line total."""
    allocated_df = allocate(
        lines_df,
        order,
        sort_column,
        to_double_or_zero("freight"),
        to_double_or_zero("line_total"),
        huge,
    )
    return allocated_df.withColumns(
        {"order_line_number": col("position"), "delivery_cost": col("share")}
    )


def with_order_keys(orders_df: DataFrame) -> DataFrame:
    """Add the order-level dimension keys. Source IDs are copied even if they have no matching dimension row."""
    return orders_df.withColumns(
        {
            "customer_key": col("customer_id"),
            "sales_territory_key": col("territory_id"),
            "channel_key": channel_key(),
            "delivery_method_key": col("ship_method_id"),
            "order_date_key": date_key("order_date"),
            "ship_date_key": date_key("ship_date"),
        }
    )


def with_prices(lines_df: DataFrame) -> DataFrame:
    """Add each line's product key, quantity, discount and prices. Prices are per unit and rounded independently."""
    price = to_double_or_zero("unit_price")
    discount = to_double_or_zero("unit_price_discount")
    line_columns = {
        "product_key": col("product_id"),
        "quantity": col("order_qty"),
        "discount_pctg": rint(discount * 100).cast("smallint"),
    }
    price_columns = {
        "catalog_price": price,
        "discount_amount": price * discount,
        "transaction_price": price * (1 - discount),
    }
    return with_money_columns(lines_df.withColumns(line_columns), price_columns)


def _with_cost(lines_df: DataFrame) -> DataFrame:
    """Add the cost effective on the order date, falling back to the product's current cost and then to 0."""
    cost_source = when(col("standard_cost").isNotNull(), "history").when(
        col("current_cost").isNotNull(), "product"
    )
    with_cost_df = lines_df.withColumns(
        {
            "effective_cost": expr(
                f"cast(coalesce(standard_cost, current_cost, 0) as {AMOUNT_TYPE})"
            ),
            "cost_source": cost_source.otherwise("none"),
            "has_history": col("in_force").isNotNull(),
        }
    )
    return with_money_columns(
        with_cost_df, {"product_cost": to_double_or_zero("effective_cost")}
    )
