"""Source-to-warehouse reconciliation of row counts, keys, order totals, freight and revenue."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from starloom.functions.dates import month_key_from_date_key
from starloom.functions.money import sum_money, total_revenue
from starloom.operators.compare import count_rows, union_with_label
from starloom.operators.lookups import skew_aware_join, top_per_key
from starloom.plans import model
from starloom.plans.fact import exact_lines_total, order_totals
from starloom.plans.star import SourceStarSchema
from starloom.runtime.scratch import materialize
from starloom.runtime.session import run_in_parallel
from starloom.sources.tables import Sources
from starloom.warehouse.tables import open_star_schema

# Source ID columns whose values should all exist in a dimension, and the limit on missing IDs listed per table.
DIMENSION_IDS = (
    ("product", "product_id", model.DIM_PRODUCT),
    ("product_cost_history", "product_id", model.DIM_PRODUCT),
    ("sales_order_detail", "product_id", model.DIM_PRODUCT),
    ("sales_order_header", "customer_id", model.DIM_CUSTOMER),
)
MAX_MISSING_IDS_SHOWN = 10


def reconcile_counts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare source and warehouse row counts to detect rows dropped or duplicated by joins."""
    sources = Sources(spark, source_dir)
    star = open_star_schema(spark, source_dir, warehouse_dir)
    lines = sources["sales_order_detail"].select(
        "sales_order_id", "sales_order_detail_id"
    )
    store_orders = (
        sources["sales_order_header"]
        .where("online_order_flag = false")
        .select("sales_order_id")
    )
    source_dfs = {
        model.DIM_PRODUCT: sources["product"],
        model.DIM_CUSTOMER: sources["sales_customer"],
        model.DIM_SALES_TERRITORY: sources.members("sales_territory"),
        model.DIM_DELIVERY_METHOD: sources.members("ship_method"),
        model.DIM_GEOGRAPHY: sources["postal_address"]
        .select("city", "state_province_id")
        .distinct(),
        model.FACT_ONLINE_SALES: skew_aware_join(
            lines, store_orders, "sales_order_id", "left_anti", skewed_like=lines
        ),
    }
    # Request all columns so that a table derived from the sources runs all of its joins.
    target_dfs = run_in_parallel(
        spark, [partial(star.table, table) for table in source_dfs]
    )
    source_counts = count_rows(
        {table.name: df for table, df in source_dfs.items()}, "source_rows"
    )
    target_counts = count_rows(
        {table.name: df for table, df in zip(source_dfs, target_dfs)}, "target_rows"
    )
    return source_counts.join(target_counts, "table_name").selectExpr(
        "*",
        "target_rows - source_rows as row_difference",
        "target_rows = source_rows as is_equal",
    )


def missing_keys_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List each source table's lowest IDs that are missing from their dimension, with the total number missing."""
    sources = Sources(spark, source_dir)
    star = open_star_schema(spark, source_dir, warehouse_dir)
    missing_by_table = {}
    for table, column, dimension in DIMENSION_IDS:
        source_ids = (
            sources[table]
            .groupBy(col(column).alias("missing_id"))
            .agg(count("*").alias("source_rows"))
        )
        dimension_keys = star.table(dimension, *dimension.key).toDF("missing_id")
        missing_by_table[table] = source_ids.where("missing_id is not null").join(
            dimension_keys, "missing_id", "left_anti"
        )
    missing_ids = materialize(union_with_label(missing_by_table, "source_table"))
    lowest_ids = top_per_key(
        missing_ids, ["source_table"], ["missing_id"], MAX_MISSING_IDS_SHOWN, "rank"
    ).drop("rank")
    return lowest_ids.join(
        missing_ids.groupBy("source_table").agg(count("*").alias("missing_total")),
        "source_table",
    )


def order_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """List orders with no header, no lines, a null subtotal, or a subtotal more than a cent off the sum of lines."""
    sources = Sources(spark, source_dir)
    headers = sources["sales_order_header"].selectExpr(
        "sales_order_id", "sub_total", "true as has_header"
    )
    finding_expr = """case
        when has_header is null then 'no_header'
        when line_count is null then 'no_lines'
        when sub_total is null then 'no_subtotal'
        when abs(sub_total - lines_total) > 0.01 then 'mismatch'
    end as finding"""
    orders = headers.join(order_totals(sources), "sales_order_id", "full").selectExpr(
        "sales_order_id",
        finding_expr,
        "coalesce(line_count, 0) as line_count",
        "coalesce(lines_total, 0) as lines_total",
        "sub_total",
    )
    return orders.where("finding is not null")


def freight_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """List online orders whose allocated delivery costs differ from the header's freight by a cent or more.

    The reported cause is either per-line rounding or an order with no positive total, in which case every line
    is allocated the full freight.
    """
    star = SourceStarSchema(Sources(spark, source_dir))
    lines = star.sales_lines(
        "sales_order_id", "order_key", "freight", "line_total", "delivery_cost"
    )
    # Including sales_order_id in the grouping reuses the partitioning from the freight allocation.
    orders = lines.groupBy(
        "sales_order_id", "order_key", expr("coalesce(freight, 0) as freight")
    ).agg(
        count("*").alias("line_count"),
        sum_money("delivery_cost").alias("allocated"),
        exact_lines_total(),
    )
    return orders.selectExpr(
        "order_key",
        "line_count",
        "freight",
        "allocated",
        "cast(coalesce(allocated, 0) - freight as decimal(38,4)) as difference",
        "if(lines_total > 0, 'rounding', 'no_positive_total') as cause",
    ).where("abs(difference) >= 0.01")


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile monthly revenue computed from rounded unit prices against the source line totals."""
    lines = SourceStarSchema(Sources(spark, source_dir)).sales_lines(
        "order_date_key",
        "quantity",
        "catalog_price",
        "discount_amount",
        "transaction_price",
        "line_total",
    )
    monthly_totals = lines.groupBy(
        month_key_from_date_key("order_date_key").alias("order_month")
    ).agg(
        count("*").alias("line_count"),
        total_revenue(),
        exact_lines_total(),
        expr("count_if(line_total is null) as lines_without_total"),
        expr(
            "count_if(catalog_price - discount_amount != transaction_price) as cent_mismatches"
        ),
    )
    return monthly_totals.selectExpr(
        "order_month",
        "line_count",
        "revenue as fact_revenue",
        "lines_total as source_total",
        "cast(revenue - lines_total as decimal(38,6)) as difference",
        "lines_without_total",
        "cent_mismatches",
    )
