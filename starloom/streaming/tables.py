"""Streaming jobs that maintain the fact table, the product dimension and the daily sales aggregate.

The tables in `sources` are treated as static. Restart a job to pick up a newer source snapshot.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.incremental.orders import FACT_TABLE, TRACKED_FACT_COLUMNS, OrderSync
from starloom.incremental.products import stage_product_upsert
from starloom.incremental.totals import merge_totals, daily_sales
from starloom.plans.fact import few_sales_lines
from starloom.plans.model import DIM_PRODUCT
from starloom.plans.star import SourceStarSchema
from starloom.runtime.scratch import materialize
from starloom.sources.schemas import HEADER_STATE_COLUMNS, LINE_STATE_COLUMNS
from starloom.sources.tables import Sources
from starloom.streaming.runner import start_job
from starloom.warehouse.refresh import build_fact_lookups, stored_or_loaded
from starloom.warehouse.store import Snapshot, build_range_index
from starloom.warehouse.tables import Warehouse

RECEIVED_LINES = "received_order_lines"
DAILY_SALES = "daily_sales"


def load_fact_from_lines(
    lines: DataFrame, sources: Sources, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Load the fact table from a stream of order lines, assuming each line is delivered exactly once.

    An order's lines can arrive arbitrarily far apart, so all received lines are persisted, and each batch fully
    rebuilds the affected orders, including their line numbers and freight allocation.
    """
    lookups = build_fact_lookups(sources, warehouse).prepared()
    find_headers = build_range_index(
        sources.online_orders().select(*HEADER_STATE_COLUMNS), "sales_order_id"
    )

    def rebuild_orders(batch_df: DataFrame) -> list[Snapshot]:
        new_lines_df = batch_df.select(*LINE_STATE_COLUMNS)
        lines_snapshot = warehouse.stage_merge(
            RECEIVED_LINES, new_lines_df, "sales_order_id", "sales_order_detail_id"
        )
        affected_orders_df = materialize(batch_df.select("sales_order_id").distinct())
        headers_df = materialize(find_headers(affected_orders_df))
        details_df = materialize(warehouse.scan(lines_snapshot, affected_orders_df))
        batch_sources = sources.replacing(
            sales_order_header=headers_df, sales_order_detail=details_df
        )
        fact_df = few_sales_lines(batch_sources, lookups, TRACKED_FACT_COLUMNS)
        return [
            lines_snapshot,
            warehouse.stage_merge(
                FACT_TABLE, fact_df, "sales_order_id", replaced=affected_orders_df
            ),
        ]

    return start_job("fact_from_lines", lines, warehouse, rebuild_orders, every)


def follow_order_changes(
    changes: DataFrame, sources: Sources, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Apply a stream of order CDC events to the fact table and any other tracked tables."""
    sync = OrderSync(sources, warehouse).track(FACT_TABLE)
    sync.lookups.prepared()
    return start_job("order_changes", changes, warehouse, sync.stage, every)


def upsert_products(
    lines: DataFrame, sources: Sources, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Validate a stream of raw product update lines and upsert them into the stored product dimension."""
    stored_or_loaded(sources, warehouse, DIM_PRODUCT)
    find_products = build_range_index(
        sources["product"].select("product_id", "modified_date"), "product_id"
    )
    upsert_batch = partial(
        stage_product_upsert, sources, warehouse, find_products=find_products
    )
    return start_job("product_upsert", lines, warehouse, upsert_batch, every)


def sum_daily_sales(
    lines: DataFrame, sources: Sources, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Aggregate line count, units and revenue by order date and category. Late lines count toward their order date.

    The totals are additive, so each batch is added to the stored totals. Unlike a stateful aggregation, this
    keeps adaptive query execution enabled for the joins, which can be heavily skewed toward one product.
    """
    find_headers = build_range_index(
        sources.online_orders().select(*HEADER_STATE_COLUMNS), "sales_order_id"
    )
    categories_df = materialize(
        SourceStarSchema(sources).table(DIM_PRODUCT, "product_key", "category_key")
    )
    find_categories = build_range_index(categories_df, "product_key")

    def update_totals(batch_df: DataFrame) -> list[Snapshot]:
        headers_df = find_headers(batch_df.select("sales_order_id").distinct())
        batch_categories_df = find_categories(
            batch_df.selectExpr("product_id as product_key").distinct()
        )
        totals_df = daily_sales(
            sources.replacing(
                sales_order_header=headers_df, sales_order_detail=batch_df
            ),
            batch_categories_df,
        )
        if DAILY_SALES in warehouse:
            totals_df = merge_totals(warehouse.read(DAILY_SALES), totals_df)
        return [warehouse.stage(DAILY_SALES, totals_df)]

    return start_job("daily_sales", lines, warehouse, update_totals, every)
