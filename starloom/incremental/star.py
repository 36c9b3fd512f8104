"""Incrementally refresh the stored star schema from both change feeds, with the same result as a full refresh."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from starloom.incremental.orders import COST_OVERRIDES_TABLE, FACT_TABLE, OrderSync
from starloom.incremental.products import (
    LATEST_UPDATES_TABLE,
    filter_applicable_updates,
    stage_product_upsert,
)
from starloom.incremental.replicas import (
    HEADER_REPLICA,
    LINE_REPLICA,
    sources_with_replicas,
    filter_active_rows,
)
from starloom.operators.compare import compare_rows, diff_by_key, union_with_label
from starloom.operators.lookups import filter_by_keys
from starloom.operators.merge import upsert
from starloom.operators.sieve import split_by_bloom_filter
from starloom.plans.fact import FactLookups, sales_lines
from starloom.plans.model import DIM_DATE, DIM_ORDER_CHANNEL, DIMENSIONS, TABLES, Table
from starloom.plans.star import SourceStarSchema
from starloom.runtime.scratch import materialize
from starloom.runtime.session import run_in_parallel
from starloom.sources.tables import Sources
from starloom.warehouse.refresh import refresh
from starloom.warehouse.store import Snapshot
from starloom.warehouse.tables import Warehouse


def warehouse_incremental_refresh(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the order changes and product files to the star schema, and count each table's changed rows.

    Tables that aren't loaded yet are first loaded from the sources.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    if missing_tables := [
        table for table in DIMENSIONS if not warehouse.is_loaded(table)
    ]:
        refresh(sources, warehouse, missing_tables)
    OrderSync(sources, warehouse).track(FACT_TABLE)
    snapshots_before = warehouse.snapshots()
    affected_orders = apply_change_feeds(
        sources, warehouse, sources["order_changes"], sources["product_csv"]
    )
    snapshots_after = warehouse.snapshots()

    def count_changed_rows(table: Table) -> DataFrame:
        old = snapshots_before[table.name]
        new = snapshots_after[table.name]
        versions, key = [
            warehouse.scan_unshared(old, new),
            warehouse.scan_unshared(new, old),
        ], table.key
        if table.name == FACT_TABLE:
            # Bloom filter false positives are harmless: those orders pass on both sides with identical rows.
            versions, key = [
                split_by_bloom_filter(df, affected_orders)[0] for df in versions
            ], ("sales_order_id", "order_line_number")
        diff_df = diff_by_key(*versions, key)
        diff_types = ("added", "removed", "changed")
        return diff_df.agg(
            *(
                count_if(col("diff_type") == diff_type).alias(f"rows_{diff_type}")
                for diff_type in diff_types
            )
        )

    change_counts = union_with_label(
        {table.name: count_changed_rows(table) for table in TABLES}, "table_name"
    )
    return change_counts.join(warehouse.status().drop("schema_name"), "table_name")


def apply_change_feeds(
    sources: Sources,
    warehouse: Warehouse,
    order_changes: DataFrame,
    product_lines: DataFrame,
) -> DataFrame:
    """Update the fact table and the product, date and channel dimensions in a single idempotent commit.

    An order is recomputed only if a change affects it, or if one of its lines falls back to the current cost of a
    product whose cost has changed. Invalid changes and rejected product lines are quarantined.

    Returns the ids of the recomputed orders. The fact rows of all other orders are unchanged.
    """
    sync = OrderSync(sources, warehouse).track(FACT_TABLE)
    staged = {
        snapshot.table: snapshot
        for snapshot in stage_product_upsert(sources, warehouse, product_lines)
    }

    costs = filter_applicable_updates(
        sources["product"], warehouse.scan(staged[LATEST_UPDATES_TABLE])
    )
    costs = costs.select("product_id", "standard_cost")
    overrides = warehouse.read(COST_OVERRIDES_TABLE)
    effective_costs = upsert(
        sources["product"].select(*costs.columns),
        overrides,
        overrides.select("product_id"),
    )
    changed_costs = materialize(costs.subtract(effective_costs))
    staged[COST_OVERRIDES_TABLE] = warehouse.stage_merge(
        COST_OVERRIDES_TABLE, changed_costs, "product_id"
    )
    sync.use_costs(warehouse.scan(staged[COST_OVERRIDES_TABLE]))
    orders_to_recost = _find_orders_using_current_cost(
        sources, warehouse, sync.lookups, changed_costs.select("product_id")
    )
    affected_orders = sync.touched_by(order_changes, orders_to_recost)
    staged |= {
        snapshot.table: snapshot
        for snapshot in sync.stage(order_changes, touched=affected_orders)
    }

    star = SourceStarSchema(
        sources.replacing(
            sales_order_header=filter_active_rows(
                warehouse.scan(staged[HEADER_REPLICA.name])
            )
        )
    )
    dimension_tasks = [
        partial(_stage_if_changed, warehouse, star, table)
        for table in (DIM_DATE, DIM_ORDER_CHANNEL)
    ]
    warehouse.commit(
        *filter(None, run_in_parallel(sources.spark, dimension_tasks)), *staged.values()
    )
    return affected_orders


def _find_orders_using_current_cost(
    sources: Sources, warehouse: Warehouse, lookups: FactLookups, products: DataFrame
) -> DataFrame:
    """Return the stored online orders that contain one of `products` on a date its cost history doesn't cover."""
    lines = filter_by_keys(warehouse.read(LINE_REPLICA.name), products)
    headers = warehouse.read(
        HEADER_REPLICA.name,
        among=materialize(lines.select("sales_order_id").distinct()),
    )
    filtered_lookups = replace(
        lookups, costs=lambda: lookups.costs().only_keys_of(products)
    )
    costed_lines = sales_lines(
        sources_with_replicas(sources, headers, lines),
        filtered_lookups,
        ["sales_order_id", "cost_source"],
    )
    return costed_lines.where("cost_source != 'history'").select("sales_order_id")


def _stage_if_changed(
    warehouse: Warehouse, star: SourceStarSchema, table: Table
) -> Snapshot | None:
    df = materialize(star.table(table))
    comparison = compare_rows(df, warehouse.table(table)).first()
    return (
        warehouse.stage(table.name, df)
        if comparison.only_in_first or comparison.only_in_second
        else None
    )
