"""Ingest the daily product update files as typed rows, dimension upserts and SCD Type 2 history."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from starloom.operators.lookups import last_per_key
from starloom.operators.ordered import lead_value, lag_value, scan_groups, sum_before
from starloom.operators.skew import find_hot_keys
from starloom.plans.dimensions import products
from starloom.plans.model import DIM_PRODUCT
from starloom.runtime.scratch import materialize
from starloom.runtime.session import run_in_parallel
from starloom.sources.product_feed import FEED_COLUMNS, parse_product_lines
from starloom.sources.tables import Sources
from starloom.warehouse.refresh import stored_or_loaded
from starloom.warehouse.store import Snapshot
from starloom.warehouse.tables import Warehouse

UPDATES_TABLE = "product_updates"
QUARANTINE = "product_updates_quarantine"
LATEST_UPDATES_TABLE = "newest_product_updates"
HISTORY_TABLE = "dim_product_history"

# A change to any of these columns creates a new product version.
VERSIONED_COLUMNS = ("product_code", "product_name", "subcategory_key")


def product_csv_ingest(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store valid update lines as typed rows, quarantine malformed ones, and return the stored rows of both."""
    warehouse = _ingest_updates(
        Sources(spark, source_dir), Warehouse.at(spark, warehouse_dir)
    )
    rejected_df = warehouse.read(QUARANTINE).select("line_id", "reject_reason")
    return warehouse.read(UPDATES_TABLE).unionByName(
        rejected_df, allowMissingColumns=True
    )


def dim_product_upsert(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the update lines into the stored product dimension, and return it with this run's `merge_action`."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    row_struct = struct(*DIM_PRODUCT.columns)
    before_df = stored_or_loaded(sources, warehouse, DIM_PRODUCT).select(
        "product_key", row_struct.alias("before")
    )
    warehouse.commit(*stage_product_upsert(sources, warehouse, sources["product_csv"]))
    merge_action = (
        when(isnull("before"), "inserted")
        .when(col("before") != row_struct, "updated")
        .otherwise("unchanged")
    )
    joined_df = warehouse.table(DIM_PRODUCT).join(before_df, "product_key", "left")
    return joined_df.select(*DIM_PRODUCT.columns, merge_action.alias("merge_action"))


def stage_product_upsert(
    sources: Sources,
    warehouse: Warehouse,
    lines: DataFrame,
    find_products: Callable[..., DataFrame] | None = None,
) -> list[Snapshot]:
    """Stage the valid updates, quarantine, latest updates and product dimension for a batch of raw lines.

    Each product in the batch gets its latest update across all batches, ordered by `modified_date` and then
    `line_id`, unless the source row is at least as recent. Stale or duplicate lines therefore have no effect.
    `find_products` looks up source rows by id, so a stream can avoid a full table scan in every micro-batch.
    """
    parsed_df = materialize(parse_product_lines(lines))
    updates = _filter_valid_updates(parsed_df)
    product_ids = updates.select("product_id").distinct()
    if LATEST_UPDATES_TABLE in warehouse:
        updates = updates.unionByName(
            warehouse.read(LATEST_UPDATES_TABLE, among=product_ids)
        )
    latest_updates = materialize(
        last_per_key(updates, ["product_id"], ["modified_date", "line_id"])
    )
    applicable_updates = filter_applicable_updates(
        find_products(product_ids) if find_products else sources["product"],
        latest_updates,
    )
    dimension_df = materialize(
        DIM_PRODUCT.typed(products(sources.replacing(product=applicable_updates)))
    )
    merge_tasks = [
        partial(
            warehouse.stage_merge, LATEST_UPDATES_TABLE, latest_updates, "product_id"
        ),
        partial(warehouse.stage_merge, DIM_PRODUCT.name, dimension_df, "product_key"),
    ]
    return [
        *_stage_parsed_updates(warehouse, parsed_df),
        *run_in_parallel(warehouse.spark, merge_tasks),
    ]


def filter_applicable_updates(
    source_products: DataFrame, latest_updates: DataFrame
) -> DataFrame:
    """Return the updates that are newer than the matching source row or have no matching source row."""
    source_timestamps = source_products.selectExpr(
        "product_id", "modified_date as known_as_of"
    )
    return latest_updates.join(source_timestamps, "product_id", "left").where(
        "known_as_of is null or modified_date > known_as_of"
    )


def dim_product_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store and return the SCD Type 2 history of each product's code, name and subcategory."""
    sources = Sources(spark, source_dir)
    warehouse = _ingest_updates(sources, Warehouse.at(spark, warehouse_dir))
    warehouse.commit(
        warehouse.stage(
            HISTORY_TABLE, build_product_history(sources, warehouse.read(UPDATES_TABLE))
        )
    )
    return warehouse.read(HISTORY_TABLE)


def build_product_history(sources: Sources, updates: DataFrame) -> DataFrame:
    """Build product versions with contiguous [`valid_from`, `valid_to`) ranges. The current `valid_to` is null.

    Records are ordered by modification time, so late-arriving updates are placed correctly. On a timestamp tie
    the source row takes precedence, followed by the highest `line_id`.
    """
    snapshot = sources["product"].select(*FEED_COLUMNS)
    records = updates.unionByName(snapshot, allowMissingColumns=True)
    hot_keys = find_hot_keys(records, "product_id")
    deduplicated_df = last_per_key(
        records, ["product_id", "modified_date"], [isnull("line_id"), "line_id"]
    )
    cleaned_df = products(sources.replacing(product=deduplicated_df)).select(
        "product_id",
        col("modified_date").alias("valid_from"),
        struct(*VERSIONED_COLUMNS).alias("state"),
    )
    with_window_columns = partial(
        scan_groups, key="product_id", order=["valid_from"], hot=hot_keys
    )
    changes = with_window_columns(cleaned_df, before=lag_value(col("state"))).where(
        "state is distinct from before"
    )
    versions = with_window_columns(
        changes, earlier=sum_before(lit(1)), valid_to=lead_value(col("valid_from"))
    )
    return versions.selectExpr(
        "product_id as product_key",
        "int(earlier + 1) as version_number",
        "state.*",
        "valid_from",
        "valid_to",
    )


def _ingest_updates(sources: Sources, warehouse: Warehouse) -> Warehouse:
    warehouse.commit(
        *_stage_parsed_updates(
            warehouse, materialize(parse_product_lines(sources["product_csv"]))
        )
    )
    return warehouse


def _stage_parsed_updates(warehouse: Warehouse, parsed_df: DataFrame) -> list[Snapshot]:
    """Stage the updates and quarantine tables. Both are keyed by `line_id`, so re-ingesting a file is idempotent."""
    rows_by_table = {
        UPDATES_TABLE: _filter_valid_updates(parsed_df),
        QUARANTINE: parsed_df.where("reject_reason is not null").drop(*FEED_COLUMNS),
    }
    merge_tasks = [
        partial(warehouse.stage_merge, name, df, "line_id")
        for name, df in rows_by_table.items()
    ]
    return run_in_parallel(warehouse.spark, merge_tasks)


def _filter_valid_updates(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where("reject_reason is null").select("line_id", *FEED_COLUMNS)
