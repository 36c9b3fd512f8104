"""Checks that loads are idempotent and stay in sync with their sources."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, xxhash64

from starloom.operators.compare import compare_rows, union_with_label
from starloom.plans.model import DIM_PRODUCT, TABLES
from starloom.runtime.scratch import materialize
from starloom.runtime.session import run_in_parallel
from starloom.sources.schemas import SNAPSHOT_TABLES
from starloom.sources.tables import Sources
from starloom.warehouse.refresh import refresh
from starloom.warehouse.tables import Warehouse


def check_idempotent_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh a temporary warehouse twice, reordering the source rows for the second run, and compare the results.

    Any difference means that a key, line number, address selection or rounded amount depends on row order.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.at(spark, None)
    refresh(sources, warehouse)
    first_run = {table: warehouse.table(table) for table in TABLES}
    reordered_dfs = run_in_parallel(
        spark, [partial(_reorder_by_hash, sources[name]) for name in SNAPSHOT_TABLES]
    )
    refresh(sources.replacing(**dict(zip(SNAPSHOT_TABLES, reordered_dfs))), warehouse)
    return union_with_label(
        {
            table.name: compare_rows(first_run[table], warehouse.table(table))
            for table in TABLES
        },
        "table_name",
    )


def _reorder_by_hash(rows: DataFrame) -> DataFrame:
    """Sort each partition by row hash, materializing the result so that the optimizer cannot eliminate the sort."""
    return materialize(rows.sortWithinPartitions(xxhash64(*rows.columns)))


def check_product_sync(
    warehouse: Warehouse, sources_by_phase: Mapping[str, Sources], product_code: str
) -> DataFrame:
    """Reload the product dimension from each phase's sources in order, and report metrics for the stored table.

    Each phase reports its row count, the number of rows matching `product_code` (`probe_rows`), and the rows
    added and removed since the previous phase.
    """
    row_counts, changes, previous_df = {}, {}, None
    for phase, sources in sources_by_phase.items():
        refresh(sources, warehouse, [DIM_PRODUCT])
        current_df = warehouse.table(DIM_PRODUCT)
        row_counts[phase] = current_df.agg(
            count("*").alias("row_count"),
            count_if(col("product_code") == product_code).alias("probe_rows"),
        )
        diff_df = compare_rows(
            current_df if previous_df is None else previous_df, current_df
        )
        changes[phase] = diff_df.selectExpr(
            "only_in_second as rows_gained", "only_in_first as rows_lost"
        )
        previous_df = current_df
    return union_with_label(row_counts, "sync_phase").join(
        union_with_label(changes, "sync_phase"), "sync_phase"
    )
