"""Incrementally load the fact table by modification timestamp, for sources without a change feed.

Deletes can't be detected from timestamps, so deleted rows stay in the fact table until the next full reload.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starloom.functions.dates import timestamp_literal
from starloom.plans.fact import few_sales_lines, sales_lines
from starloom.plans.model import FACT_ONLINE_SALES
from starloom.runtime.scratch import materialize
from starloom.sources.tables import ORDER_TABLES, Sources
from starloom.warehouse.refresh import build_fact_lookups
from starloom.warehouse.tables import Warehouse

HIGH_WATER_MARK_KEY = "watermark_load.modified_through"

# Loaded headers and lines whose timestamp equals the watermark. More rows with that timestamp may be committed later.
SEEN_AT_WATERMARK_TABLE = "watermark_load_seen"

_FACT_ORIGIN_KEY = "watermark_load.fact_origin"
_LAST_RUN_KEY = "watermark_load.last_run"
_FACT_TABLE = FACT_ONLINE_SALES.name
_TRACKED_FACT_COLUMNS = ("sales_order_id", *FACT_ONLINE_SALES.columns)


class WatermarkLoad:
    """Rewrites orders that have an unprocessed header or line modification at or after the high-water mark.

    Orders are always rewritten in full, so a late-arriving line triggers line renumbering and freight
    reallocation. The watermark is committed atomically with the rows, so an interrupted run is safe to retry.
    """

    def __init__(self, sources: Sources, warehouse: Warehouse) -> None:
        self._sources = sources
        self._warehouse = warehouse
        self._lookups = build_fact_lookups(sources, warehouse)

    def run(self, limit: str | None = None) -> None:
        """Load new and modified orders. A `limit` defers later modifications, so a backfill can run in batches."""
        visible_sources = (
            self._sources.modified_before(limit, *ORDER_TABLES)
            if limit
            else self._sources
        )
        checkpoint = self._warehouse.marks()
        run_id = checkpoint.get(_LAST_RUN_KEY, 0) + 1
        # The watermark is invalid if another load has overwritten the fact table.
        watermark = (
            checkpoint.get(HIGH_WATER_MARK_KEY)
            if checkpoint.get(_FACT_ORIGIN_KEY) == self._warehouse.origin(_FACT_TABLE)
            else None
        )

        modifications = _get_latest_modifications(visible_sources)
        audit_columns = {"written_by_run": lit(run_id)}
        if watermark is None:
            fact_df = sales_lines(
                visible_sources, self._lookups, _TRACKED_FACT_COLUMNS
            ).withColumns(audit_columns)
            staged = self._warehouse.stage_ranged(
                _FACT_TABLE,
                fact_df,
                "sales_order_id",
                ids=visible_sources["sales_order_detail"],
            )
        else:
            modifications = modifications.where(
                col("modified_date") >= timestamp_literal(watermark)
            )
            seen = self._warehouse.read(SEEN_AT_WATERMARK_TABLE)
            affected_orders = materialize(
                modifications.subtract(seen).select("sales_order_id").distinct()
            )
            fact_df = few_sales_lines(
                visible_sources.only_orders(affected_orders),
                self._lookups,
                _TRACKED_FACT_COLUMNS,
            ).withColumns(audit_columns)
            staged = self._warehouse.stage_merge(
                _FACT_TABLE, fact_df, "sales_order_id", replaced=affected_orders
            )
            modifications = modifications.union(seen)
        new_watermark = modifications.agg(
            F.max("modified_date").cast("string")
        ).first()[0]
        seen_at_watermark = (
            modifications.where(
                col("modified_date") == timestamp_literal(new_watermark)
            ).distinct()
            if new_watermark
            else modifications
        )
        new_checkpoint = {
            HIGH_WATER_MARK_KEY: new_watermark,
            _LAST_RUN_KEY: run_id,
            _FACT_ORIGIN_KEY: staged.origin,
        }
        self._warehouse.commit(
            staged,
            self._warehouse.stage(SEEN_AT_WATERMARK_TABLE, seen_at_watermark),
            marks=new_checkpoint,
        )

    def stored_rows(self) -> DataFrame:
        """Return the fact table with `written_by_run`, the run that last wrote each row's order."""
        return self._warehouse.read(_FACT_TABLE).drop("sales_order_id")


def _get_latest_modifications(sources: Sources) -> DataFrame:
    """Return the last modification time of every header and line. Headers have a null `sales_order_detail_id`."""
    lines = sources["sales_order_detail"].select(
        "sales_order_id", "sales_order_detail_id", "modified_date"
    )
    headers = sources["sales_order_header"].select("sales_order_id", "modified_date")
    return lines.unionByName(headers, allowMissingColumns=True)
