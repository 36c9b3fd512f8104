"""Apply the order change data capture (CDC) feed to the stored headers, lines, fact table and monthly summary."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starloom.functions.money import MONEY_TOTAL_TYPE
from starloom.incremental.replicas import (
    HEADER_REPLICA,
    LINE_REPLICA,
    REPLICAS,
    Replica,
    sources_with_replicas,
    filter_active_rows,
    get_affected_orders,
    find_invalid_changes,
)
from starloom.incremental.totals import merge_totals, monthly_sales, negate_totals
from starloom.operators.compare import diff_by_key
from starloom.operators.lookups import filter_by_keys
from starloom.operators.merge import upsert
from starloom.plans.fact import few_sales_lines, sales_lines
from starloom.plans.model import FACT_ONLINE_SALES
from starloom.plans.star import SourceStarSchema
from starloom.runtime.scratch import materialize
from starloom.runtime.session import run_in_parallel, memoize_action
from starloom.sources.tables import Sources
from starloom.warehouse.refresh import build_fact_lookups
from starloom.warehouse.store import Snapshot, ConcurrentModificationError
from starloom.warehouse.tables import Warehouse

FACT_TABLE = FACT_ONLINE_SALES.name
MONTHLY_SALES_TABLE = "monthly_sales"
QUARANTINE_TABLE = "order_changes_quarantine"

# Index from line id to order id, range-partitioned by line id. The replicas and fact are range-partitioned by order id.
LINE_TO_ORDER_TABLE = "order_of_line"

# Current product costs that override the source costs once product updates have been applied to the fact table.
COST_OVERRIDES_TABLE = "fact_cost_overrides"

# A change can modify the order number, so the incrementally maintained fact table is keyed by order id.
TRACKED_FACT_COLUMNS = ["sales_order_id", *FACT_ONLINE_SALES.columns]

_TRACKED_KEY = "order_sync.tracked"
_FACT_ORIGIN_KEY = "order_sync.fact_origin"


class OrderSync:
    """Keeps stored tables in sync with the order CDC feed.

    Register tables with `track`. Each batch of changes then updates all tracked tables in one atomic commit,
    so they stay consistent. Replaying a change, or applying it after a newer one, is a no-op.
    """

    def __init__(self, sources: Sources, warehouse: Warehouse) -> None:
        self._sources = sources
        self._warehouse = warehouse
        self.lookups = build_fact_lookups(sources, warehouse)

    def track(self, *tables: str) -> "OrderSync":
        """Start tracking `tables`, storing an initial snapshot of each one that isn't tracked yet.

        Valid names are `HEADER_REPLICA.name`, `LINE_REPLICA.name`, `FACT_TABLE` and `MONTHLY_SALES_TABLE`. The last
        two depend on both replicas. If another load has overwritten the fact table, the stored replicas may be
        stale, so all tracked tables are reinitialized from the sources.
        """
        sources = self._sources
        warehouse = self._warehouse
        required = {*tables, *warehouse.marks().get(_TRACKED_KEY, ())}
        required |= (
            {HEADER_REPLICA.name, LINE_REPLICA.name}
            if {FACT_TABLE, MONTHLY_SALES_TABLE} & required
            else set()
        )
        required |= {
            aux_table
            for name, aux_table in (
                (LINE_REPLICA.name, LINE_TO_ORDER_TABLE),
                (FACT_TABLE, COST_OVERRIDES_TABLE),
            )
            if name in required
        }
        tracked = self._tracked()
        self.use_costs(
            warehouse.read(COST_OVERRIDES_TABLE)
            if COST_OVERRIDES_TABLE in tracked
            else None
        )

        def read_replica(replica: Replica) -> DataFrame:
            return (
                warehouse.read(replica.name)
                if replica.name in tracked
                else replica.seed(sources)
            )

        def stage_initial_snapshot(name: str) -> Snapshot:
            if name == COST_OVERRIDES_TABLE:
                return warehouse.stage(
                    name,
                    sources["product"].select("product_id", "standard_cost").limit(0),
                )
            if name == LINE_TO_ORDER_TABLE:
                return warehouse.stage_ranged(
                    name,
                    read_replica(LINE_REPLICA).select(
                        LINE_REPLICA.key, "sales_order_id"
                    ),
                    LINE_REPLICA.key,
                )
            if name in (HEADER_REPLICA.name, LINE_REPLICA.name):
                return warehouse.stage_ranged(
                    name,
                    read_replica(
                        HEADER_REPLICA if name == HEADER_REPLICA.name else LINE_REPLICA
                    ),
                    "sales_order_id",
                )
            current_sources = sources_with_replicas(
                sources, read_replica(HEADER_REPLICA), read_replica(LINE_REPLICA)
            )
            if name == MONTHLY_SALES_TABLE:
                return warehouse.stage(name, monthly_sales(current_sources))
            fact_df = sales_lines(current_sources, self.lookups, TRACKED_FACT_COLUMNS)
            return warehouse.stage_ranged(
                name, fact_df, "sales_order_id", ids=read_replica(LINE_REPLICA)
            )

        if missing := sorted(required - tracked):
            staged = dict(
                zip(
                    missing,
                    run_in_parallel(
                        sources.spark,
                        [partial(stage_initial_snapshot, name) for name in missing],
                    ),
                )
            )
            origin = (
                staged[FACT_TABLE].origin
                if FACT_TABLE in staged
                else warehouse.origin(FACT_TABLE)
            )
            warehouse.commit(
                *staged.values(),
                marks={_TRACKED_KEY: sorted(required), _FACT_ORIGIN_KEY: origin},
            )
        return self

    def use_costs(self, overrides: DataFrame | None) -> None:
        """Override the source `standard_cost` per `product_id` when building subsequent fact rows."""
        sources = self._sources
        if overrides is not None:
            costs = sources["product"].select(*overrides.columns)
            sources = sources.replacing(
                product=upsert(costs, overrides, overrides.select("product_id"))
            )
        self.lookups = build_fact_lookups(sources, self._warehouse)

    def apply(self, changes: DataFrame) -> None:
        """Merge changes into all tracked tables and quarantine invalid ones, in one atomic commit."""
        self._warehouse.commit(*self.stage(changes))

    def touched_by(self, changes: DataFrame, *extra_orders: DataFrame) -> DataFrame:
        """Return the orders that `changes` reference or remove a stored line from, plus `extra_orders`."""
        if LINE_REPLICA.name in self._tracked():
            extra_orders += (
                self._warehouse.read(
                    LINE_TO_ORDER_TABLE, among=LINE_REPLICA.changed_keys(changes)
                ),
            )
        return materialize(get_affected_orders(changes, *extra_orders))

    def stage(
        self, changes: DataFrame, *, touched: DataFrame | None = None
    ) -> list[Snapshot]:
        """Stage table snapshots with `changes` applied, without committing them.

        To recompute additional orders, pass the result of `touched_by(changes, *extra_orders)` as `touched`.
        """
        warehouse = self._warehouse
        tracked = self._tracked()
        if not tracked:
            raise ConcurrentModificationError(FACT_TABLE)
        replicas = [replica for replica in REPLICAS if replica.name in tracked]
        touched = self.touched_by(changes) if touched is None else touched

        def get_before_and_after(replica: Replica) -> tuple[DataFrame, DataFrame]:
            """Return the replica's rows for the affected orders, before and after the changes."""
            stored_df = warehouse.read(replica.name, among=touched)
            return stored_df, materialize(replica.changed_rows(stored_df, changes))

        state_pairs = run_in_parallel(
            warehouse.spark,
            [partial(get_before_and_after, replica) for replica in replicas],
        )
        before, after = (
            {replica.name: df for replica, df in zip(replicas, state)}
            for state in zip(*state_pairs)
        )

        def stage_table(name: str) -> Snapshot:
            if name == QUARANTINE_TABLE:
                return warehouse.stage_merge(
                    name, find_invalid_changes(changes), "change_id"
                )
            if name == LINE_TO_ORDER_TABLE:
                changed_lines = after[LINE_REPLICA.name].join(
                    LINE_REPLICA.changed_keys(changes), LINE_REPLICA.key, "left_semi"
                )
                return warehouse.stage_merge(
                    name,
                    changed_lines.select(LINE_REPLICA.key, "sales_order_id"),
                    LINE_REPLICA.key,
                )
            if name == MONTHLY_SALES_TABLE:
                # Subtract the affected orders' old totals from the summary and add their new totals.
                old_totals, new_totals = (
                    monthly_sales(sources_with_replicas(self._sources, *state.values()))
                    for state in (before, after)
                )
                return warehouse.stage(
                    name,
                    merge_totals(
                        warehouse.read(name), negate_totals(old_totals), new_totals
                    ),
                )
            if name == FACT_TABLE:
                updated_df = few_sales_lines(
                    sources_with_replicas(self._sources, *after.values()),
                    self.lookups,
                    TRACKED_FACT_COLUMNS,
                )
            else:
                updated_df = after[name]
            return warehouse.stage_merge(
                name, updated_df, "sales_order_id", replaced=touched
            )

        table_names = sorted({QUARANTINE_TABLE, *tracked} - {COST_OVERRIDES_TABLE})
        return run_in_parallel(
            warehouse.spark, [partial(stage_table, name) for name in table_names]
        )

    def _tracked(self) -> set[str]:
        """Return the tracked table names, or an empty set if another load has overwritten the fact table."""
        metadata = self._warehouse.marks()
        return (
            set(metadata.get(_TRACKED_KEY, ()))
            if metadata.get(_FACT_ORIGIN_KEY) == self._warehouse.origin(FACT_TABLE)
            else set()
        )


def order_headers_merge(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the CDC feed into the order header replica and return its active rows."""
    _, after = _sync_table(spark, source_dir, warehouse_dir, HEADER_REPLICA.name)
    return filter_active_rows(after)


def order_lines_merge(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the CDC feed into the order line replica and return its active rows."""
    _, after = _sync_table(spark, source_dir, warehouse_dir, LINE_REPLICA.name)
    return filter_active_rows(after)


def fact_incremental_merge(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update and return the stored fact table, recomputing only the orders affected by the CDC feed."""
    _, after = _sync_table(spark, source_dir, warehouse_dir, FACT_TABLE)
    return after


def monthly_summary_maintenance(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the stored monthly summary from the affected orders, and return it with this run's `revenue_change`."""
    before, after = _sync_table(spark, source_dir, warehouse_dir, MONTHLY_SALES_TABLE)
    join_condition = [
        expr(f"after.{name} <=> before.{name}")
        for name in ("order_month", "sales_territory_key")
    ]
    revenue_change = f"cast(after.revenue - coalesce(before.revenue, 0) as {MONEY_TOTAL_TYPE}) as revenue_change"
    return (
        after.alias("after")
        .join(before.alias("before"), join_condition, "left")
        .selectExpr("after.*", revenue_change)
    )


def fact_snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview the fact rows that the CDC feed would insert, delete or update, with each row's revenue change.

    Only affected orders can differ, so the before and after fact rows are built for just those. No tables are modified.
    """
    sources = Sources(spark, source_dir)
    changes = sources["order_changes"]
    lookups = SourceStarSchema(sources).lookups
    current_rows = {
        replica: filter_by_keys(replica.seed(sources), replica.changed_keys(changes))
        for replica in REPLICAS
    }
    affected_orders = memoize_action(
        lambda: materialize(get_affected_orders(changes, current_rows[LINE_REPLICA]))
    )

    def apply_changes(replica: Replica) -> DataFrame:
        changed_df = materialize(replica.changed_rows(current_rows[replica], changes))
        return materialize(
            upsert(
                filter_by_keys(replica.seed(sources), affected_orders()),
                changed_df,
                changed_df.select(replica.key),
            )
        )

    headers, lines, _ = run_in_parallel(
        spark,
        [
            partial(apply_changes, HEADER_REPLICA),
            partial(apply_changes, LINE_REPLICA),
            lookups.costs,
        ],
    )
    source_states = sources.only_orders(affected_orders()), sources_with_replicas(
        sources, headers, lines
    )
    old_fact, new_fact = run_in_parallel(
        spark,
        [
            partial(few_sales_lines, state, lookups, TRACKED_FACT_COLUMNS)
            for state in source_states
        ],
    )

    revenue_template = "coalesce({0}.transaction_price * {0}.quantity, 0)"
    revenue_change = f"cast({revenue_template.format('new')} - {revenue_template.format('old')} as {MONEY_TOTAL_TYPE}) as revenue_change"
    key_columns = ["sales_order_id", "order_line_number"]
    return diff_by_key(old_fact, new_fact, key_columns).selectExpr(
        *key_columns, "diff_type", "changed_columns", revenue_change
    )


def _sync_table(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, table: str
) -> tuple[DataFrame, DataFrame]:
    """Track a table, apply the source's full CDC feed, and return the stored rows before and after."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    sync = OrderSync(sources, warehouse).track(table)
    before = warehouse.read(table)
    sync.apply(sources["order_changes"])
    return before, warehouse.read(table)
