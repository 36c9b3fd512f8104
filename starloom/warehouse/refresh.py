"""Full refresh of the whole warehouse, or of a single table and its dependents."""

from collections.abc import Iterable, Mapping
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.compare import union_with_label
from starloom.plans.fact import FactLookups
from starloom.plans.model import (
    DIM_CUSTOMER,
    DIM_PAYMENT_METHOD,
    DIMENSIONS,
    FACT_ONLINE_SALES,
    TABLES,
    Table,
    get_table_by_name,
)
from starloom.plans.star import (
    KEY_LOOKUP_DEPENDENCIES,
    SOURCES_BY_TABLE,
    SourceStarSchema,
)
from starloom.runtime.session import run_in_parallel, create_literal_df, memoize_action
from starloom.sources.database import Database
from starloom.sources.landing import measure_contents
from starloom.sources.structure import validate_source_schemas
from starloom.sources.system import Extract, ingest_source_system
from starloom.sources.tables import Sources
from starloom.warehouse.store import Snapshot
from starloom.warehouse.tables import Warehouse

# Tables within a phase load in parallel. Customers depend on the stored geography dimension; the fact table loads last.
LOAD_PHASES = (
    tuple(table for table in DIMENSIONS if table != DIM_CUSTOMER),
    (DIM_CUSTOMER,),
    (FACT_ONLINE_SALES,),
)

_LATEST_RUN_KEY = "refresh.latest_run"
_STARTED_BY_RUN_KEY = "refresh.started_by_run"


class Dependents(StrEnum):
    """How refreshing a table affects the stored tables that reference its keys."""

    REBUILD = "rebuild"
    CASCADE = "cascade"
    KEEP = "keep"


def warehouse_refresh(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild all nine tables from the sources and return the row count of each."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    refresh(Sources(spark, source_dir), warehouse)
    return warehouse.status().drop("schema_name")


def refresh_from_system(
    system: Database | str,
    extracts: Mapping[str, Extract],
    landing_dir: str,
    warehouse: Warehouse,
) -> DataFrame:
    """Ingest a source system under its native names, rebuild all nine tables from it, and return content metrics."""
    refresh(
        ingest_source_system(warehouse.spark, system, landing_dir, extracts), warehouse
    )
    return union_with_label(
        {table.name: measure_contents(warehouse.table(table)) for table in TABLES},
        "table_name",
    )


def refresh(
    sources: Sources,
    warehouse: Warehouse,
    tables: Iterable[Table] = TABLES,
    resume: bool = False,
) -> None:
    """Overwrite each of `tables` in dependency order. A failure stops the run without rolling back published tables.

    Runs are numbered, and each table is committed together with its run number. With `resume`, tables
    already published by the latest refresh, or by an earlier resumption of it, are skipped.
    """
    marks = warehouse.marks()
    run_id = marks.get(_LATEST_RUN_KEY, 0) + 1
    initial_run_id = marks.get(_STARTED_BY_RUN_KEY, run_id) if resume else run_id
    completed = [
        table
        for table in TABLES
        if marks.get(_loaded_by_run_key(table), 0) >= initial_run_id
    ]
    pending = [
        table
        for table in tables
        if table not in completed or not warehouse.is_loaded(table)
    ]
    _validate_sources_for_tables(sources, pending)
    warehouse.commit(
        marks={_LATEST_RUN_KEY: run_id, _STARTED_BY_RUN_KEY: initial_run_id}
    )
    star = SourceStarSchema(sources, stored=warehouse.loaded_table)

    def load_table(table: Table) -> None:
        warehouse.publish(
            table, star.table(table), marks={_loaded_by_run_key(table): run_id}
        )

    def run_phases() -> None:
        for phase in LOAD_PHASES:
            run_in_parallel(
                sources.spark,
                [partial(load_table, table) for table in phase if table in pending],
            )

    # The fact table's cost history does not depend on any dimension, so compute it while the dimensions load.
    run_in_parallel(
        sources.spark,
        (
            [run_phases, star.lookups.costs]
            if FACT_ONLINE_SALES in pending
            else [run_phases]
        ),
    )


def open_or_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, *tables: Table
) -> Warehouse:
    """Open the warehouse at `warehouse_dir` as is, or load `tables` into a temporary one if no directory is given."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    if warehouse_dir is None:
        refresh(Sources(spark, source_dir), warehouse, tables)
    return warehouse


def get_refresh_progress(warehouse: Warehouse) -> DataFrame:
    """Return each table's `row_count` and `loaded_by_run`, the refresh run that last published it, if any."""
    marks = warehouse.marks()
    table_runs = [
        (table.name, marks.get(_loaded_by_run_key(table))) for table in TABLES
    ]
    runs_df = create_literal_df(
        warehouse.spark, table_runs, "table_name string, loaded_by_run int"
    )
    return runs_df.join(warehouse.status().drop("schema_name"), "table_name")


def refresh_table(
    sources: Sources,
    warehouse: Warehouse,
    table_name: str,
    dependents: Dependents = Dependents.REBUILD,
) -> DataFrame:
    """Overwrite one table, resolving keys against the stored dimensions, and return its stored rows.

    Surrogate keys are positional, so a new member shifts all later keys. `REBUILD` therefore also rebuilds the
    loaded tables that look up keys in this one, and commits them all atomically. `CASCADE` instead truncates the
    fact table if it references this one, leaving it empty until its next load. `KEEP` changes no other table.
    """
    table = get_table_by_name(table_name)
    to_rebuild = [table]
    if dependents == Dependents.REBUILD:
        to_rebuild += [
            child
            for child, parent in KEY_LOOKUP_DEPENDENCIES.items()
            if parent == table and warehouse.is_loaded(child)
        ]
    _validate_sources_for_tables(sources, to_rebuild)

    staged: dict[Table, Snapshot] = {}

    def read_dimension(dimension: Table) -> DataFrame:
        return (
            warehouse.scan(staged[dimension])
            if dimension in staged
            else warehouse.loaded_table(dimension)
        )

    for target in to_rebuild:
        staged[target] = warehouse.stage_checked(
            target, SourceStarSchema(sources, stored=read_dimension).table(target)
        )
    if (
        dependents == Dependents.CASCADE
        and table in FACT_ONLINE_SALES.foreign_keys.values()
    ):
        staged[FACT_ONLINE_SALES] = warehouse.stage_empty(FACT_ONLINE_SALES)
    warehouse.commit(*staged.values())
    return warehouse.table(table)


def stored_or_loaded(sources: Sources, warehouse: Warehouse, table: Table) -> DataFrame:
    """Return a table's stored rows, loading the table first if it is missing or empty."""
    if not warehouse.is_loaded(table):
        _validate_sources_for_tables(sources, [table])
        warehouse.publish(
            table, SourceStarSchema(sources, stored=warehouse.loaded_table).table(table)
        )
    return warehouse.table(table)


def build_fact_lookups(sources: Sources, warehouse: Warehouse) -> FactLookups:
    """Build lazy, memoized payment key and cost lookups for a job that builds fact rows repeatedly.

    Stored payment methods are used as is, so a new card type has no key until that dimension is reloaded.
    """
    payment_methods = memoize_action(
        partial(stored_or_loaded, sources, warehouse, DIM_PAYMENT_METHOD)
    )
    return FactLookups(payment_methods, SourceStarSchema(sources).lookups.costs)


def _loaded_by_run_key(table: Table) -> str:
    return f"refresh.loaded_by_run.{table.name}"


def _validate_sources_for_tables(sources: Sources, tables: Iterable[Table]) -> None:
    validate_source_schemas(
        sources, [name for table in tables for name in SOURCES_BY_TABLE[table]]
    )
