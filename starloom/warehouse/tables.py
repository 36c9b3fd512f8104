"""Persistent storage for the star schema."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starloom.operators.compare import union_all
from starloom.plans.model import FACT_ONLINE_SALES, TABLES, Table
from starloom.plans.star import SourceStarSchema, StarSchema
from starloom.runtime.session import run_in_parallel, create_literal_df
from starloom.sources.tables import Sources
from starloom.warehouse import catalog
from starloom.warehouse.guard import check_load
from starloom.warehouse.store import TableNotFoundError, Snapshot, TableStore

log = logging.getLogger(__name__)

_SCHEMA_PREFIX_KEY = "catalog.schema_prefix"


class Warehouse(TableStore):
    """A table store for the star schema's tables and their constraints."""

    def table(self, table: Table, *columns: str) -> DataFrame:
        """Read the given columns of a stored table, or all columns by default."""
        return table.typed(self.read(table.name), *columns)

    def is_loaded(self, table: Table) -> bool:
        """Return whether a table has rows. A newly created or truncated table counts as not loaded."""
        snapshot = self.snapshots().get(table.name)
        return snapshot is not None and (
            bool(snapshot.checked_rows) or not self.scan(snapshot).isEmpty()
        )

    def loaded_table(self, table: Table) -> DataFrame:
        """Read a dimension for key lookups. Raises if it is missing or empty, as lookups would silently match nothing."""
        if not self.is_loaded(table):
            raise TableNotFoundError(table.name, self.location)
        return self.table(table)

    def key_mix(self, key: str) -> DataFrame:
        return self.table(FACT_ONLINE_SALES, key)

    def offered(self, table: Table, *columns: str) -> DataFrame:
        return self.table(table, *columns)

    def file_order(self, name: str) -> Sequence[str]:
        """Return a table's sort columns. Fact files are sorted by order date so that date filters can skip Parquet pages.

        Within a day, lines are clustered by order, which improves compression of the order-level columns.
        """
        return (
            ["order_date_key", *FACT_ONLINE_SALES.key]
            if name == FACT_ONLINE_SALES.name
            else []
        )

    def stage_checked(
        self,
        table: Table,
        df: DataFrame,
        parents: Mapping[str, DataFrame] | None = None,
    ) -> Snapshot:
        """Stage a full load or raise `ConstraintViolationError`. Validates the written files, so the plan runs only once."""
        check = partial(
            check_load,
            table.name,
            key=table.key,
            required=table.required,
            parents=parents,
        )
        return self.stage(table.name, df, check)

    def stage_empty(self, table: Table) -> Snapshot:
        return self.stage(table.name, create_literal_df(self.spark, [], table.ddl))

    def publish(
        self,
        table: Table,
        df: DataFrame,
        parents: Mapping[str, DataFrame] | None = None,
        marks: Mapping[str, Any] | None = None,
    ) -> int:
        """Overwrite a table and return its row count. The table is unchanged if validation or the write fails."""
        staged = self.stage_checked(table, df, parents)
        self.commit(staged, marks=marks)
        return staged.checked_rows

    def create(self, schema_prefix: str = "") -> None:
        """Create any missing tables as empty, and register all nine in the catalog schemas `dim` and `fact`.

        A `schema_prefix` lets several warehouses share a catalog. Later commits keep the catalog entries up to date.
        """
        snapshots = self.snapshots()
        missing_tables = [table for table in TABLES if table.name not in snapshots]
        self.commit(
            *self._stage_all_empty(missing_tables),
            marks={_SCHEMA_PREFIX_KEY: schema_prefix},
        )
        self._name_in_catalog(snapshots.values())

    def attach(self) -> None:
        """Restore the catalog entries registered by `create`, for sessions without a persistent catalog."""
        self._name_in_catalog(self.snapshots().values())

    def reset(self) -> None:
        """Truncate the nine star schema tables. Other tables in the store are unaffected."""
        self.commit(*self._stage_all_empty(TABLES))

    def status(self) -> DataFrame:
        """Return the `schema_name`, `table_name` and `row_count` of all nine tables. A missing table reports 0 rows."""
        snapshots = self.snapshots()
        if not snapshots:
            raise LookupError(f"there is no warehouse at {self.location}")

        def count_rows(table: Table) -> DataFrame:
            df = (
                self.scan(snapshots[table.name])
                if table.name in snapshots
                else self.spark.range(0)
            )
            name_columns = lit(table.schema).alias("schema_name"), lit(
                table.name
            ).alias("table_name")
            return df.agg(*name_columns, count("*").alias("row_count"))

        return union_all(count_rows(table) for table in TABLES)

    def commit(self, *staged: Snapshot, marks: Mapping[str, Any] | None = None) -> None:
        super().commit(*staged, marks=marks)
        for snapshot in staged:
            if snapshot.checked_rows is not None:
                log.info(
                    "loaded %d rows into %s", snapshot.checked_rows, snapshot.table
                )
        self._name_in_catalog(staged)

    def _name_in_catalog(self, snapshots: Iterable[Snapshot]) -> None:
        prefix = self.marks().get(_SCHEMA_PREFIX_KEY)
        if prefix is None:
            return
        schemas = {table.name: prefix + table.schema for table in TABLES}
        for schema in set(schemas.values()):
            catalog.create_schema(self, schema)
        to_register = [snapshot for snapshot in snapshots if snapshot.table in schemas]
        run_in_parallel(
            self.spark,
            [
                partial(catalog.point_name_at, self, schemas[snapshot.table], snapshot)
                for snapshot in to_register
            ],
        )

    def _stage_all_empty(self, tables: Iterable[Table]) -> list[Snapshot]:
        return run_in_parallel(
            self.spark, [partial(self.stage_empty, table) for table in tables]
        )


def open_star_schema(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> StarSchema:
    """Open the stored warehouse if `warehouse_dir` is given; otherwise derive the same tables from the sources."""
    return (
        Warehouse(spark, warehouse_dir)
        if warehouse_dir
        else SourceStarSchema(Sources(spark, source_dir))
    )
