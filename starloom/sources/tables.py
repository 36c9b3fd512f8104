"""Access to one snapshot of the order-entry system."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.functions.dates import timestamp_literal
from starloom.operators.lookups import filter_by_keys
from starloom.runtime.files import SharedPath
from starloom.runtime.scratch import materialize
from starloom.sources.schemas import OPTIONAL_COLUMNS, SOURCE_TABLES, ddl

ORDER_TABLES = ("sales_order_header", "sales_order_detail")


class SourceSchemaError(ValueError):
    """Raised when required source tables or columns are missing."""


def resolve_read_schema(
    table: str, actual_columns: Sequence[str], location: str
) -> str:
    """Return the DDL schema of the declared columns that are present in a table's files.

    Raises `SourceSchemaError` if a required column is missing. Spark reads a missing column as nulls, which a load
    would publish as zeros, so missing optional columns are omitted and only the jobs that use them fail.
    """
    actual_names = {name.lower() for name in actual_columns}
    if missing := [
        name
        for name in SOURCE_TABLES[table]
        if name not in actual_names | OPTIONAL_COLUMNS
    ]:
        raise SourceSchemaError(f"{table} in {location} lacks {', '.join(missing)}")
    return ddl(
        {
            name: data_type
            for name, data_type in SOURCE_TABLES[table].items()
            if name in actual_names
        }
    )


@dataclass(frozen=True)
class Sources:
    """Source tables stored in a folder, each as a `<name>.parquet` file or directory.

    Any table can be overridden with a DataFrame to point a job at a catalog table, a database query or only
    the orders affected by an incremental load. An override of None marks the table as absent.

    File listing and schema validation happen once per table, so all steps of a job see the same files.
    """

    spark: SparkSession
    folder: str
    replaced: Mapping[str, DataFrame | None] = field(default_factory=dict)
    _opened: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    _columns: dict[str, list[str]] = field(default_factory=dict, repr=False)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self.replaced:
            if table not in self._opened:
                self._opened[table] = self._open(table)
            return self._opened[table]
        override_df = self.replaced[table]
        if override_df is None:
            raise LookupError(f"source table {table} is absent")
        return override_df

    def __contains__(self, table: str) -> bool:
        if table in self.replaced:
            return self.replaced[table] is not None
        return SharedPath(self.spark, self.path(table)).exists()

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def replacing(self, **tables: DataFrame | None) -> "Sources":
        return replace(self, replaced={**self.replaced, **tables})

    def modified_before(self, cutoff: date | str, *tables: str) -> "Sources":
        """Return a copy with `tables` filtered to rows last modified strictly before `cutoff`."""
        is_before_cutoff = col("modified_date") < timestamp_literal(cutoff)
        return self.replacing(
            **{table: self[table].where(is_before_cutoff) for table in tables}
        )

    def only_orders(self, order_ids_df: DataFrame) -> "Sources":
        """Return a copy with order headers and lines filtered to the given `sales_order_id` values."""
        return self.replacing(
            **{
                table: materialize(filter_by_keys(self[table], order_ids_df))
                for table in ORDER_TABLES
            }
        )

    def members(self, list_name: str) -> DataFrame:
        """Return one of the small code lists (categories, ship methods, states and so on) in `lookup_member`."""
        return self["lookup_member"].where(col("list_name") == list_name)

    def online_orders(self) -> DataFrame:
        return self["sales_order_header"].where("online_order_flag = true")

    def columns_found(self, table: str) -> list[str] | None:
        """Return a table's actual columns, regardless of its declared schema, or None if it is absent."""
        if table not in self:
            return None
        if table in self.replaced:
            return self[table].columns
        if table not in self._columns:
            self._columns[table] = self.spark.read.parquet(self.path(table)).columns
        return self._columns[table]

    def _open(self, table: str) -> DataFrame:
        actual_columns = self.columns_found(table)
        if actual_columns is None:
            raise SourceSchemaError(f"the sources in {self.folder} lack {table}")
        return self.spark.read.schema(
            resolve_read_schema(table, actual_columns, self.folder)
        ).parquet(self.path(table))
