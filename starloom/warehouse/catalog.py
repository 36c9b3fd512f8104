"""Register stored tables in the session catalog under SQL names such as `dim.dim_product`."""

import re

from pyspark.sql.types import StructType

from starloom.warehouse.store import Snapshot, TableStore


def create_schema(store: TableStore, schema: str) -> None:
    if not re.fullmatch(r"\w+", schema, re.ASCII):
        raise ValueError(f"{schema!r} is not a valid schema name")
    store.spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {quote_sql_string(store.path(f'_schemas/{schema}'))}"
    )


def point_name_at(store: TableStore, schema: str, snapshot: Snapshot) -> None:
    """Create or replace `schema.table` as a view over a snapshot. A view is used because it can be replaced in one step."""
    columns = ", ".join(StructType.fromDDL(snapshot.schema).names)
    query = f"SELECT {columns} FROM {_parquet_relation_sql(store, snapshot.folders)}"
    store.spark.sql(f"CREATE OR REPLACE VIEW {schema}.{snapshot.table} AS {query}")


def quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _parquet_relation_sql(store: TableStore, folders: list[str]) -> str:
    return (
        "parquet.`" + store.path("{" + ",".join(folders) + "}").replace("`", "``") + "`"
    )
