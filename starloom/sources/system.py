"""Ingest a source system's fifteen normalized tables from a database or files, mapping table and column names.

Nine map one-to-one to source tables. The six code lists are unioned into `lookup_member`.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from starloom.operators.compare import union_all
from starloom.runtime.files import SharedPath
from starloom.runtime.session import run_in_parallel
from starloom.sources.database import Database
from starloom.sources.schemas import ID_TYPE, OPTIONAL_COLUMNS, SNAPSHOT_TABLES
from starloom.sources.tables import SourceSchemaError, Sources

_COMBINED_LOOKUP_TABLE = "lookup_member"
_MEMBER_COLUMNS = {"member_id": ID_TYPE, "member_name": "string"}

CODE_LISTS = {
    "product_category": _MEMBER_COLUMNS,
    "product_subcategory": {**_MEMBER_COLUMNS, "parent_id": ID_TYPE},
    "ship_method": _MEMBER_COLUMNS,
    "sales_territory": {**_MEMBER_COLUMNS, "country_region_code": "string"},
    "state_province": {
        **_MEMBER_COLUMNS,
        "parent_id": ID_TYPE,
        "country_region_code": "string",
    },
    "country_region": {"member_code": "string", "member_name": "string"},
}
SYSTEM_TABLES = {
    **{
        name: columns
        for name, columns in SNAPSHOT_TABLES.items()
        if name != _COMBINED_LOOKUP_TABLE
    },
    **CODE_LISTS,
}


@dataclass(frozen=True)
class Extract:
    """Extract settings for one table: an alternative `table` name, or a database `query` to read from.

    `columns` maps declared column names to source column names where they differ. Source names are case-insensitive.
    """

    table: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)
    query: str | None = None


def ingest_source_system(
    spark: SparkSession,
    system: Database | str,
    target_dir: str,
    extracts: Mapping[str, Extract] | None = None,
) -> Sources:
    """Cast and copy the `SYSTEM_TABLES` from a database or a folder of `<table>.parquet` to a new source folder.

    Tables without an entry in `extracts` use the declared names. Before anything is written, `SourceSchemaError`
    reports all missing tables and required columns. The source system is never modified, and each table is read once.
    """
    if unknown_tables := sorted({*(extracts or ())} - {*SYSTEM_TABLES}):
        raise ValueError(
            f"unknown tables {', '.join(unknown_tables)}; choose from {', '.join(SYSTEM_TABLES)}"
        )
    read_results = run_in_parallel(
        spark,
        [partial(_open, spark, system, name, extracts or {}) for name in SYSTEM_TABLES],
    )
    if missing := [item for _, table_missing in read_results for item in table_missing]:
        raise SourceSchemaError(f"the source system lacks {', '.join(missing)}")

    tables = {name: df for name, (df, _) in zip(SYSTEM_TABLES, read_results)}
    tables[_COMBINED_LOOKUP_TABLE] = union_all(
        [_to_lookup_members(name, tables.pop(name)) for name in CODE_LISTS]
    )
    sources = Sources(spark, target_dir)
    writes = [
        partial(df.write.parquet, sources.path(name)) for name, df in tables.items()
    ]
    # Copy database tables sequentially to stay within the connection limit.
    for write_group in (
        [[write] for write in writes] if isinstance(system, Database) else [writes]
    ):
        run_in_parallel(spark, write_group)
    return sources


def _open(
    spark: SparkSession,
    system: Database | str,
    name: str,
    extracts: Mapping[str, Extract],
) -> tuple[DataFrame | None, list[str]]:
    """Return the table conformed to its declared schema, and the names of any missing table or required columns."""
    extract = extracts.get(name, Extract())
    schema = SYSTEM_TABLES[name]
    table = extract.table or name
    column_mapping = {column: extract.columns.get(column, column) for column in schema}
    if isinstance(system, Database):
        exists = extract.query or system.has_table(table)
        read = partial(system.query, extract.query or f"SELECT * FROM {table}")
    elif extract.query:
        raise ValueError(f"the extract query of {name} needs a database")
    else:
        exists = SharedPath(spark, f"{system}/{table}.parquet").exists()
        read = partial(spark.read.parquet, f"{system}/{table}.parquet")
    if not exists:
        return None, [table]

    df = read()
    matched_columns = {
        column: source_name
        for column, source_name in column_mapping.items()
        if source_name.lower() in map(str.lower, df.columns)
    }
    first_column = next(iter(schema))
    if (
        isinstance(system, Database)
        and schema[first_column] == ID_TYPE
        and first_column in matched_columns
    ):
        df = read(split_by=matched_columns[first_column])
    typed_df = df.select(
        *(
            col(f"`{source_name}`").cast(schema[column]).alias(column)
            for column, source_name in matched_columns.items()
        )
    )
    return typed_df, [
        f"{table}.{source_name}"
        for column, source_name in column_mapping.items()
        if column not in {*matched_columns, *OPTIONAL_COLUMNS}
    ]


def _to_lookup_members(list_name: str, df: DataFrame) -> DataFrame:
    """Conform a code list to the `lookup_member` schema.

    Loads look up countries by code and all other members by id, so the unused identifier is synthetic.
    """
    if "member_id" in df.columns:
        df = df.withColumn("member_code", col("member_id").cast("string"))
    else:
        df = df.withColumn("member_id", xxhash64("member_code"))
    df, schema = (
        df.withColumn("list_name", lit(list_name)),
        SNAPSHOT_TABLES[_COMBINED_LOOKUP_TABLE],
    )
    null_columns = {
        name: lit(None).cast(data_type)
        for name, data_type in schema.items()
        if name not in df.columns
    }
    return df.withColumns(null_columns).select(*schema)
