"""Validate that tables exist and have the expected columns before reading any rows.

Opening a table validates only that table. A load validates all its tables up front to report every error at once.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starloom.runtime.session import run_in_parallel, create_literal_df
from starloom.sources.schemas import OPTIONAL_COLUMNS, SOURCE_TABLES
from starloom.sources.tables import SourceSchemaError, Sources

# Returns a table's column names, or None if the table doesn't exist.
ColumnResolver = Callable[[str], Sequence[str] | None]


@dataclass(frozen=True)
class Expected:
    """The required columns of a table. If `exact` is set, extra columns are not allowed."""

    table: str
    columns: Sequence[str]
    exact: bool = False


class SchemaFinding(NamedTuple):
    table_name: str
    column_name: str
    finding: str


def check_schemas(
    spark: SparkSession,
    resolve_columns: ColumnResolver,
    expected_schemas: Sequence[Expected],
) -> DataFrame:
    """Return one finding per column: 'ok', 'missing_column', 'missing_table' or 'unexpected_column'.

    `resolve_columns` is the `columns_found` method of `Sources` or of a warehouse. Matching is case-insensitive.
    """
    findings = _collect_findings(spark, resolve_columns, expected_schemas)
    return create_literal_df(
        spark, findings, "table_name string, column_name string, finding string"
    )


def validate_source_schemas(sources: Sources, tables: Iterable[str]) -> None:
    """Raise a `SourceSchemaError` listing all missing tables and required columns, if there are any."""
    expected_schemas = [
        Expected(
            table,
            [name for name in SOURCE_TABLES[table] if name not in OPTIONAL_COLUMNS],
        )
        for table in dict.fromkeys(tables)
    ]
    findings = _collect_findings(sources.spark, sources.columns_found, expected_schemas)
    errors = [
        f"{table}.{column} ({finding})"
        for table, column, finding in findings
        if finding != "ok"
    ]
    if errors:
        raise SourceSchemaError(
            f"the sources in {sources.folder} lack {', '.join(errors)}"
        )


def _collect_findings(
    spark: SparkSession,
    resolve_columns: ColumnResolver,
    expected_schemas: Sequence[Expected],
) -> list[SchemaFinding]:
    actual_schemas = run_in_parallel(
        spark, [partial(resolve_columns, schema.table) for schema in expected_schemas]
    )
    return [
        finding
        for schema, columns in zip(expected_schemas, actual_schemas)
        for finding in _compare_columns(schema, columns)
    ]


def _compare_columns(
    expected: Expected, actual_columns: Sequence[str] | None
) -> Iterator[SchemaFinding]:
    table = expected.table.lower()
    expected_names = [name.lower() for name in expected.columns]
    actual_names = {name.lower() for name in actual_columns or ()}
    missing_finding = "missing_table" if actual_columns is None else "missing_column"
    for name in expected_names:
        yield SchemaFinding(
            table, name, "ok" if name in actual_names else missing_finding
        )
    if expected.exact:
        for name in sorted(actual_names.difference(expected_names)):
            yield SchemaFinding(table, name, "unexpected_column")
