"""Test helpers for comparing Spark results with SQL definitions and writing small source datasets."""

import io
import math
import os
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from starloom.operators.skew import MAX_GROUP_ROWS_SETTING
from starloom.runtime.session import build_session
from starloom.sources.schemas import SOURCE_TABLES
from starloom.warehouse.store import RANGE_ROWS_SETTING

# Test inputs are small, so the JVM's optimizing compiler would only compete with the tests for cores.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -XX:+UseTransparentHugePages"

# Forces small inputs through the large-scale code paths: broadcast joins are disabled, and small groups count as skewed.
LARGE_SCALE_SETTINGS = {
    MAX_GROUP_ROWS_SETTING: 4,
    RANGE_ROWS_SETTING: 25,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 4,
}


def start_spark() -> SparkSession:
    """Start a session in a time zone with daylight saving time. Results must not depend on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        "spark.log.level": "OFF",
    }
    return build_session("local[*]", settings)


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the number of Spark jobs started in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    try:
        yield lambda: len(sc.statusTracker().getJobIdsForGroup(job_group))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


@contextmanager
def measuring_stages(spark: SparkSession) -> Iterator[Callable[[str], list[int]]]:
    """Yield a function that returns a metric, such as `shuffleWriteRecords`, for each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex

    def get_stage_metric(name: str) -> list[int]:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        store = sc._jsc.sc().statusStore()
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        return [
            getattr(store.lastStageAttempt(stage_id), name)()
            for stage_id in stage_ids
            if tracker.getStageInfo(stage_id)
        ]

    sc.setJobGroup(job_group, "measured")
    try:
        yield get_stage_metric
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def run_params_concurrently(
    request: pytest.FixtureRequest, job: Callable[..., DataFrame]
) -> dict[str, Future]:
    """Run `job` with the parameters of each selected test in the module that uses the requesting fixture.

    Returns futures keyed by test name. A job on small tables uses about one core, so running several at once saves minutes.
    """
    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    tests = [test for test in module_tests if request.fixturename in test.fixturenames]
    with ThreadPoolExecutor(4) as pool:
        return {
            test.name: pool.submit(
                lambda params: job(**params).toArrow(), test.callspec.params
            )
            for test in tests
        }


def write_sources(
    folder: Path, tables: Mapping[str, Sequence[Mapping[str, object]]]
) -> str:
    """Write all source tables with their declared types. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    with duckdb.connect() as connection:
        for table, columns in SOURCE_TABLES.items():
            rows = tables.get(table, ())
            string_columns = {
                name: [
                    None if row.get(name) is None else str(row[name]) for row in rows
                ]
                for name in columns
            }
            connection.register(
                "texts",
                pa.table(
                    string_columns, pa.schema((name, pa.string()) for name in columns)
                ),
            )
            cast_exprs = ", ".join(
                f"{name}::{data_type.removesuffix('_ntz')} AS {name}"
                for name, data_type in columns.items()
            )
            connection.execute(
                f"COPY (SELECT {cast_exprs} FROM texts) TO '{folder}/{table}.parquet'"
            )
    return str(folder)


def run_sql(sql: str, source_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a SQL statement in DuckDB against the source tables and any `extra_tables`."""
    with duckdb.connect() as connection:
        for table in SOURCE_TABLES:
            path = Path(source_dir, f"{table}.parquet")
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        for name, arrow_table in extra_tables.items():
            connection.register(name, arrow_table)
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    rows = zip(*(column.to_pylist() for column in _to_arrow(result).columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, source_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result. Doubles are compared with a small relative tolerance."""
    actual = _to_arrow(result)
    expected = run_sql(sql, source_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted
