"""The command line: `python -m starloom <command>`, or the same through `spark-submit`."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.records import json_record
from starloom.incremental.geography import assign_geography_keys
from starloom.incremental.watermark import WatermarkLoad
from starloom.jobs import JOB_GROUPS, JOBS
from starloom.plans.model import TABLES
from starloom.runtime.session import build_session
from starloom.sources.csv_files import CRLF
from starloom.sources.database import Database
from starloom.sources.landing import land_csv_package, land_database
from starloom.sources.schemas import SNAPSHOT_TABLES
from starloom.sources.structure import Expected, check_schemas
from starloom.sources.system import Extract, ingest_source_system
from starloom.sources.tables import Sources
from starloom.streaming import monitors, tables
from starloom.streaming.runner import read_landing_stream
from starloom.warehouse.conformed import publish_conformed
from starloom.warehouse.export import export_csv
from starloom.warehouse.refresh import (
    Dependents,
    refresh,
    get_refresh_progress,
    refresh_table,
)
from starloom.warehouse.sql_access import run_database_sql, run_sql
from starloom.warehouse.staged import STAGES, run_stages
from starloom.warehouse.tables import Warehouse

# The prefixes of the environment variables that describe the two databases.
SOURCE_DATABASE = "STARLOOM_SOURCE"
TARGET_DATABASE = "STARLOOM_TARGET"
CONNECTIONS = {"source": SOURCE_DATABASE, "warehouse": TARGET_DATABASE}

# Each stream with the source table whose rows land for it.
TABLE_STREAM_JOBS = {
    "fact-from-lines": (tables.load_fact_from_lines, "sales_order_detail"),
    "order-changes": (tables.follow_order_changes, "order_changes"),
    "product-upsert": (tables.upsert_products, "product_csv"),
    "daily-sales": (tables.sum_daily_sales, "sales_order_detail"),
}
MONITOR_STREAM_JOBS = {
    "change-monitor": monitors.monitor_changes,
    "order-line-match": monitors.match_inserts,
    "shipping-alerts": monitors.alert_on_late_shipping,
}

MAX_DISPLAY_ROWS = 100

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    try:
        result = options.command(build_session(settings=dict(options.conf)), options)
    except (ValueError, LookupError, FileExistsError) as error:
        raise SystemExit(f"starloom: {error}") from error
    if result is None:
        return
    if options.json:
        result = result.select(json_record(result.schema).alias("json_record"))
    if options.save:
        result.write.save(options.save, format="text" if options.json else "parquet")
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _create(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Create the schemas and the tables that are absent."""
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.create(options.schema_prefix)
    if options.reset:
        warehouse.reset()
    return warehouse.status()


def _status(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count the rows of the stored tables."""
    return Warehouse(spark, options.warehouse).status()


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders that hold only earlier states of tables. Nothing is removed."""
    for folder in Warehouse(spark, options.warehouse).unused_folders():
        print(folder)


def _land(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the source tables into a new source folder, from CSV, from Parquet or from the source database."""
    if options.csv:
        folders = {table: f"{options.csv}/{table}" for table in SNAPSHOT_TABLES}
        land_csv_package(spark, folders, options.source, CRLF if options.crlf else "\n")
    elif options.extracts or options.parquet:
        described = (
            json.loads(Path(options.extracts).read_text(encoding="utf-8"))
            if options.extracts
            else {}
        )
        system = options.parquet or Database.from_environment(spark, SOURCE_DATABASE)
        ingest_source_system(
            spark,
            system,
            options.source,
            {name: Extract(**entry) for name, entry in described.items()},
        )
    else:
        land_database(Database.from_environment(spark, SOURCE_DATABASE), options.source)


def _check_schema(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the tables and columns that the source or the warehouse lacks."""
    in_source = [
        Expected(table, list(columns)) for table, columns in SNAPSHOT_TABLES.items()
    ]
    in_warehouse = [Expected(table.name, table.columns) for table in TABLES]
    source = check_schemas(
        spark, Sources(spark, options.source).columns_found, in_source
    )
    warehouse = check_schemas(
        spark, Warehouse(spark, options.warehouse).columns_found, in_warehouse
    )
    return source.union(warehouse).where("finding != 'ok'")


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild the whole warehouse, or one table."""
    sources = Sources(spark, options.source)
    warehouse = Warehouse(spark, options.warehouse)
    if options.table:
        refresh_table(sources, warehouse, options.table, options.dependents)
        return warehouse.status()
    refresh(sources, warehouse, resume=options.resume)
    return get_refresh_progress(warehouse)


def _staged_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the fact in stages, going on from the last finished one."""
    run_stages(
        Sources(spark, options.source),
        Warehouse(spark, options.warehouse),
        options.through,
    )


def _increment(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the orders that were modified since the stored high-water mark."""
    WatermarkLoad(
        Sources(spark, options.source), Warehouse(spark, options.warehouse)
    ).run(options.before)


def _issue_keys(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Give new cities permanent geography keys."""
    return assign_geography_keys(
        Sources(spark, options.source), Warehouse(spark, options.warehouse)
    ).where("is_new")


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that land in a folder."""
    warehouse = Warehouse(spark, options.warehouse)
    if options.job in TABLE_STREAM_JOBS:
        start, table = TABLE_STREAM_JOBS[options.job]
        rows = read_landing_stream(
            spark, options.landing, table, options.files_per_batch
        )
        start(
            rows, Sources(spark, options.source), warehouse, options.every
        ).awaitTermination()
    else:
        changes = read_landing_stream(
            spark, options.landing, "order_changes", options.files_per_batch
        )
        MONITOR_STREAM_JOBS[options.job](
            changes, warehouse, options.every
        ).awaitTermination()


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the nine tables as sorted CSV."""
    for table, folder in export_csv(
        Warehouse(spark, options.warehouse), options.out
    ).items():
        print(f"{table}: {folder}")


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the tables of `warehouse_conformed_load` into the target database."""
    publish_conformed(
        Warehouse(spark, options.warehouse),
        Database.from_environment(spark, TARGET_DATABASE),
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over the source and warehouse tables."""
    sources = Sources(spark, options.source)
    warehouse = Warehouse(spark, options.warehouse)
    return run_sql(sources, warehouse, options.statement, dict(options.set))


def _database_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a query on the live source or warehouse database, in its own SQL."""
    configured = {
        name: prefix
        for name, prefix in CONNECTIONS.items()
        if f"{prefix}_URL" in os.environ
    }
    connections = {
        name: Database.from_environment(spark, prefix)
        for name, prefix in configured.items()
    }
    return run_database_sql(connections, options.connection, options.statement)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a load, check, report or model by name."""
    job = JOBS[options.job]
    settings = dict(options.set) | (
        {"warehouse_dir": options.warehouse} if options.warehouse else {}
    )
    if unknown := settings.keys() - inspect.signature(job).parameters.keys():
        raise ValueError(f"{options.job} takes no {', '.join(sorted(unknown))}")
    return job(spark, options.source, **settings)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starloom", description="A star-schema sales warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *folders: str) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(
            name,
            help=command.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        sub.set_defaults(command=command)
        sub.add_argument(
            "--conf",
            type=_assignment,
            action="append",
            default=[],
            help="a Spark setting, NAME=VALUE",
        )
        for folder in folders:
            sub.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        if inspect.signature(command).return_annotation is DataFrame:
            sub.add_argument(
                "--save",
                metavar="FOLDER",
                help=f"write all rows here instead of showing {MAX_DISPLAY_ROWS}",
            )
            sub.add_argument(
                "--json", action="store_true", help="give each row as a JSON object"
            )
        return sub

    create = add(_create, "warehouse")
    create.add_argument(
        "--schema-prefix",
        default="",
        help="put this before the schema names dim and fact",
    )
    create.add_argument(
        "--reset", action="store_true", help="also empty the nine tables"
    )
    add(_status, "warehouse")
    add(_unused, "warehouse")
    land = add(_land, "source")
    land.add_argument(
        "--csv",
        metavar="FOLDER",
        help="a folder with one folder of CSV files per table",
    )
    land.add_argument("--crlf", action="store_true", help="records end in CRLF, not LF")
    land.add_argument(
        "--parquet", metavar="FOLDER", help="a folder with the system's fifteen tables"
    )
    land.add_argument(
        "--extracts",
        metavar="FILE",
        help="JSON with each table's own table name, columns or query",
    )
    add(_check_schema, "source", "warehouse")
    reload = add(_refresh, "source", "warehouse")
    scope = reload.add_mutually_exclusive_group()
    scope.add_argument(
        "--resume", action="store_true", help="finish a refresh that stopped"
    )
    scope.add_argument("--table", choices=[table.name for table in TABLES])
    reload.add_argument(
        "--dependents",
        type=Dependents,
        choices=list(Dependents),
        default=Dependents.REBUILD,
    )
    add(_staged_load, "source", "warehouse").add_argument(
        "--through", choices=STAGES, default="load"
    )
    add(_increment, "source", "warehouse").add_argument(
        "--before", metavar="TIME", help="let later writes wait"
    )
    add(_issue_keys, "source", "warehouse")
    stream = add(_stream, "source", "warehouse", "landing")
    stream.add_argument("job", choices=[*TABLE_STREAM_JOBS, *MONITOR_STREAM_JOBS])
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '5 minutes', say",
    )
    stream.add_argument("--files-per-batch", type=int)
    add(_export, "warehouse", "out")
    add(_publish, "warehouse")
    sql = add(_sql, "source", "warehouse")
    sql.add_argument("statement")
    live = add(_database_sql)
    live.add_argument("connection", choices=CONNECTIONS)
    live.add_argument("statement")
    run = add(_run, "source")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--warehouse", metavar="FOLDER")
    run.epilog = _format_job_list()
    for sub in (sql, run):
        sub.add_argument(
            "--set", type=_assignment, action="append", default=[], metavar="NAME=VALUE"
        )
    return parser


def _assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _format_job_list() -> str:
    lines = []
    for group, jobs in JOB_GROUPS.items():
        lines += [
            f"\n{group}:",
            *(f"  {job.__name__:28} {job.__doc__.splitlines()[0]}" for job in jobs),
        ]
    return "\n".join(lines)
