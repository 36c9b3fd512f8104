"""JSON staging folders for passing data between the stages of a job."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.records import json_safe_columns
from starloom.runtime.files import ManagedFolder, SharedPath
from starloom.sources.schemas import ddl

# Written after the last data file. Spark's own `_SUCCESS` marker can be disabled, so it is not relied on.
COMPLETE_MARKER = "_COMPLETE"


class IncompleteStageError(ValueError):
    """A staging folder is missing, or the stage that wrote it did not complete."""


def write_stage(df: DataFrame, parent: str, stage_name: str) -> str:
    """Write JSON Lines to a new folder under `parent` and return its path. Decimals and times become strings."""
    spark = df.sparkSession
    folder = str(ManagedFolder(spark, parent, stage_name))
    df.select(*json_safe_columns(df.schema)).write.json(
        folder, compression="gzip", ignoreNullFields=False
    )
    SharedPath(spark, f"{folder}/{COMPLETE_MARKER}").create_text("")
    return folder


def read_stage_text(
    spark: SparkSession, folder: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read a completed stage, leaving decimal, date and timestamp columns as strings."""
    if not SharedPath(spark, f"{folder}/{COMPLETE_MARKER}").exists():
        raise IncompleteStageError(f"{folder} is not a finished stage")
    serialized_types = {
        name: (
            "string"
            if data_type.startswith(("decimal", "date", "timestamp"))
            else data_type
        )
        for name, data_type in column_types.items()
    }
    return spark.read.json(folder, schema=ddl(serialized_types), mode="FAILFAST")


def read_stage(
    spark: SparkSession, folder: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read a completed stage and cast it to `column_types` without losing decimal or timestamp precision."""
    cast_exprs = (
        f"cast({name} as {data_type}) as {name}"
        for name, data_type in column_types.items()
    )
    return read_stage_text(spark, folder, column_types).selectExpr(*cast_exprs)
