"""Read a landing folder as a stream and apply each micro-batch to the warehouse exactly once."""

from collections.abc import Callable, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery

from starloom.runtime.scratch import ScratchScope, allocate_scratch_folder
from starloom.runtime.session import run_in_parallel
from starloom.sources.schemas import SOURCE_TABLES, ddl
from starloom.sources.tables import resolve_read_schema
from starloom.warehouse.store import Snapshot, TableStore

# The source table and file of each row in a landing stream. `start_job` validates the files and drops this column.
SOURCE_FILE_COLUMN = "landed_from"

# Stages the table updates for one micro-batch.
BatchHandler = Callable[[DataFrame], Sequence[Snapshot]]


def read_landing_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in `folder`, using the declared schema of a source table.

    A file missing a required column fails its batch, since Spark would otherwise read that column as nulls.
    """
    reader = spark.readStream.schema(ddl(SOURCE_TABLES[table]))
    stream_df = (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)
    return stream_df.withColumn(
        SOURCE_FILE_COLUMN, struct(lit(table).alias("table"), "_metadata.file_path")
    )


def start_job(
    name: str,
    stream_df: DataFrame,
    store: TableStore,
    batch_handler: BatchHandler,
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a streaming job that resumes from its checkpoint in `store`.

    `every` is the trigger interval, such as '5 minutes'. Without it the job processes all available data and stops.
    A batch's tables are committed together with its id, so a batch that Spark replays after a restart is skipped.
    Scratch data is freed after each batch, so anything shared across batches must be prepared beforehand.
    """
    last_batch_key = f"stream.{name}.last_batch"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchScope():
            # Always materialize: handlers read a batch several times, and a stateful stream must consume even a skipped one.
            scratch_folder = allocate_scratch_folder(store.spark, name)
            batch_df.write.parquet(scratch_folder)
            if batch_id > store.marks().get(last_batch_key, -1):
                materialized_df = store.spark.read.schema(batch_df.schema).parquet(
                    scratch_folder
                )
                store.commit(
                    *batch_handler(_validate_batch_files(materialized_df)),
                    marks={last_batch_key: batch_id},
                )

    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", store.path(f"_streams/{name}")
    )
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.foreachBatch(process_batch).start()


def _validate_batch_files(batch_df: DataFrame) -> DataFrame:
    if SOURCE_FILE_COLUMN not in batch_df.columns:
        return batch_df
    spark = batch_df.sparkSession

    def validate_file(table: str, file_path: str) -> None:
        resolve_read_schema(
            table, spark.read.parquet(unquote(file_path)).columns, file_path
        )

    run_in_parallel(
        spark,
        [
            partial(validate_file, *source_file)
            for source_file in batch_df.select(f"{SOURCE_FILE_COLUMN}.*")
            .distinct()
            .collect()
        ],
    )
    return batch_df.drop(SOURCE_FILE_COLUMN)
