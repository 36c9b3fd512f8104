"""Intermediate results, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
import weakref
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starloom.runtime.files import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_APPLICATION_FOLDERS: dict[tuple[str, str], ManagedFolder] = {}
_MATERIALIZED_FOLDERS: weakref.WeakKeyDictionary[DataFrame, ManagedFolder] = (
    weakref.WeakKeyDictionary()
)
_CURRENT_SCOPE: ContextVar["ScratchScope | None"] = ContextVar(
    "scratch_scope", default=None
)


class ScratchScope:
    """A context manager that deletes its scratch folders on exit, except for results returned by `keep`."""

    def __init__(self) -> None:
        self._folders: list[ManagedFolder] = []
        self._outer = _CURRENT_SCOPE.get()

    def __enter__(self) -> "ScratchScope":
        _CURRENT_SCOPE.set(self)
        return self

    def __exit__(self, *_exc_info: object) -> None:
        _CURRENT_SCOPE.set(self._outer)
        for folder in self._folders:
            folder.remove()

    def adopt(self, folder: ManagedFolder) -> None:
        self._folders.append(folder)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` in the enclosing scope so that it remains usable after this one exits."""
        return _write_and_read_back(
            df, _create_folder(df.sparkSession, "rows", self._outer)
        )


def allocate_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return an unused path accessible to all executors, deleted when the current scope or the application ends."""
    return str(_create_folder(spark, prefix, _CURRENT_SCOPE.get()))


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once, write it to Parquet and read it back.

    This truncates the lineage and gives the planner the actual size of the result, which determines whether
    downstream joins use a broadcast or a shuffle.
    """
    return _write_and_read_back(
        df, _create_folder(df.sparkSession, "rows", _CURRENT_SCOPE.get())
    )


def release(*dfs: DataFrame) -> None:
    """Delete the files backing results of `materialize`. The DataFrames must not be read afterwards."""
    for df in dfs:
        _MATERIALIZED_FOLDERS.pop(df).remove()


def _write_and_read_back(df: DataFrame, folder: ManagedFolder) -> DataFrame:
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.parquet(str(folder))
    materialized = df.sparkSession.read.schema(df.schema).parquet(str(folder))
    _MATERIALIZED_FOLDERS[materialized] = folder
    return materialized


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a write finishes. By default they accumulate until garbage collection."""
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true"
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def _create_folder(
    spark: SparkSession, prefix: str, scope: ScratchScope | None
) -> ManagedFolder:
    folder = ManagedFolder(spark, _get_application_folder(spark), prefix)
    if scope:
        scope.adopt(folder)
    return folder


def _get_checkpoint_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _get_application_folder(spark: SparkSession) -> str:
    """Return the folder shared by all of an application's sessions, since each micro-batch has its own session."""
    root = _get_checkpoint_root(spark)
    key = spark.sparkContext.applicationId, root
    if key not in _APPLICATION_FOLDERS:
        _APPLICATION_FOLDERS.setdefault(
            key, ManagedFolder(spark, root, "starloom")
        ).remove_on_exit()
    return str(_APPLICATION_FOLDERS[key])
