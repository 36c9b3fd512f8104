"""Parquet table store with atomic commits.

A job first stages new rows in a separate directory. `commit` then atomically publishes any number of staged
tables together with the job's progress markers. Published files are immutable, so a DataFrame that was read
before a commit keeps returning the old rows.

Incrementally loaded tables are range-partitioned by id, with one directory per range. A lookup or merge reads only
the partitions that contain its ids, and a merge rewrites only those. Reading a table is always a plain scan.
"""

import bisect
import functools
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.operators.compare import union_all
from starloom.operators.lookups import filter_by_keys
from starloom.operators.merge import split_upsert
from starloom.operators.ranges import compute_range_boundaries, get_range_index
from starloom.runtime.files import ManagedFolder, SharedPath
from starloom.runtime.manifest import Manifest
from starloom.runtime.scratch import allocate_scratch_folder
from starloom.runtime.session import estimate_size_bytes, fits_broadcast

RANGE_ROWS_SETTING = "spark.starloom.rangeRows"
DEFAULT_RANGE_ROWS = 4_000_000

_RANGE_COLUMN = "id_range"

# Range partitions are rewritten often. Parquet v2 delta-encodes adjacent ids.
_FILE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

# Maximum number of separate scans a merge uses to read its range partitions.
_MAX_SCANS = 64

# Each task writes one file per range it has rows for. With more ranges than this, or with very few rows, that
# would produce many small files, so the rows are shuffled by range first.
_MAX_FILES_PER_TASK = 64

# Validates staged rows and returns the row count, or raises on failure.
TableCheck = Callable[[DataFrame], int]


class TableNotFoundError(LookupError):
    """Raised when a required table has not been loaded."""

    def __init__(self, name: str, location: str) -> None:
        super().__init__(f"{name} is not stored in {location}; load it first")


class ConcurrentModificationError(ValueError):
    """Raised when another job has committed to a table since this job read it."""

    def __init__(self, name: str) -> None:
        super().__init__(
            f"another job has changed {name} in the meantime; run this one again"
        )


@dataclass(frozen=True)
class Snapshot:
    """One version of a table. `folders` are relative to the store, and `cuts` are the `ranged_by` boundaries between them.

    `version` identifies this snapshot, `follows` the parent it was staged from, and `origin` the full load it
    descends from through merges. `checked_rows` is the row count, if a validation check computed one.
    """

    table: str
    schema: str
    folders: list[str]
    version: str
    origin: str
    follows: str | None
    ranged_by: str | None = None
    cuts: list[int] = field(default_factory=list)
    checked_rows: int | None = None


class TableStore:
    """A collection of tables under one root directory."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(SharedPath(spark, location))
        self._manifest = Manifest(spark, self.location)
        # Written directories are immutable, so their file listings can be cached.
        self._open = functools.lru_cache(self._read_folders)

    @classmethod
    def at(cls, spark: SparkSession, location: str | None) -> Self:
        """Open the store at `location`, or create a temporary store for trial runs if no location is given."""
        return cls(spark, location or allocate_scratch_folder(spark, "warehouse"))

    def snapshots(self) -> dict[str, Snapshot]:
        """Return the current snapshot of every table, as of a single commit."""
        return {
            name: Snapshot(**entry)
            for name, entry in self._manifest.read()["tables"].items()
        }

    def marks(self) -> dict[str, Any]:
        """Return the progress markers recorded by jobs, such as a high-water mark or the last streaming batch."""
        return self._manifest.read()["marks"]

    def origin(self, name: str) -> str | None:
        """Return the version of a table's latest full load, so a job can detect that the table was overwritten."""
        snapshot = self.snapshots().get(name)
        return snapshot and snapshot.origin

    def __contains__(self, name: str) -> bool:
        return name in self.snapshots()

    def columns_found(self, name: str) -> list[str] | None:
        """Return the column names in a table's Parquet files, or None if the table does not exist."""
        snapshot = self.snapshots().get(name)
        return (
            self.spark.read.parquet(self.path(snapshot.folders[0])).columns
            if snapshot
            else None
        )

    def read(self, name: str, among: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot of a table. See `scan` for `among`."""
        snapshot = self.snapshots().get(name)
        if snapshot is None:
            raise TableNotFoundError(name, self.location)
        return self.scan(snapshot, among)

    def scan(self, snapshot: Snapshot, among: DataFrame | None = None) -> DataFrame:
        """Read a committed or staged snapshot, optionally keeping only the rows that match a key in `among`."""
        if among is None:
            return self._rows_in(snapshot, snapshot.folders)
        return filter_by_keys(
            self._rows_in(snapshot, self._folders_of(snapshot, among)), among
        )

    def scan_between(self, snapshot: Snapshot, min_id: int, max_id: int) -> DataFrame:
        """Read the rows of a range-partitioned snapshot with ids from `min_id` to `max_id`, inclusive."""
        first, last = (
            bisect.bisect_right(snapshot.cuts, bound) for bound in (min_id, max_id)
        )
        df = self._rows_in(snapshot, snapshot.folders[first : last + 1])
        return df.where(col(snapshot.ranged_by).between(min_id, max_id))

    def scan_unshared(self, snapshot: Snapshot, other: Snapshot) -> DataFrame:
        """Read the directories that `snapshot` does not share with `other`. Only these rows can differ."""
        return self._rows_in(snapshot, sorted({*snapshot.folders} - {*other.folders}))

    def path(self, folder: str) -> str:
        return f"{self.location}/{folder}"

    def stage(
        self, name: str, df: DataFrame, check: TableCheck | None = None
    ) -> Snapshot:
        """Stage a full overwrite of a table. The files are deleted if the write or `check` fails."""
        sorted_df = (
            df.sortWithinPartitions(*sort_columns)
            if (sort_columns := self.file_order(name))
            else df
        )
        return self.stage_with(
            name,
            _to_nullable_ddl(df),
            sorted_df.write.options(**_FILE_OPTIONS).parquet,
            check,
        )

    def stage_with(
        self,
        name: str,
        schema: str,
        write: Callable[[str], Any],
        check: TableCheck | None = None,
    ) -> Snapshot:
        """Like `stage`, but call `write` with the target directory to produce the Parquet files."""
        folder = ManagedFolder(self.spark, self.path(name), "rows")
        current = self.snapshots().get(name)
        parent_version = current and current.version
        snapshot = Snapshot(
            name,
            schema,
            [f"{name}/{folder.name}"],
            folder.name,
            folder.name,
            parent_version,
        )
        try:
            write(str(folder))
            return (
                replace(snapshot, checked_rows=check(self.scan(snapshot)))
                if check
                else snapshot
            )
        except Exception:
            folder.remove()
            raise

    def stage_ranged(
        self, name: str, df: DataFrame, column: str, ids: DataFrame | None = None
    ) -> Snapshot:
        """Stage a full overwrite of a table, range-partitioned by a bigint column.

        If `df` is expensive to compute, pass `ids`, a DataFrame with roughly the same values in that column.
        """
        return self._stage_ranges(
            name, df, column, self._further_cuts(df if ids is None else ids, column, [])
        )

    def stage_merge(
        self,
        name: str,
        updates_df: DataFrame,
        *key: str,
        replaced: DataFrame | None = None,
    ) -> Snapshot:
        """Stage an upsert that deletes the stored rows whose `key` is in `replaced` and inserts `updates_df`.

        `replaced` lists each key once, including those of `updates_df`. It can be omitted if the keys in `updates_df`
        are unique. Keys must be non-null, and the first key column is the bigint the table is range-partitioned by.
        """
        current = self.snapshots().get(name)
        column = key[0]
        keys_df = (updates_df if replaced is None else replaced).select(*key)
        if current is None:
            return self.stage_ranged(name, updates_df, column, keys_df)
        if _to_nullable_ddl(updates_df) != current.schema:
            raise ValueError(
                f"{name} is stored with other columns than the rows to merge: {current.schema}"
            )

        affected = self._folders_of(current, keys_df.select(column))
        existing_df = self._rows_in(current, affected)
        boundaries = current.cuts if current.ranged_by == column else []
        boundaries = sorted(
            {
                *boundaries,
                *self._further_cuts(
                    existing_df.select(*key).union(keys_df), column, boundaries
                ),
            }
        )
        unaffected = {*current.folders} - {*affected}
        reused_folders = {
            start: folder
            for start, folder in zip([None, *current.cuts], current.folders)
            if folder in unaffected
        }
        colocated_df, unpartitioned_df = split_upsert(
            self._rows_by_range(current, affected), updates_df, keys_df
        )
        if current.ranged_by == column:
            merged = self._stage_ranges(
                name, unpartitioned_df, column, boundaries, reused_folders, colocated_df
            )
        else:
            merged = self._stage_ranges(
                name,
                colocated_df.unionByName(unpartitioned_df),
                column,
                boundaries,
                reused_folders,
            )
        return replace(merged, origin=current.origin, follows=current.version)

    def commit(self, *staged: Snapshot, marks: Mapping[str, Any] | None = None) -> None:
        """Atomically publish the staged snapshots and record `marks`.

        Raises `ConcurrentModificationError` and commits nothing if a table has changed since its snapshot was staged.
        """

        def check_for_conflicts(tables: Mapping[str, Any]) -> None:
            for snapshot in staged:
                if tables.get(snapshot.table, {}).get("version") != snapshot.follows:
                    raise ConcurrentModificationError(snapshot.table)

        self._manifest.update(
            {snapshot.table: asdict(snapshot) for snapshot in staged},
            marks or {},
            check_for_conflicts,
        )

    def file_order(self, name: str) -> Sequence[str]:
        """Return the columns that each of a table's files is sorted by."""
        return ()

    def unused_folders(self) -> list[str]:
        """List the directories of superseded snapshots and of staged but uncommitted ones.

        The store never deletes these because it cannot tell whether they still have readers. Cleanup is left to operators.
        """
        referenced = {
            self.path(folder)
            for snapshot in self.snapshots().values()
            for folder in snapshot.folders
        }
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        snapshot_dirs, range_dirs = (
            SharedPath(self.spark, self.path(f"*/rows-*{suffix}")).matches()
            for suffix in ("", f"/{_RANGE_COLUMN}=*")
        )
        candidates = {
            *snapshot_dirs,
            *(
                folder
                for folder in range_dirs
                if folder.rpartition("/")[0] in referenced_parents
            ),
        }
        return sorted(candidates - referenced - referenced_parents)

    def _stage_ranges(
        self,
        name: str,
        df: DataFrame,
        column: str,
        boundaries: list[int],
        reused_folders: Mapping[int | None, str] | None = None,
        colocated_df: DataFrame | None = None,
    ) -> Snapshot:
        """Write rows to their range partitions. `reused_folders` maps each unchanged range's start id to its directory.

        `colocated_df` holds additional rows read directly from existing range partitions, which need no shuffle.
        """
        if not boundaries:
            return replace(
                self.stage(
                    name, df if colocated_df is None else colocated_df.unionByName(df)
                ),
                ranged_by=column,
            )
        output_df = df.withColumn(_RANGE_COLUMN, get_range_index(column, boundaries))
        if len(boundaries) - len(
            reused_folders or {}
        ) >= _MAX_FILES_PER_TASK or fits_broadcast(df):
            output_df = output_df.hint("rebalance", col(_RANGE_COLUMN))
        if colocated_df is not None:
            output_df = colocated_df.withColumn(
                _RANGE_COLUMN, get_range_index(column, boundaries)
            ).unionByName(output_df)
        writer = output_df.sortWithinPartitions(
            _RANGE_COLUMN, *self.file_order(name)
        ).write.partitionBy(_RANGE_COLUMN)
        staged = self.stage_with(
            name, _to_nullable_ddl(df), writer.options(**_FILE_OPTIONS).parquet
        )

        starts, folders = [None, *boundaries], dict(reused_folders or {})
        for path in SharedPath(
            self.spark, self.path(f"{staged.folders[0]}/{_RANGE_COLUMN}=*")
        ).matches():
            folders[starts[int(path.rpartition("=")[2])]] = path.removeprefix(
                self.path("")
            )
        # An empty range has no directory, so it is merged into the preceding range.
        starts = [start for start in starts if start in folders]
        if not starts:
            return self._stage_ranges(name, df.limit(0), column, [])
        return replace(
            staged,
            folders=[folders[start] for start in starts],
            ranged_by=column,
            cuts=starts[1:],
        )

    def _further_cuts(
        self, ids: DataFrame, column: str, boundaries: list[int]
    ) -> list[int]:
        """Return additional boundaries that split the ranges in which `ids` has too many rows."""
        rows_per_range = int(
            self.spark.conf.get(RANGE_ROWS_SETTING, str(DEFAULT_RANGE_ROWS))
        )
        if estimate_size_bytes(ids) < rows_per_range:
            return []
        candidates = compute_range_boundaries(
            ids, column, ids.count() // rows_per_range
        )
        candidates_per_range = Counter(
            bisect.bisect_right(boundaries, candidate) for candidate in candidates
        )
        return [
            candidate
            for candidate in candidates
            if candidates_per_range[bisect.bisect_right(boundaries, candidate)] > 1
        ]

    def _folders_of(self, snapshot: Snapshot, keys_df: DataFrame) -> list[str]:
        """Prune a snapshot's directories to those that may contain the given keys."""
        if not snapshot.cuts or snapshot.ranged_by not in keys_df.columns:
            return snapshot.folders
        range_indices = (
            keys_df.select(get_range_index(snapshot.ranged_by, snapshot.cuts))
            .distinct()
            .collect()
        )
        return [snapshot.folders[index] for (index,) in sorted(range_indices)]

    def _rows_in(self, snapshot: Snapshot, folders: Sequence[str]) -> DataFrame:
        df = self._open(snapshot.schema, *(folders or snapshot.folders[:1]))
        return df if folders else df.limit(0)

    def _rows_by_range(self, snapshot: Snapshot, folders: Sequence[str]) -> DataFrame:
        """Like `_rows_in`, but each task reads from only one range or a few adjacent ones, so it rewrites few files."""
        folders_per_scan = len(folders) // _MAX_SCANS + 1
        starts = range(0, max(len(folders), 1), folders_per_scan)
        return union_all(
            self._rows_in(snapshot, folders[start : start + folders_per_scan])
            for start in starts
        )

    def _read_folders(self, schema: str, *folders: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self.path, folders))


def build_range_index(
    df: DataFrame, column: str, ids: DataFrame | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Write a temporary copy range-partitioned by `column`, and return a function for repeated lookups of a few keys."""
    store = TableStore.at(df.sparkSession, None)
    return functools.partial(store.scan, store.stage_ranged("index", df, column, ids))


def _to_nullable_ddl(df: DataFrame) -> str:
    return df.schema.toNullable().toDDL()
