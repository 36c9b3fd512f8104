"""Small-file operations on any Hadoop-compatible file system (HDFS, an object store or a local disk)."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession


class SharedPath:
    """A path accessed through the Hadoop FileSystem API, which Spark's own readers also use."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._system.makeQualified(self._path).toString()

    @property
    def name(self) -> str:
        return self._path.getName()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def matches(self) -> list[str]:
        """Treat the path as a glob and return all its matches."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path) or ()
        ]

    def last_match(self) -> "SharedPath | None":
        """Treat the path as a glob and return its last match in lexicographic order."""
        matches = self._system.globStatus(self._path)
        return (
            SharedPath(self._spark, matches[len(matches) - 1].getPath().toString())
            if matches
            else None
        )

    def move_to(self, target: "SharedPath") -> None:
        """Rename this file or folder. An existing target is never overwritten."""
        if target.exists():
            raise FileExistsError(str(target))
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically by renaming a temporary file. An existing file is never overwritten."""
        if self.exists():
            raise FileExistsError(str(self))
        temp_file = SharedPath(
            self._spark,
            f"{self._path.getParent().toString()}/.draft-{uuid.uuid4().hex}",
        )
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_file._path, self._path):
            raise OSError(f"could not create {self}")


class ManagedFolder(SharedPath):
    """A new, uniquely named folder. This is the only kind of path the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(
            spark,
            f"{parent}/{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}",
        )

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
