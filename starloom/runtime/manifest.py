"""A small JSON manifest that tracks the current output folders and is updated atomically.

Spark's `overwrite` mode clears a folder before writing, so a failed job leaves readers with no data. Jobs
instead write to a new folder and then commit its path to the manifest.
"""

import json
import threading
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import SparkSession

from starloom.runtime.files import SharedPath

_UPDATE_LOCK = threading.Lock()


class Manifest:
    """Versioned files in `<folder>/_manifest`; the latest is current. Only one application may write at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = f"{folder}/_manifest"
        latest = SharedPath(spark, f"{self._folder}/*.json").last_match()
        self._text = (
            latest.read_text()
            if latest
            else json.dumps({"version": 0, "tables": {}, "marks": {}})
        )

    def read(self) -> dict[str, Any]:
        """Return the current manifest. The folder is listed only once; reads then probe for the next version."""
        document = json.loads(self._text)
        while (next_file := self._file(document["version"] + 1)).exists():
            self._text = text = next_file.read_text()
            document = json.loads(text)
        return document

    def update(
        self,
        tables: Mapping[str, Any],
        marks: Mapping[str, Any],
        validate: Callable[[Mapping[str, Any]], None],
    ) -> None:
        """Atomically upsert the given entries. `validate` receives the current tables first and may raise to abort."""
        with _UPDATE_LOCK:
            document = self.read()
            validate(document["tables"])
            document["version"] += 1
            document["tables"].update(tables)
            document["marks"].update(marks)
            self._file(document["version"]).create_text(json.dumps(document, indent=1))

    def _file(self, version: int) -> SharedPath:
        return SharedPath(self._spark, f"{self._folder}/{version:012}.json")
