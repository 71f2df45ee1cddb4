"""Lightweight metadata operations on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

# Write options for job-internal output, which needs no `_SUCCESS` marker.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


class FileSystem:
    """Wrapper around the Hadoop file system for `location`. It only deletes its own temporary folders."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under `path`."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching `pattern`, sorted by name."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern)) or ()
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the last path in `glob(pattern)`, if any, without fetching the others from the JVM."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def rename(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def set_modified(self, path: str, epoch_millis: int) -> None:
        self._fs.setTimes(self._path(path), epoch_millis, -1)

    def read_json(self, path: str) -> Any:
        stream = self._fs.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, value: Any) -> None:
        self.write_bytes(path, json.dumps(value).encode() + b"\n")

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_path, path)

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a unique path under `parent` and delete anything left there on exit."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        try:
            yield path
        finally:
            self._fs.delete(self._path(path), True)

    def application_folder(self, parent: str, prefix: str) -> str:
        """Create a unique folder under `parent` that is deleted when the Spark application exits."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(path)
        self._fs.deleteOnExit(self._path(path))
        return path
