"""Read and write small metadata files on any file system Spark is configured to access."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, so that equivalent paths compare equal."""
        return self._system.makeQualified(self._child("")).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self.has("")

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists at the relative path ``name``."""
        return self._system.exists(self._child(name))

    def names(self) -> Iterator[str]:
        """Lazily yield the names of the directory's direct children."""
        if self.exists():
            entries = self._system.listStatusIterator(self._child(""))
            while entries.hasNext():
                yield entries.next().getPath().getName()

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory. Use only on directories the running job created."""
        self._system.delete(self._child(name), True)

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._system.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, value: Any) -> None:
        """Atomically write ``value`` to a new JSON file."""
        self.publish(name, json.dumps(value, indent=1).encode())

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._child(name)):
            raise FileExistsError(
                f"Another writer has already created {self.path}/{name}."
            )


class Journal:
    """An append-only log of numbered JSON files. The highest-numbered entry is the current one."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        latest_file = max(
            (name for name in self._folder.names() if name.endswith(".json")),
            default="",
        )
        self.number = int(latest_file.removesuffix(".json") or 0)
        self.latest: dict[str, Any] = (
            self._folder.read_json(latest_file) if latest_file else {}
        )

    def append(self, entry: dict[str, Any]) -> None:
        """Append the next entry, failing if another writer has already used its sequence number."""
        self._folder.publish_json(f"{self.number + 1:010d}.json", entry)
        self.number, self.latest = self.number + 1, entry
