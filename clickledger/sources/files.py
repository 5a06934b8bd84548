"""Small control files and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class SharedPath:
    """A local, HDFS or object store path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self._spark = spark
        self.uri = uri.rstrip("/")
        self.handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        self.filesystem = self.handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self.filesystem.exists(self.handle)

    def is_folder(self) -> bool:
        return self.filesystem.isDirectory(self.handle)

    def total_bytes(self) -> int:
        return self.filesystem.getContentSummary(self.handle).getLength()

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self.filesystem.makeQualified(self.handle).toUri().getPath()

    def child_names(self) -> list[str]:
        """Return the entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self.filesystem.listStatus(self.handle)
        ]

    def read_json(self) -> Any:
        stream = self.filesystem.open(self.handle)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, content: Any) -> None:
        """Write JSON atomically by renaming a temporary file. The target must not already exist."""
        folder, _, name = self.uri.rpartition("/")
        temp_path = SharedPath(self._spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
        stream = self.filesystem.create(temp_path.handle, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.exists() or not self.filesystem.rename(temp_path.handle, self.handle):
            raise FileExistsError(f"Another writer has already published {self.uri}")
