"""Helpers for small metadata files and folder listings on any Hadoop-compatible file system."""

import json
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import SparkSession


class Files:
    """Wraps the Hadoop FileSystem operations that the DataFrame API does not provide."""

    def __init__(self, spark: SparkSession | SparkContext, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, so the path resolves the same way on every node."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def is_folder(self, path: str) -> bool:
        return (
            self.exists(path)
            and self._system.getFileStatus(self._path(path)).isDirectory()
        )

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder is missing."""
        if not self.exists(folder):
            return []
        entries = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )
        return sorted(name for name in entries if not name.startswith((".", "_")))

    def identify(self, uri: str) -> tuple[str, int]:
        """Return a file's decoded URI and a fingerprint of its modification time and size."""
        status = self._system.getFileStatus(self._path(unquote(uri)))
        return unquote(uri), status.getModificationTime() << 48 | status.getLen()

    def read_json(self, path: str) -> Any:
        stream = self._system.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, path: str, content: Any) -> None:
        """Atomically create a new JSON file, so readers never see a partial write."""
        temp_path = self._path(self._path(path).getParent(), f".draft-{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(f"{path} was written by another run")

    def create_temporary_folder(self, folder: str) -> None:
        """Create a new folder that is removed when the application ends."""
        if self.exists(folder):
            raise FileExistsError(folder)
        self._system.mkdirs(self._path(folder))
        self._system.deleteOnExit(self._path(folder))
