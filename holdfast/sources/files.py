"""File utilities for any file system that Spark can access."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def fingerprint(self) -> int | None:
        """Hash the path, length and modification time of every data file under this path."""
        files_df = self.spark.read.load(
            self.path, format="binaryFile", recursiveFileLookup=True
        )
        return files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]

    def remove_at_exit(self) -> None:
        """Register a file or folder just created by this application for deletion on exit."""
        file_system, path = self._resolve()
        file_system.deleteOnExit(path)

    def remove(self) -> None:
        """Delete this path now if it was registered with `remove_at_exit`; otherwise do nothing."""
        file_system, path = self._resolve()
        if file_system.cancelDeleteOnExit(path):
            file_system.delete(path, True)

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        """Write a small JSON file, with the same guarantees as `write_bytes`."""
        self.write_bytes(json.dumps(content).encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file atomically. The file must not already exist."""
        file_system, path = self._resolve()
        if file_system.exists(path):
            raise FileExistsError(self.path)
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not file_system.rename(temp_path, path):
            raise FileExistsError(self.path)
