"""File system helpers for local, HDFS and object store paths."""

from typing import Self

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._root = self._hadoop.Path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def is_file(self) -> bool:
        return self._files.isFile(self._root)

    def find(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._hadoop.Path(self._root, pattern)) or []
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop.Path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small text file."""
        stream = self._files.create(self._hadoop.Path(self._root, name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories created by the current job."""
        self._files.delete(self._root, True)
