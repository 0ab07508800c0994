"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from contextlib import closing
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _hadoop_file_system(spark: SparkSession, location: str) -> JavaObject:
    return _hadoop_path(spark, location).getFileSystem(spark._jsc.hadoopConfiguration())


class FileSystem:
    """Operations on small files in the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = partial(_hadoop_path, spark)
        self._hadoop = _hadoop_file_system(spark, location)

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._hadoop.exists(self._path(path))

    def subfolders(self, path: str) -> list[str]:
        """List the names of the immediate subfolders of ``path``."""
        return [
            entry.getPath().getName()
            for entry in self._hadoop.listStatus(self._path(path))
            if entry.isDirectory()
        ]

    def read_text(self, path: str) -> str:
        """Read an entire UTF-8 file."""
        with closing(self._hadoop.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, path: str, text: str) -> None:
        """Create a file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        with closing(self._hadoop.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists(path) or not self._hadoop.rename(temp_path, self._path(path)):
            raise FileExistsError(path)


class ScratchFolder:
    """A uniquely named temporary folder under ``parent``. These are the only folders the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/scratch-{uuid.uuid4().hex}"
        self._folder = _hadoop_path(spark, self.path)
        self._hadoop = _hadoop_file_system(spark, self.path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._hadoop.delete(self._folder, True)

    def remove_on_exit(self) -> None:
        """Register the folder for deletion when the application exits."""
        self._hadoop.mkdirs(self._folder)
        self._hadoop.deleteOnExit(self._folder)
