"""Path utilities for any file system that Spark can write to."""

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class HadoopPath:
    """A path accessed through the Hadoop FileSystem API using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def glob(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path) or ()
        ]

    def child_names(self) -> list[str]:
        statuses = self._files.listStatus(self._path) if self.exists() else ()
        return [status.getPath().getName() for status in statuses]

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, text: str = "") -> None:
        """Atomically create a small file. Fails if the path already exists."""
        temp_path = self._path.suffix(f".pending-{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        self._move(temp_path, self._path)

    def make_temporary_folder(self) -> None:
        """Create a new directory that is deleted recursively when the Spark application exits."""
        if self.exists() or not self._files.mkdirs(self._path):
            raise OSError(f"cannot make a new folder {self._path}")
        self._files.deleteOnExit(self._path)

    def rename(self, target: str) -> None:
        """Move this path to ``target``, which must not already exist."""
        self._move(self._path, self._make_path(target))

    def set_modified(self, epoch_seconds: int) -> None:
        self._files.setTimes(self._path, epoch_seconds * 1000, -1)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def _move(self, source: JavaObject, target: JavaObject) -> None:
        if self._files.exists(target) or not self._files.rename(source, target):
            raise OSError(f"cannot rename {source} to {target}")
