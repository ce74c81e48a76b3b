"""File operations missing from Spark's readers and writers, for any Spark-supported file system."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop-compatible file system, such as `hdfs://`, `s3a://` or local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._child("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._path_type(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._files.makeQualified(self._child("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the total size of a file or directory in bytes, or 0 if it does not exist."""
        if not self.exists(name):
            return 0
        return self._files.getContentSummary(self._child(name)).getLength()

    def _entries(self) -> list:
        return list(self._files.listStatus(self._child(""))) if self.exists() else []

    def names(self) -> list[str]:
        """Return sorted entry names, or [] if the directory is missing. Other errors propagate."""
        return sorted(entry.getPath().getName() for entry in self._entries())

    def subfolders(self) -> list[str]:
        return sorted(
            entry.getPath().getName()
            for entry in self._entries()
            if entry.isDirectory()
        )

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._path_type(
            self._child(name).getParent(), f"_{uuid.uuid4().hex}.draft"
        )
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(content)
        if self.exists(name) or not self._files.rename(temp_path, self._child(name)):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def move(self, name: str, new_name: str) -> None:
        """Move an entry within this directory. The destination must not exist."""
        target = self._child(new_name)
        self._files.mkdirs(target.getParent())
        if self.exists(new_name) or not self._files.rename(self._child(name), target):
            raise OSError(f"Could not move {name} to {new_name} in {self.path}.")

    def claim(self) -> Callable[[], object]:
        """Check that this path is unused and return a callback that deletes it recursively.

        The callback is the only way to delete the directory, and an existing path raises
        `FileExistsError`, so pre-existing data is never deleted.
        """
        if self.exists():
            raise FileExistsError(self.path)
        return lambda: self._files.delete(self._child(""), True)

    @contextmanager
    def temporary(self) -> Iterator[None]:
        """Create this directory on entry and delete it on exit. It must not already exist."""
        cleanup = self.claim()
        self._files.mkdirs(self._child(""))
        try:
            yield
        finally:
            cleanup()
