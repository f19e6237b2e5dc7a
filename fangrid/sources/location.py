"""A Hadoop FileSystem path wrapper for file operations that the DataFrame API does not provide."""

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path)
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path.rstrip('/')}/{name}")

    def absolute(self) -> str:
        return self._fs.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def existing(self) -> "Location":
        if not self.exists():
            raise FileNotFoundError(f"{self.path} does not exist")
        return self

    def is_folder(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._hadoop_path).isDirectory()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._hadoop_path)
        )

    def entry_count(self) -> int:
        return len(self._fs.listStatus(self._hadoop_path))

    def holds(self, pattern: str) -> bool:
        """Return whether this is a directory containing an entry that matches the glob `pattern`."""
        return (
            self.is_folder()
            and len(self._fs.globStatus((self / pattern)._hadoop_path) or ()) > 0
        )

    def signature(self) -> str | None:
        """Hash the name, size and modification time of every file at or below this path. Return None if missing."""
        if not self.exists():
            return None
        digest = 0
        pending_paths = [("", self._hadoop_path)]
        while pending_paths:
            prefix, path = pending_paths.pop()
            for status in self._fs.listStatus(path):
                name = f"{prefix}/{status.getPath().getName()}"
                if status.isDirectory():
                    pending_paths.append((name, status.getPath()))
                else:
                    metadata = (
                        f"{name} {status.getLen()} {status.getModificationTime()}"
                    )
                    digest ^= int(hashlib.sha256(metadata.encode()).hexdigest(), 16)
        return f"{digest:064x}"

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_temporary_folder(self) -> None:
        """Create this directory and mark it for deletion on application exit. It must not already exist."""
        self._make_new_folder()
        self._fs.deleteOnExit(self._hadoop_path)

    @contextmanager
    def passing_folder(self) -> Iterator[None]:
        """Create this directory and delete it when the context exits. It must not already exist."""
        self._make_new_folder()
        try:
            yield
        finally:
            self._fs.delete(self._hadoop_path, True)

    def _make_new_folder(self) -> None:
        if self.exists():
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._hadoop_path)
