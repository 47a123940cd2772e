"""Basic file operations for any file system that Spark supports."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import SparkSession


class DataFile(NamedTuple):
    path: str
    size: int
    modified: int


class Location:
    """A file or directory identified by a Spark-compatible path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        return (
            [status.getPath().getName() for status in self._fs.listStatus(self._path)]
            if self.exists()
            else []
        )

    def size(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def data_files(self) -> list[DataFile]:
        """List data files recursively in path order. Like Spark, skip empty files and ``_*`` or ``.*`` names."""
        files = []
        for status in self._fs.listStatus(self._path) if self.exists() else []:
            path = status.getPath().toString()
            if path.rpartition("/")[2].startswith(("_", ".")):
                continue
            if status.isDirectory():
                files += Location(self.spark, path).data_files()
            elif size := status.getLen():
                files.append(DataFile(path, size, status.getModificationTime()))
        return sorted(files)

    def read_bytes(self, offset: int = 0) -> bytes:
        """Read from byte ``offset`` to the end of the file."""
        stream = self._fs.open(self._path)
        try:
            stream.seek(offset)
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def create_text(self, text: str) -> None:
        """Write text to a new file, failing if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_as(self, target: Location) -> bool:
        """Rename this file or directory to ``target``. Returns False if the target already exists."""
        if target.exists():
            return False
        if self._fs.rename(self._path, target._path):
            return True
        if target.exists():
            return False
        raise OSError(f"could not rename {self.path} to {target.path}")


class CreatedFileTracker:
    """Tracks the files and directories this process created under ``root``. Only these may be deleted."""

    def __init__(self, root: Location):
        self._root = root
        self._names: set[str] = set()

    def add(self, names: Iterable[str]) -> None:
        self._names.update(names)

    def remove_all_but(self, retained_names: set[str]) -> None:
        """Delete all tracked paths except ``retained_names`` and their parent directories."""
        unused_names = (
            self._names
            - retained_names
            - {name.rpartition("/")[0] for name in retained_names}
        )
        for location in (self._root / name for name in unused_names):
            location._fs.delete(location._path, True)
        self._names -= unused_names
