"""Listing folders and storing small metadata files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# For a file stream's ``maxFileAge``. By default, Spark skips new files that are over a week older than the latest one.
UNLIMITED_FILE_AGE = "36500d"


class HadoopFolder:
    """A Hadoop file system wrapper rooted at ``folder``. Names are relative, and an empty name refers to the root."""

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        self._folder = folder
        self._system = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._new_path(f"{self._folder}/{name}")

    def address(self) -> str:
        """Return the folder's normalized, fully qualified URI."""
        return self._system.makeQualified(self._path("")).toString().rstrip("/")

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._path(name))

    def is_folder(self, name: str = "") -> bool:
        return self._system.getFileStatus(self._path(name)).isDirectory()

    def stamp(self, name: str = "") -> str:
        """Return a fingerprint of the file's size and modification time, which changes when it is rewritten."""
        status = self._system.getFileStatus(self._path(name))
        return f"{status.getLen()} bytes at {status.getModificationTime()}"

    def names(self, name: str = "") -> list[str]:
        """List a folder's entries in sorted order, excluding hidden ones. A missing folder yields an empty list."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def read_text(self, name: str = "") -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def row_group_middles(self, name: str = "") -> list[int]:
        """Return the byte offset of each row group's midpoint in a Parquet file. Only the footer is read."""
        reader = self._jvm.org.apache.parquet.hadoop.ParquetFileReader
        row_groups = reader.readFooter(
            self._system.getConf(), self._path(name)
        ).getBlocks()
        return sorted(
            group.getStartingPos() + group.getCompressedSize() // 2
            for group in row_groups
        )

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` rather than overwrite an existing file."""
        temp_path = self._path(f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._path(name)):
            raise FileExistsError(f"{self._folder}/{name}")

    def make_temporary_folder(self) -> str:
        """Create a uniquely named folder that is deleted when the Spark application exits."""
        name = f"scratch-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(name))
        self._system.deleteOnExit(self._path(name))
        return f"{self._folder}/{name}"

    @contextmanager
    def passing_folder(self) -> Iterator[str]:
        """Yield a temporary folder that is deleted when the context exits."""
        temp_folder = self.make_temporary_folder()
        try:
            yield temp_folder
        finally:
            self._system.delete(self._new_path(temp_folder), True)
