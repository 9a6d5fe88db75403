"""Hadoop file system helpers and scratch storage shared by all executors."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quotemill.session import is_local


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or ``[]`` if the directory is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def last_name(self) -> str | None:
        """Return the last entry of ``names``, if any, without fetching the others from the JVM."""
        sorted_entries = self._system.globStatus(self._path.suffix("/[^._]*"))
        return sorted_entries[-1].getPath().getName() if sorted_entries else None

    def read_text(self) -> str:
        """Read the whole file as text. Intended for small files."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. Never overwrites an existing file."""
        temp_path = self._path.getParent().suffix(f"/.{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(f"{self} was written by another job")

    def new_temporary_folder(self, label: str) -> Location:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{label}-{uuid4().hex}"
        self._system.mkdirs(temp_dir._path)
        self._system.deleteOnExit(temp_dir._path)
        return temp_dir

    @cached_property
    def _path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application.

    Only a local session may leave that setting out, and then gets a temporary folder.
    """
    root_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root_dir:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root_dir = _local_scratch_root()
    return str(Location(spark, root_dir).new_temporary_folder(label))


@contextmanager
def short_lived_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch directory and delete it when the context exits."""
    temp_dir = Location(spark, scratch_folder(spark, label))
    try:
        yield str(temp_dir)
    finally:
        temp_dir._system.delete(temp_dir._path, True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch storage and read it back.

    The result is computed only once and survives executor loss.
    """
    path = f"{scratch_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="quotemill-")
