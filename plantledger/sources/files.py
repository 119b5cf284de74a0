"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file rather than a folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def find_last_file_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last file name matching a glob pattern, or None."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def list_partition_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the paths of the ``column=value`` partition folders directly under ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return [f"{path}/{name}" for name in names if "=" in name]


def stamp(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the total size and latest modification time of a file or of a folder's files."""
    fs, hadoop_path = _resolve_path(spark, path)
    statuses = list(fs.listStatus(hadoop_path))
    last_modified = max(
        (status.getModificationTime() for status in statuses), default=0
    )
    return sum(status.getLen() for status in statuses), last_modified


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically; raise ``FileExistsError`` if the path exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


class TemporaryFolder:
    """A new, uniquely named folder under ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent.rstrip('/')}/plantledger-{uuid4().hex}"
        self._system, self._location = _resolve_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
