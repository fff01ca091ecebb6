"""File system utilities for listing, renaming and small-file I/O via the Hadoop FileSystem API."""

import re
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime, timedelta

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class FileStatus:
    """Metadata for a file or directory. ``modified_at`` is in UTC."""

    path: str
    is_folder: bool
    size: int
    modified_at: datetime

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_status(spark: SparkSession, path: str) -> FileStatus:
    """Return the status of ``path``, which must exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return _to_file_status(fs.getFileStatus(hadoop_path))


def list_directory(spark: SparkSession, directory: str) -> list[FileStatus]:
    """List ``directory`` non-recursively, returning an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [_to_file_status(status) for status in fs.listStatus(hadoop_path)]


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename ``source`` to ``destination``, which must not already exist."""
    fs, destination_path = resolve_hadoop_path(spark, destination)
    if fs.exists(destination_path):
        raise FileExistsError(destination)
    fs.mkdirs(destination_path.getParent())
    if not fs.rename(resolve_hadoop_path(spark, source)[1], destination_path):
        raise OSError(f"could not move {source} to {destination}")


def is_complete(spark: SparkSession, table_path: str) -> bool:
    """Return whether ``table_path`` has a success marker, meaning its write has finished."""
    return exists(spark, f"{table_path}/{SUCCESS_MARKER}")


def write_success_marker(spark: SparkSession, table_path: str) -> None:
    """Write the success marker that tells readers ``table_path`` is complete."""
    write_text(spark, f"{table_path}/{SUCCESS_MARKER}", "")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def read_bytes(spark: SparkSession, path: str, offset: int, length: int) -> bytes:
    """Read ``length`` bytes starting at ``offset``, or fewer if the file ends first."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        stream.seek(offset)
        return bytes(stream.readNBytes(length))


def _to_file_status(status: JavaObject) -> FileStatus:
    modified_at = datetime(1970, 1, 1) + timedelta(
        milliseconds=status.getModificationTime()
    )
    return FileStatus(
        status.getPath().toString(), status.isDirectory(), status.getLen(), modified_at
    )
