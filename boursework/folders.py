"""Helpers for cluster file system paths and the shared directory for intermediate results."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StoragePath:
    """A file or directory on any file system accessible to the Spark session."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it doesn't exist."""
        file_system, path = self._resolve()
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        return [entry.getPath().getName() for entry in entries]

    def qualified(self) -> str:
        """Return the fully qualified path, including scheme and host, without URL encoding."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def touch(self) -> None:
        """Create an empty file."""
        file_system, path = self._resolve()
        file_system.create(path).close()

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self.uri)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


class TempDirectory:
    """A uniquely named directory owned by this run. No other kind of directory is ever deleted."""

    def __init__(self, parent: StoragePath) -> None:
        self.location = parent / uuid.uuid4().hex

    def discard(self, marker: str = "_SUCCESS") -> None:
        """Delete the completion marker first, then the directory."""
        for target in (self.location / marker, self.location):
            file_system, path = target._resolve()
            file_system.delete(path, True)


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a qualified URI to a PyArrow file system (e.g. HDFS, S3) and path for use in tasks."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))


def get_checkpoint_dir(spark: SparkSession) -> StoragePath:
    """The folder that ``spark.checkpoint.dir`` names and all executors share.

    Only a session in a single process may go without the setting. It uses the session's own
    folder below ``spark.local.dir``, which Spark clears when the session ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return StoragePath(spark, checkpoint_dir or SparkFiles.getRootDirectory())


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique temporary path under the checkpoint directory."""
    return (get_checkpoint_dir(spark) / f"boursework-{uuid.uuid4().hex}").uri
