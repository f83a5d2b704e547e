"""Caching and materialization helpers for reusing a result. All tolerate executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from boursework.folders import TempDirectory, new_temp_path, get_checkpoint_dir
from boursework.session import switched_on

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache the rows for the duration of a ``with`` block. Lost partitions are recomputed."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist()
    try:
        # Spark decides a cache is fully loaded by counting computed partitions. If two plan branches
        # populate it concurrently, some are counted twice and a branch can be pruned as empty.
        rows.write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def materialized(rows: DataFrame) -> DataFrame:
    """Write the rows to a table in the cluster's shared directory and read them back.

    This truncates their lineage and gives the optimizer accurate size statistics.
    """
    return _materialize(rows, new_temp_path(rows.sparkSession))


class Workspace:
    """Manages a job's intermediate tables in the shared directory and deletes them on exit."""

    def __init__(self) -> None:
        self._tables: list[tuple[DataFrame, TempDirectory]] = []

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*(table for table, _ in self._tables))

    def table(self, rows: DataFrame) -> DataFrame:
        """Like ``materialized``, but the table only exists until it is released."""
        folder = TempDirectory(get_checkpoint_dir(rows.sparkSession))
        table = _materialize(rows, folder.location.uri)
        self._tables.append((table, folder))
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables that are no longer needed. DataFrames not from this workspace are ignored."""
        released_ids = set(map(id, tables))
        for table, folder in self._tables:
            if id(table) in released_ids:
                folder.discard()
        self._tables = [
            entry for entry in self._tables if id(entry[0]) not in released_ids
        ]


def _materialize(rows: DataFrame, folder: str) -> DataFrame:
    """Write the rows to Parquet and read them back, freeing the unneeded shuffle files immediately."""
    spark = rows.sparkSession
    with switched_on(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(folder, compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder)
