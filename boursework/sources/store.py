"""A table store backed by Spark's file sources.

Every write except ``append`` is idempotent and can be retried after an interruption without losing
or duplicating rows. Each table supports one writer at a time.
"""

from __future__ import annotations

import logging
import secrets
import time
from collections.abc import Callable, Collection, Mapping
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boursework.folders import StoragePath, TempDirectory, new_temp_path
from boursework.operators.common.joins import can_broadcast, anti_join
from boursework.operators.common.reuse import cached
from boursework.sources.inputs import BATCH_BYTES
from boursework.sources.tables import Table

_log = logging.getLogger(__name__)

# By default, JSON output drops null fields and uses millisecond timestamps in the session zone.
_FORMAT_OPTIONS = {
    "json": {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
        "timeZone": "UTC",
        "ignoreNullFields": "false",
    },
}

# A partition is identified by its partition column values.
Partition = tuple[int | str | date | None, ...]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Marker files.
_SEEDED_MARKER = "_SEEDED"
_READY_MARKER = "_READY"
_PUBLISHED_MARKER = "_PUBLISHED"


class Store:
    """A set of Parquet, ORC or JSON Lines tables under ``root``, with one folder per table.

    Use ``read_only=True`` to read the store while a job may be writing to it. ``options`` are
    additional file source options, such as compression.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        read_only: bool = False,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.root = StoragePath(spark, root)
        self.file_format = file_format
        self.read_only = read_only
        self._options = _FORMAT_OPTIONS.get(file_format, {}) | dict(options or {})

    @classmethod
    def scratch(cls, spark: SparkSession, file_format: str = "parquet") -> Store:
        """Create an empty temporary store in the cluster's shared folder."""
        return cls(spark, new_temp_path(spark), file_format)

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this store."""
        return (self.root / "_progress" / stream_name).uri

    def claim(self, table: Table, writer: str) -> None:
        """Reserve a table for one writer, so jobs with incompatible write modes can't share it."""
        self._require_writable()
        writers_folder = self.root / "_writers" / table.name
        if other_writers := set(writers_folder.names()) - {writer}:
            raise RuntimeError(
                f"{table.name} belongs to {other_writers.pop()}, not to {writer}"
            )
        (writers_folder / writer).touch()

    def exists(self, table: Table) -> bool:
        """Return whether the table has ever been written."""
        self._finish_interrupted_merge(table)
        return (self.root / table.name).exists()

    def partitions(self, table: Table) -> list[Partition]:
        """List the table's existing partitions."""
        return list(self._partition_folders(table))

    def read(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read a table with its declared schema. The result is empty if the table doesn't exist.

        If ``partitions`` is given, all other partitions are pruned before their files are listed.
        """
        folder = self.root / table.name
        if partitions is None:
            paths = [folder] if self.exists(table) else []
        else:
            partition_folders = self._partition_folders(table)
            paths = [
                partition_folders[partition]
                for partition in partition_folders
                if partition in partitions
            ]
        if paths:
            return self._load(table, folder, paths)
        null_exprs = (
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in table.columns.items()
        )
        return self.spark.range(1).selectExpr(*null_exprs).filter("false")

    def stream(self, table: Table) -> DataFrame:
        """Read a table as a file stream. The table must be non-empty and append-only."""
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=BATCH_BYTES, **self._options
        )
        return reader.load((self.root / table.name).uri, self.file_format, table.ddl)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append without deduplicating. An empty batch adds no files to a partitioned table."""
        self._finish_interrupted_merge(table)
        self._write(table, _repartition_for_write(table, df), "append")

    def append_new(self, table: Table, df: DataFrame) -> None:
        """Append rows whose key is not yet in the table, using null-safe key comparison."""
        if not self.exists(table):
            self.append(table, df)
            return
        with cached(_conform_to_schema(table, df)) as batch_df:
            batch_keys_df, existing_keys_df = batch_df.select(*table.key), self.read(
                table
            ).select(*table.key)
            # Broadcast a small batch's keys to filter the existing keys without shuffling them.
            if can_broadcast(batch_keys_df):
                existing_keys_df = _join_on_keys(
                    existing_keys_df, F.broadcast(batch_keys_df), "left_semi"
                )
            self.append(table, _join_on_keys(batch_df, existing_keys_df, "left_anti"))

    def seed(self, table: Table, df: DataFrame) -> None:
        """Run the table's initial load. Once it has completed, later calls are no-ops."""
        marker = self.root / table.name / _SEEDED_MARKER
        if marker.exists():
            return
        if self.exists(table):
            existing_keys_df = self.read(table).select(*table.key)
            df = _join_on_keys(
                _conform_to_schema(table, df), existing_keys_df, "left_anti"
            )
        self.append(table, df)
        marker.touch()

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[Partition] = (),
        gathered: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving the others untouched.

        Any listed ``partitions`` are overwritten even if that leaves them empty. Set ``gathered``
        to skip the shuffle when each task already holds rows for only a few table partitions.
        """
        self._finish_interrupted_merge(table)
        if partitions and (
            stale_partitions := set(partitions) & set(self.partitions(table))
        ):
            with cached(df) as df:
                self._empty(table, stale_partitions - collect_partitions(table, df))
                self.replace(table, df, gathered=gathered)
        else:
            output_df = (
                _conform_to_schema(table, df)
                if gathered
                else _repartition_for_write(table, df)
            )
            self._write(table, output_df, "overwrite")

    def merge(
        self,
        table: Table,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        partitions: Collection[Partition] = (),
    ) -> None:
        """Overwrite the partitions in ``df`` and ``partitions`` with ``merge_fn(existing_df, df)``.

        Partition overwrite is not atomic, and the existing partitions are the only copy of their
        data. The result is therefore fully staged first; after an interruption, the next access
        publishes it. If all partitions are new, no data is at risk and they are written directly.
        """
        self._require_writable()
        if not self.exists(table):
            self.replace(table, merge_fn(self.read(table), df))
            return
        staging = TempDirectory(self._staging_root(table))
        with cached(df) as df:
            existing_df = self.read(
                table, collect_partitions(table, df) | set(partitions)
            )
            if not existing_df.inputFiles():
                self.replace(table, merge_fn(existing_df, df))
                return
            merged_df = _repartition_for_write(table, merge_fn(existing_df, df))
            merged_df.write.save(
                staging.location.uri, self.file_format, **self._options
            )
        (staging.location / _READY_MARKER).touch()
        self._publish(table, staging.location)
        if partitions:
            staged_df = self._load(table, staging.location, [staging.location])
            self._empty(table, set(partitions) - collect_partitions(table, staged_df))
        staging.discard(_READY_MARKER)

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Insert rows, replacing any existing rows with the same key."""
        if set(table.key) == set(table.partition_by):
            self.replace(table, df)
        else:
            self.merge(
                table,
                df,
                lambda existing_df, new_df: anti_join(
                    existing_df, new_df, table.key
                ).unionByName(new_df),
            )

    def _finish_interrupted_merge(self, table: Table) -> None:
        if self.read_only:
            return
        for name in self._staging_root(table).names():
            staging_path = self._staging_root(table) / name
            if (staging_path / _READY_MARKER).exists() and not (
                staging_path / _PUBLISHED_MARKER
            ).exists():
                self._publish(table, staging_path)
                (staging_path / _PUBLISHED_MARKER).touch()

    def _publish(self, table: Table, staging_path: StoragePath) -> None:
        self._write(table, self._load(table, staging_path, [staging_path]), "overwrite")

    def _empty(self, table: Table, partitions: Collection[Partition]) -> None:
        """Truncate partitions explicitly, since dynamic overwrite skips those with no new rows."""
        self._require_writable()
        empty_df = self.read(table, ()).drop(*table.partition_by)
        for partition, folder in self._partition_folders(table).items():
            if partition in partitions:
                empty_df.write.save(folder.uri, self.file_format, "overwrite")

    def _staging_root(self, table: Table) -> StoragePath:
        return self.root / "_staging" / table.name

    def _partition_folders(self, table: Table) -> dict[Partition, StoragePath]:
        folders = {(): self.root / table.name} if self.exists(table) else {}
        for column in table.partition_by:
            folders = {
                (*values, _parse_partition_value(name, table.columns[column])): folder
                / name
                for values, folder in folders.items()
                for name in folder.names()
                if name.startswith(f"{column}=")
            }
        return folders

    def _load(
        self, table: Table, base_path: StoragePath, paths: list[StoragePath]
    ) -> DataFrame:
        reader = self.spark.read.options(basePath=base_path.uri, **self._options)
        df = reader.load([path.uri for path in paths], self.file_format, table.ddl)
        return df.selectExpr(*table.columns)

    def _write(self, table: Table, df: DataFrame, mode: str) -> None:
        self._require_writable()
        options = self._options | {
            "partitionOverwriteMode": "dynamic",
            # With the default attempt ID, a job would also commit files left by a killed job.
            "mapreduce.job.application.attempt.id": secrets.randbelow(1 << 31),
        }
        folder = self.root / table.name
        start_time = time.monotonic()
        df.write.save(
            folder.uri, self.file_format, mode, list(table.partition_by), **options
        )
        _log.info(
            "wrote %s (%s) in %.1f s", folder.uri, mode, time.monotonic() - start_time
        )

    def _require_writable(self) -> None:
        if self.read_only:
            raise PermissionError(f"the store at {self.root.uri} was opened read-only")


def collect_partitions(table: Table, df: DataFrame) -> set[Partition]:
    """Collect the distinct table partitions in ``df``: at most one per period or outcome."""
    if not table.partition_by:
        return {()}
    return set(map(tuple, df.select(*table.partition_by).distinct().collect()))


def _parse_partition_value(folder_name: str, data_type: str) -> int | str | date | None:
    raw_value = folder_name.partition("=")[2]
    parse = {"int": int, "string": unquote, "date": date.fromisoformat}[data_type]
    return None if raw_value == _NULL_PARTITION else parse(raw_value)


def _join_on_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    join_condition = " AND ".join(
        f"own.{name} <=> other.{name}" for name in keys_df.columns
    )
    return df.alias("own").join(keys_df.alias("other"), F.expr(join_condition), how)


def _conform_to_schema(table: Table, df: DataFrame) -> DataFrame:
    """Select the table's columns and cast them to their declared types."""
    missing_columns = set(table.optional) - set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({'NULL' if name in missing_columns else name} AS {data_type}) AS {name}"
            for name, data_type in table.columns.items()
        )
    )


def _repartition_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Conform to the schema and repartition to avoid small files; large partitions are split."""
    conformed_df = _conform_to_schema(table, df)
    if "date" in table.partition_by:
        # With many small date partitions, opening files dominates, so spread it across all cores.
        return conformed_df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, "date"
        )
    return (
        conformed_df.hint("rebalance", *table.partition_by)
        if table.partition_by
        else conformed_df
    )
