"""Readers for downloaded filing archives.

An input folder provides them either as the ``filing_archives`` table or as raw files in a landing
folder of the same name. Raw files carry no source URL, so it is looked up in ``download_log``.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boursework.folders import StoragePath, resolve_arrow_path
from boursework.operators.common.reuse import materialized
from boursework.operators.common.rowwise import flat_map_rows
from boursework.sources.inputs import (
    DOWNLOAD_LOG,
    FILING_ARCHIVES,
    read_for_parsing,
    read_table,
    stream_table,
)

_FILE_ENTRY_SCHEMA = "path string, modified timestamp, size bigint"


def read_downloads(
    spark: SparkSession, input_folder: str, keep_empty: bool = False
) -> DataFrame:
    """Read archives from the landing folder if it exists, otherwise from the input table."""
    input_path = StoragePath(spark, input_folder)
    if not (landing_path := input_path / FILING_ARCHIVES.name).exists():
        return read_for_parsing(spark, input_folder, FILING_ARCHIVES)
    has_log = (input_path / f"{DOWNLOAD_LOG.name}.parquet").exists()
    log_df = read_table(spark, input_folder, DOWNLOAD_LOG) if has_log else None
    return scan_archives(spark, landing_path.uri, log_df, keep_empty)


def stream_downloads(spark: SparkSession, input_folder: str) -> DataFrame:
    """Read archives for an incremental run: the table as a stream, or the landing folder in batch.

    Spark's streaming file source would skip some landing files as hidden because of their names.
    """
    if (StoragePath(spark, input_folder) / FILING_ARCHIVES.name).exists():
        return read_downloads(spark, input_folder)
    return stream_table(spark, input_folder, FILING_ARCHIVES)


def scan_archives(
    spark: SparkSession,
    folder: str,
    log_df: DataFrame | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """Recursively read ``.zip`` files, including hidden ones, into the ``filing_archives`` schema.

    Paths are relative to ``folder``. Listing runs on the executors, and a file is only opened if
    its content is used. ``source_url`` is the maximum URL for the path in ``log_df``, or null.
    Empty files are skipped unless ``keep_empty`` is set, for jobs that must account for them.
    """
    root_uri = StoragePath(spark, folder).qualified()
    parallelism = spark.sparkContext.defaultParallelism
    min_bytes = 0 if keep_empty else 1

    def list_entries(subfolder: str, recursive: bool) -> Iterator[tuple]:
        file_system, root_path = resolve_arrow_path(root_uri)
        selector = FileSelector(
            f"{root_path}/{subfolder}".rstrip("/"), recursive=recursive
        )
        for entry in file_system.get_file_info(selector):
            yield entry.path[len(root_path) + 1 :], entry.mtime, (
                entry.size if entry.is_file else None
            )

    def expand_entry(path: str, modified: object, size: int | None) -> Iterator[tuple]:
        yield from (
            list_entries(path, True) if size is None else [(path, modified, size)]
        )

    @F.arrow_udf("binary")
    def read_content(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        file_system, root_path = resolve_arrow_path(root_uri)
        for path in (path for batch in batches for path in batch.to_pylist()):
            with file_system.open_input_stream(
                f"{root_path}/{path}", compression=None
            ) as file:
                yield pa.array([file.read()], pa.binary())

    single_row_df = spark.range(1, numPartitions=1)
    top_level_df = flat_map_rows(
        single_row_df, lambda _: list_entries("", False), ["id"], _FILE_ENTRY_SCHEMA, []
    )
    entries_df = flat_map_rows(
        top_level_df.repartition(parallelism, "path"),
        expand_entry,
        top_level_df.columns,
        _FILE_ENTRY_SCHEMA,
        [],
    )
    files_df = entries_df.filter(
        F.col("path").endswith(".zip") & (F.col("size") >= min_bytes)
    )
    if log_df is None:
        files_df = files_df.withColumn("source_url", F.lit(None).cast("string"))
    else:
        source_urls_df = log_df.groupBy("path").agg(
            F.max("source_url").alias("source_url")
        )
        files_df = files_df.join(source_urls_df, "path", "left")
    repartitioned_df = materialized(files_df).repartition(parallelism, "path")
    return repartitioned_df.select(
        "path", "modified", "source_url", read_content("path").alias("content")
    )
