"""Stream binary files to and from a directory within Spark tasks.

The directory can be on any file system that both Spark and Arrow support, such as a shared disk,
HDFS or S3. Its ``manifest`` table lists the files written by committed tasks, so orphaned files
from failed or duplicate task attempts are never read.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boursework.folders import StoragePath, resolve_arrow_path

_MANIFEST_DIR = "manifest"

# Takes a partition's unique path prefix and record batches; yields a manifest row per file written.
PartitionWriter = Callable[[str, Iterator[pa.RecordBatch]], Iterator[dict[str, object]]]


def write_files(
    df: DataFrame, directory: str, writer: PartitionWriter, manifest_schema: str
) -> None:
    """Run ``writer`` on every partition. The directory must be new or empty.

    ``manifest_schema`` is the DDL for the rows it yields and must include ``path``. Path prefixes
    sort in partition order.
    """
    target = StoragePath(df.sparkSession, directory)
    schema = StructType.fromDDL(manifest_schema)
    if target.names():
        raise FileExistsError(f"{directory} is not empty")
    root = target.qualified()
    arrow_schema = to_arrow_schema(schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in writer(
            f"{root}/part-{TaskContext.get().partitionId():08d}", batches
        ):
            yield pa.RecordBatch.from_pylist([entry], arrow_schema)

    manifest_df = df.mapInArrow(write_partition, schema).withColumn(
        "path", F.substring_index("path", "/", -1)
    )
    manifest_df.write.parquet((target / _MANIFEST_DIR).uri)


def read_manifest(
    spark: SparkSession, directory: str, manifest_schema: str
) -> DataFrame:
    """Read a directory's manifest and resolve full paths, even if the directory has been moved."""
    source = StoragePath(spark, directory)
    manifest_df = spark.read.schema(manifest_schema).parquet(
        (source / _MANIFEST_DIR).uri
    )
    return manifest_df.withColumn(
        "path", F.concat(F.lit(f"{source.qualified()}/"), "path")
    )


def repartition_by_file(files_df: DataFrame) -> DataFrame:
    """Repartition to about one file per task, since the list is tiny but each file is expensive."""
    return files_df.repartitionByRange(max(1, files_df.count()), "path")


@contextmanager
def created(uri: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``uri`` on success."""
    file_system, path = resolve_arrow_path(uri)
    directory, _, name = path.rpartition("/")
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}.open"
    file_system.create_dir(directory)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as out:
        yield out
    file_system.move(temp_path, path)


def open_input_stream(uri: str) -> pa.NativeFile:
    """Open a file as a raw byte stream, without inferring compression from its extension."""
    file_system, path = resolve_arrow_path(uri)
    return file_system.open_input_stream(path, compression=None)
