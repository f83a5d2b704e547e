"""Helpers for running vectorised functions on bounded-size chunks inside Spark tasks."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Data = TypeVar("Data")
State = TypeVar("State")

CHUNK_BYTES = 1 << 20

# Fixed per-row overhead, so that a chunk of empty texts is bounded too.
_ROW_BYTES = 16


def add_arrow_columns(
    df: DataFrame,
    compute: Callable[..., Mapping[str, object]],
    input_cols: Sequence[str | Column],
    output_schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in the DDL string ``output_schema``, replacing any with the same names.

    ``compute`` receives one Arrow array per input column, chunked to about ``chunk_bytes`` of the
    first, and returns a mapping of output names to values. Other columns never leave the JVM.
    """
    schema = StructType.fromDDL(output_schema)
    fields = list(to_arrow_schema(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            input_arrays = batch.flatten()
            for chunk in chunks(input_arrays[0], chunk_bytes):
                results = compute(*(values[chunk] for values in input_arrays))
                columns = [
                    pa.array(results[field.name], field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # Mark the UDF nondeterministic, or a filter on its result makes Spark evaluate it twice.
    compute_udf = F.arrow_udf(process_batches, schema).asNondeterministic()
    result_col = temp_column_name()
    output_cols = {name: F.col(result_col)[name] for name in schema.names}
    return (
        df.withColumn(result_col, compute_udf(F.struct(*input_cols)))
        .withColumns(output_cols)
        .drop(result_col)
    )


def chunks(values: pa.Array, limit: int = CHUNK_BYTES) -> list[slice]:
    """Return slices covering about ``limit`` text bytes or list elements each. No value is split."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(values)])]


def broadcast_with_worker_cache(
    spark: SparkSession, data: Data, build: Callable[[Data], State]
) -> Callable[[], State]:
    """Broadcast bounded-size data and return a function that tasks call to get ``build(data)``.

    Each Python worker builds the result once and caches it for as long as it holds the broadcast.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_state() -> State:
        if "state" not in broadcast.value:
            broadcast.value["state"] = build(broadcast.value["data"])
        return broadcast.value["state"]

    return get_state


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"
