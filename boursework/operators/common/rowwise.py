"""Apply row-wise Python functions to Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Flush results after this many input and output characters to limit a task's memory use.
_MAX_BATCH_CHARACTERS = 1 << 20


def flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    inputs: Sequence[str],
    outputs: str,
    keep: Sequence[str],
) -> DataFrame:
    """Return one row per tuple yielded by ``func(*inputs)``, passing the ``keep`` columns through.

    ``outputs`` is the DDL schema of the tuples. Only ``inputs`` are converted to Python objects.
    """
    output_schema = StructType.fromDDL(outputs)
    arrow_types = to_arrow_schema(output_schema).types
    column_names = [*keep, *output_schema.names]

    def build_output_batch(
        batch: pa.RecordBatch, row_indices: list[int], results: list[tuple]
    ) -> pa.RecordBatch:
        passthrough_arrays = batch.select(keep).take(row_indices).columns
        output_arrays = [
            pa.array(values, dtype) for values, dtype in zip(zip(*results), arrow_types)
        ]
        return pa.RecordBatch.from_arrays(
            [*passthrough_arrays, *output_arrays], column_names
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, results, char_count = [], [], 0
            for row_index, args in enumerate(
                zip(*(batch[name].to_pylist() for name in inputs))
            ):
                char_count += _text_length(args)
                for values in func(*args):
                    row_indices.append(row_index)
                    results.append(values)
                    char_count += _text_length(values)
                    if char_count >= _MAX_BATCH_CHARACTERS:
                        yield build_output_batch(batch, row_indices, results)
                        row_indices, results, char_count = [], [], 0
            if results:
                yield build_output_batch(batch, row_indices, results)

    projected = df.select(*dict.fromkeys([*keep, *inputs]))
    schema = StructType([*(projected.schema[name] for name in keep), *output_schema])
    return projected.mapInArrow(process_batches, schema)


def get_columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return all column names except the given ones."""
    return [name for name in df.columns if name not in excluded]


def _text_length(values: tuple) -> int:
    return sum(len(value) for value in values if isinstance(value, (str, bytes)))
