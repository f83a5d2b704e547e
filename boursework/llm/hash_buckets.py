"""Hash-partition tables with a very large number of narrow rows.

For rows of two or three numbers, per-row shuffle overhead exceeds the payload. Each task therefore
packs its rows for a bucket into a single row, with one binary value per column.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from boursework.llm.arrays import (
    to_binary_array,
    flatten_text_bytes,
    lengths_to_offsets,
    fast_mod,
)

# The 64-bit hashes used to assign rows to buckets, and those rows' columns by name.
HashedColumns = tuple[np.ndarray, Mapping[str, np.ndarray]]

# A shuffle has one block per map/reduce task pair, so large shuffles give each task several groups.
_GROUPS_PER_TASK = 6


class PackedSchema:
    """The column names and NumPy dtypes of a packed table."""

    def __init__(self, **dtypes: str) -> None:
        self._kinds = dtypes
        self.ddl = ", ".join(["bucket int", *(f"{name} binary" for name in dtypes)])

    def __or__(self, other: PackedSchema) -> PackedSchema:
        """Merge two schemas with disjoint column names so their tables can share a shuffle."""
        return PackedSchema(**self._kinds, **other._kinds)

    def packed(
        self,
        df: DataFrame,
        transform: Callable[[pa.RecordBatch], Iterable[HashedColumns]],
        buckets: int,
    ) -> DataFrame:
        """Apply ``transform`` to each record batch of ``df`` and pack the results by bucket."""

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (self.pack(hashed, buckets) for hashed in transform(batch))

        return df.mapInArrow(pack_partition, self.ddl)

    def pack(self, hashed: HashedColumns, buckets: int) -> pa.RecordBatch:
        """Pack each non-empty bucket into one row, preserving order. Missing columns are null."""
        hashes, columns = hashed
        bucket_ids = assign_buckets(hashes, buckets)
        nonempty_buckets = np.flatnonzero(bucket_sizes := np.bincount(bucket_ids))
        sort_order = np.argsort(bucket_ids, kind="stable")
        offsets = lengths_to_offsets(bucket_sizes[nonempty_buckets])

        def pack_column(name: str) -> pa.Array:
            if name not in columns:
                return pa.nulls(len(nonempty_buckets), pa.binary())
            ordered = np.asarray(columns[name], self._kinds[name]).take(sort_order)
            return to_binary_array(ordered, offsets * ordered.itemsize).cast(
                pa.binary()
            )

        arrays = [nonempty_buckets.astype(np.int32), *map(pack_column, self._kinds)]
        return pa.record_batch(arrays, names=["bucket", *self._kinds])

    def unpack(self, packed: pa.Table) -> dict[str, np.ndarray]:
        """Unpack each schema column present in ``packed`` into a NumPy array."""
        return {
            name: flatten_text_bytes(packed[name].combine_chunks())[0].view(dtype)
            for name, dtype in self._kinds.items()
            if name in packed.column_names
        }


def assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Return the bucket id for each 64-bit hash."""
    return fast_mod(hashes.astype(np.uint32), buckets).astype(
        np.min_scalar_type(buckets)
    )


def repartition_by_group(df: DataFrame, group_col: str, num_groups: int) -> DataFrame:
    """Repartition by 0-based group id, with a bounded number of groups per partition."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(
        max(shuffle_partitions, math.ceil(num_groups / _GROUPS_PER_TASK)), group_col
    )


def group_by_bucket(packed_df: DataFrame, buckets: int) -> GroupedData:
    """Repartition and group packed rows by bucket."""
    return repartition_by_group(packed_df, "bucket", buckets).groupBy("bucket")
