"""Helpers to union, split and assign IDs to batches before they are written to the store."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursework.operators.common.reuse import Workspace


def union_batches(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union all batches by column name, filling missing columns with null."""
    if not others:
        return first
    batches = (first, *others)
    middle = len(batches) // 2
    left = union_batches(*batches[:middle])
    right = union_batches(*batches[middle:])
    return left.unionByName(right, allowMissingColumns=True)


def repartition_for_parsing(batch: DataFrame, key: str) -> DataFrame:
    """Repartition a batch that is expensive to parse if it has fewer partitions than cores."""
    parallelism = batch.sparkSession.sparkContext.defaultParallelism
    return (
        batch.repartition(parallelism, key)
        if batch.rdd.getNumPartitions() < parallelism
        else batch
    )


def estimate_partition_count(rows: DataFrame, rows_per_partition: int) -> int:
    """Return a partition count that uses all cores, with up to about ``rows_per_partition`` rows each.

    This triggers a count, so ``rows`` should be materialized or cheap to compute.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(rows.count() / rows_per_partition))


def split_failures(
    rows: DataFrame, reason_column: str = "reason"
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, failed), where failed rows have a non-null failure reason."""
    is_failed = F.col(reason_column).isNotNull()
    return rows.filter(~is_failed).drop(reason_column), rows.filter(is_failed)


@contextmanager
def numbered_after(
    rows: DataFrame, stored: DataFrame, name: str, order: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the rows with consecutive IDs in the given order, after the highest ID in ``stored``.

    ``order`` must be unique so that a rerun assigns the same IDs regardless of partitioning.
    """
    [last_id] = stored.agg(F.coalesce(F.max(name), F.lit(0))).first()
    id_columns = {
        name: F.monotonically_increasing_id(),
        "_part": F.spark_partition_id(),
    }
    with Workspace() as workspace:
        indexed = workspace.table(rows.orderBy(*order).withColumns(id_columns))
        partition_stats = sorted(
            indexed.groupBy("_part").agg(F.min(name), F.count("*")).collect()
        )
        offsets = np.zeros(
            partition_stats[-1][0] + 1 if partition_stats else 1, np.int64
        )
        for partition_id, min_id, row_count in partition_stats:
            offsets[partition_id], last_id = last_id + 1 - min_id, last_id + row_count
        yield indexed.withColumn(
            name, F.col(name) + F.lit(offsets)[F.col("_part")]
        ).drop("_part")
