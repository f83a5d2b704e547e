"""Exact ranks within groups that are too large for one task to sort."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boursework.operators.common.joins import salt
from boursework.operators.common.reuse import materialized

NUM_RANK_BUCKETS = 200


def with_ranks(
    df: DataFrame,
    group_by: Sequence[str],
    measures: Mapping[str, Column],
    num_buckets: int = NUM_RANK_BUCKETS,
) -> DataFrame:
    """Add a rank column per measure: one plus the number of rows in the group with a smaller value.

    Values are bucketed at approximate quantiles. A row's rank is its rank within its bucket plus
    the row count of all lower buckets, so the boundaries affect load balance but not the result.
    A value equal to a boundary, as every very frequent value is, gets its own bucket; all rows
    there tie, so it can be salted safely. Rows must be distinct and measures must be non-null.
    """
    values = F.array(*(measure.cast("double") for measure in measures.values()))
    unpivoted = materialized(
        df.select("*", F.posexplode(values).alias("measure", "value"))
    )
    value = F.col("value")

    quantiles = unpivoted.approxQuantile(
        "value", [i / num_buckets for i in range(num_buckets)], 0.25 / num_buckets
    )
    boundaries = F.lit(np.unique(np.array(quantiles, dtype=float)))
    is_boundary = F.array_contains(boundaries, value)
    bucketed = unpivoted.withColumns(
        {
            "slice": 2 * F.size(F.filter(boundaries, lambda boundary: boundary < value))
            + is_boundary.cast("int"),
            "salt": F.when(is_boundary, salt(df, df.columns)).otherwise(0),
        }
    )

    partition_key = [*group_by, "measure", "slice", "salt"]
    bucket_window = Window.partitionBy(*group_by, "measure").orderBy("slice")
    preceding_count = F.sum("count").over(
        bucket_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        bucketed.groupBy(*partition_key)
        .count()
        .select(*partition_key, F.zeroifnull(preceding_count).alias("below"))
    )
    local_rank = F.rank().over(Window.partitionBy(*partition_key).orderBy("value"))
    ranked = bucketed.withColumn("in_slice", local_rank).join(offsets, partition_key)
    rank = F.col("below") + F.col("in_slice")
    return ranked.groupBy(*df.columns).agg(
        *(
            F.max(F.when(F.col("measure") == i, rank)).alias(name)
            for i, name in enumerate(measures)
        )
    )
