"""Deduplicate and upsert rows by key.

These use aggregates rather than windows: with map-side partial aggregation, each task shuffles
only one row per key, no matter how many duplicates the key has.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boursework.operators.common.rowwise import get_columns_except

_ORDER_COLUMN = "_order"

# The types that a hash aggregate can update in place.
_FIXED_WIDTH_TYPES = (
    "bigint",
    "boolean",
    "date",
    "decimal",
    "double",
    "int",
    "timestamp",
)


def get_first_per_key(
    df: DataFrame, key: Sequence[str], order: Column, *extra_aggs: Column
) -> DataFrame:
    """Return each key's row with the smallest ``order``, which must not tie, plus ``extra_aggs``."""
    return _pick(F.min_by, df, key, order, extra_aggs)


def get_last_per_key(
    df: DataFrame, key: Sequence[str], order: Column, *extra_aggs: Column
) -> DataFrame:
    """Return each key's row with the greatest ``order``, which must not tie, plus ``extra_aggs``."""
    return _pick(F.max_by, df, key, order, extra_aggs)


def merge_versions(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    version: Sequence[Column | str],
) -> DataFrame:
    """Upsert incoming rows, keeping each key's greatest ``version`` and recording the ``action``.

    A selected incoming row is 'updated' if its key already exists and 'inserted' otherwise. On a
    tie the stored row and its action are kept, so the merge is idempotent.
    """
    is_stored = F.col("action").isNotNull()
    latest = get_last_per_key(
        stored.unionByName(incoming, allowMissingColumns=True).select(*stored.columns),
        key,
        F.struct(*version, is_stored),
        F.bool_or(is_stored).alias("was_stored"),
    )
    action = F.when(F.col("was_stored"), "updated").otherwise("inserted")
    return latest.withColumn("action", F.coalesce("action", action)).drop("was_stored")


def _pick(
    agg_func: Callable[..., Column],
    df: DataFrame,
    key: Sequence[str],
    order: Column,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    value_columns = get_columns_except(df, *key)
    with_order = df.withColumn(_ORDER_COLUMN, order)
    grouped = with_order.groupBy(*key)
    if all(
        dtype.startswith(_FIXED_WIDTH_TYPES)
        for name, dtype in with_order.dtypes
        if name not in key
    ):
        return grouped.agg(
            *(agg_func(name, _ORDER_COLUMN).alias(name) for name in value_columns),
            *extra_aggs
        )
    # Other types force a sort aggregate anyway, so use a struct to compare only once per row.
    aggregated = grouped.agg(
        agg_func(F.struct(*value_columns), _ORDER_COLUMN).alias("row"), *extra_aggs
    )
    return aggregated.select(
        *key, "row.*", *get_columns_except(aggregated, *key, "row")
    )
