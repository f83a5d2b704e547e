"""Synchronise a table of current record versions with its source history."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boursework.operators.common.batches import union_batches
from boursework.operators.common.joins import anti_join
from boursework.operators.common.reuse import cached
from boursework.operators.common.versions import merge_versions
from boursework.sources.store import Store
from boursework.sources.tables import Table


def sync_history(
    store: Store,
    table: Table,
    history: DataFrame,
    get_latest: Callable[[DataFrame], DataFrame],
    version_cols: Sequence[Column | str],
) -> None:
    """Merge the latest historical rows into the partitions whose history has changed.

    Changes are detected with per-partition checksums. Previously upserted rows are compared with
    the history again by version, so the result matches a full rebuild.
    """
    partition_cols = list(table.partition_by)
    checksum_schema = {name: table.columns[name] for name in partition_cols} | {
        "checksum": "decimal(38, 0)"
    }
    checksum_table = Table(f"{table.name}_history", checksum_schema)

    def merge_history(existing: DataFrame, updates: DataFrame) -> DataFrame:
        is_history = F.col("action") == "kept"
        baseline = union_batches(
            anti_join(existing.filter(is_history), updates, table.key), updates
        )
        upserted = existing.filter(~is_history).drop("action")
        return merge_versions(
            baseline.select(*existing.columns), upserted, table.key, version_cols
        )

    checksum = F.sum(F.xxhash64(*history.columns).cast("decimal(28, 0)"))
    with cached(
        history.groupBy(*partition_cols).agg(checksum.alias("checksum"))
    ) as current_checksums:
        # Small enough to broadcast: one row per month or reporting period.
        changed_partitions = F.broadcast(
            current_checksums.subtract(store.read(checksum_table))
        )
        if not changed_partitions.isEmpty():
            latest_rows = get_latest(
                history.join(changed_partitions, partition_cols, "left_semi")
            )
            store.merge(
                table, latest_rows.withColumn("action", F.lit("kept")), merge_history
            )
            store.replace(checksum_table, current_checksums)
