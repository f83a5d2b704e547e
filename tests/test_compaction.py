"""Test that price compaction shuffles each row once and limits the number of output files."""

from boursework.plans.prices import compact_prices
from boursework.sources import stored
from tests.helpers import (
    list_data_files,
    make_prices_df,
    collect_sorted_rows,
    measure_shuffle_bytes,
)


def test_compaction_shuffles_rows_only_once(spark, store, tmp_path):
    bar_keys = [
        (f"T{n}", f"2024-{month:02d}-05") for n in range(500) for month in range(1, 13)
    ]
    rows = [(*key, float(n)) for n, key in enumerate([*bar_keys, *bar_keys[:100]])]
    prices = make_prices_df(spark, *rows)
    parallelism = spark.sparkContext.defaultParallelism
    baseline_bytes, _ = measure_shuffle_bytes(
        lambda: prices.repartition(parallelism, "ticker", "ts").write.parquet(
            str(tmp_path / "copy")
        )
    )
    shuffle_bytes, _ = measure_shuffle_bytes(lambda: compact_prices(store, prices))
    assert 0 < shuffle_bytes < 1.5 * baseline_bytes

    compacted_counts = (
        store.read(stored.COMPACTED_PRICES).groupBy("copies", "revised").count()
    )
    assert collect_sorted_rows(compacted_counts) == [(1, False, 5900), (2, True, 100)]
    assert len(store.partitions(stored.COMPACTED_PRICES)) == 12
    assert len(list_data_files(store.root.uri)) < 12 + parallelism
