"""Test the common operators, using skewed input where one key holds a third of the rows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from boursework.operators.common import joins
from boursework.operators.common.batches import numbered_after, union_batches
from boursework.operators.common.graph import connected_components
from boursework.operators.common.ranking import with_ranks
from boursework.operators.common.rowwise import flat_map_rows
from boursework.operators.common.versions import merge_versions
from tests.helpers import (
    assert_same_rows,
    make_df,
    get_query_plan,
    collect_sorted_rows,
    setting,
    make_watchlist,
)


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, 7).otherwise(F.pmod(F.hash("id"), 500))
    return spark.range(6_000).withColumn("key", key)


@pytest.mark.parametrize("join", [joins.salted_join, joins.replicated_join])
def test_salted_joins_distribute_hot_key_and_match_plain_join(spark, skewed, join):
    lookup = spark.range(400).selectExpr("CAST(id AS int) AS key", "id * 2 AS value")
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined = join(skewed, lookup, ["key"], "left", spread_by=["id"])
        assert_same_rows(joined, skewed.join(lookup, "key", "left"))
        partition_ids = joined.select(
            "value", F.spark_partition_id().alias("task")
        ).toPandas()["task"]
    assert partition_ids.value_counts(normalize=True).max() < 0.2


@pytest.mark.parametrize("slices", [1, 7, 200])
def test_with_ranks_matches_window_rank(skewed, slices):
    df = skewed.withColumn("group", F.col("id") % 2)
    edge_case_values = F.lit([float("inf"), float("-inf"), 0.0, -0.0, 1e-300])[
        F.col("key") % 5
    ]
    measures = {
        "up": F.col("key"),
        "down": -F.col("key") / 3,
        "unusual": edge_case_values,
    }
    window = Window.partitionBy("group")
    expected = {
        name: F.rank().over(window.orderBy(value)) for name, value in measures.items()
    }
    assert_same_rows(
        with_ranks(df, ["group"], measures, slices), df.withColumns(expected)
    )


@pytest.mark.parametrize("links_in_memory", [1, 10_000])
def test_connected_components_handles_chain_star_and_self_loop(spark, links_in_memory):
    chain = [f"c{i:02}" for i in range(40)]
    random.Random(1).shuffle(chain)
    spokes = [f"h{i:02}" for i in range(30)]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", spoke) for spoke in spokes),
        ("x", "x"),
    ] * 2
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "1"):
        components = connected_components(
            make_df(spark, "a string, b string", edges), links_in_memory
        )
    expected = {node: "c00" for node in chain} | {
        node: "h00" for node in [*spokes, "hub"]
    }
    assert_same_rows(
        components, [(node, root) for node, root in expected.items() if node != root]
    )


def test_union_batches_aligns_columns_by_name(spark):
    batches = [
        make_df(spark, "a int, b int", [(1, 2), (1, 2)]),
        make_df(spark, "b int, a int", [(4, 3)]),
        make_df(spark, "c int", [(5,)]),
    ]
    expected = [(1, 2, None), (1, 2, None), (3, 4, None), (None, None, 5)]
    assert_same_rows(union_batches(*batches), expected)


def test_new_ids_are_sequential_after_max_existing_id(spark, skewed):
    existing = make_df(spark, "seq bigint", [(41,), (-3,)])
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        with numbered_after(skewed, existing, "seq", ["key", "id"]) as numbered:
            ids = [
                row[2]
                for row in sorted(
                    collect_sorted_rows(numbered.select("key", "id", "seq"))
                )
            ]
    assert ids == list(range(42, 42 + skewed.count()))


def test_merge_versions_is_idempotent(spark):
    existing = make_df(
        spark, "k int, v int, action string", [(1, 5, "kept"), (2, 5, "kept")]
    )
    incoming = make_df(spark, "k int, v int", [(1, 4), (2, 6), (2, 7), (3, 1)])
    merged = merge_versions(existing, incoming, ["k"], ["v"])
    assert collect_sorted_rows(merged) == [
        (1, 5, "kept"),
        (2, 7, "updated"),
        (3, 1, "inserted"),
    ]
    assert_same_rows(merge_versions(merged, incoming, ["k"], ["v"]), merged)


def test_flat_map_rows_preserves_passthrough_columns_across_batches(spark):
    def generate_chunks(count):
        return ((str(count) * 1_500_000,) for _ in range(count))

    expanded = flat_map_rows(
        spark.range(5, numPartitions=1),
        generate_chunks,
        ["id"],
        "piece string",
        keep=["id"],
    )
    expected = [(count, str(count)) for count in range(5) for _ in range(count)]
    assert_same_rows(expanded.select("id", F.left("piece", F.lit(1))), expected)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_watchlist_order_determines_match_priority(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    watchlist = make_watchlist(spark, "BB", "A.C", "ABBA", "Z", "BB", "LONGER")
    expected = {
        "Z_ABBA": "BB",
        "ABC": None,
        "A.C": "A.C",
        "LONGERZ": "Z",
        "": None,
        None: None,
    }
    matched = watchlist.match(
        make_df(spark, "name string", zip(expected)), F.col("name")
    )
    assert ("BroadcastHashJoin" in get_query_plan(matched)) == (max_broadcast_bytes > 0)
    assert_same_rows(matched, expected.items())


def test_empty_watchlist_matches_nothing(spark):
    names = make_df(spark, "name string", [("A",)])
    watchlist = make_watchlist(spark)
    assert collect_sorted_rows(watchlist.match(names, F.col("name"))) == [("A", None)]
    assert collect_sorted_rows(
        names.select(watchlist.candidate_words(F.col("name")))
    ) == [([],)]
