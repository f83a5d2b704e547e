"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of edges never grows, and a chain converges in about log2(length) iterations. An edge always
points from a ``node`` to a smaller ``parent``.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursework.operators.common.joins import salted_join
from boursework.operators.common.reuse import Workspace, materialized

# Number of edges a task buffers at once during local contraction.
MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(
    edges: DataFrame,
    max_edges_in_memory: int = MAX_EDGES_IN_MEMORY,
    keep: Callable[[DataFrame], DataFrame] = materialized,
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has the columns ``a`` and ``b``. Root nodes have no output row. ``keep`` materializes
    the result; each step's intermediate table is deleted after the next step.
    """
    links = (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
        .distinct()
    )
    contract_edges = partial(_contract_partition_edges, max_edges_in_memory)
    with Workspace() as workspace:
        # A materialized table is read in a few full partitions, which suits local contraction.
        links = workspace.table(links)
        num_partitions = max(1, math.ceil(links.count() / max_edges_in_memory))
        links = workspace.table(
            links.coalesce(num_partitions).mapInPandas(contract_edges, links.schema)
        )
        while not _is_star_forest(links):
            for step in (_large_star, _small_star):
                links, previous = workspace.table(step(links)), links
                workspace.release(previous)
        return keep(links.withColumnRenamed("parent", "root"))


def _large_star(links: DataFrame) -> DataFrame:
    """Point every edge at its parent's smallest parent."""
    grandparents = _get_min_parents(links).withColumnRenamed("node", "parent")
    joined = salted_join(links, grandparents, ["parent"], "left", spread_by=["node"])
    return joined.select(
        "node", F.coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Point every node and its other parents at its smallest parent."""
    joined = salted_join(
        links, _get_min_parents(links), ["node"], "inner", spread_by=["parent"]
    )
    node = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(
        node.alias("node"), F.col("smallest").alias("parent")
    ).distinct()


def _get_min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("smallest"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = links.selectExpr(
        "stack(2, node, true, parent, false) AS (member, has_parent)"
    )
    violates_star = F.bool_or("has_parent") & (F.count("*") > 1)
    return (
        endpoints.groupBy("member")
        .agg(violates_star.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def _contract_partition_edges(
    limit: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Contract a partition's edges into stars to reduce the number of distributed iterations."""
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            yield _build_local_stars(pd.concat(buffer))
            buffer = []
    if buffer:
        yield _build_local_stars(pd.concat(buffer))


def _build_local_stars(links: pd.DataFrame) -> pd.DataFrame:
    codes, nodes = pd.factorize(pd.concat([links["node"], links["parent"]]), sort=True)
    left, right = codes.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        endpoint_roots = root[left], root[right]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root[root] != root).any():
            root = root[root]
    has_parent = root != np.arange(len(nodes))
    return pd.DataFrame({"node": nodes[has_parent], "parent": nodes[root[has_parent]]})
