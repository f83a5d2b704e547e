"""Cluster near-duplicate documents with a multi-index Hamming join on b-bit MinHash signatures.

Any two signatures within the index's maximum distance share a bucket. Every such pair is compared
on its full shingle sets, already connected, or provably below the threshold, without ever exploding
a bucket into all of its pairs:

1. Documents with identical shingle sets are deduplicated into one node.
2. The most central node of each bucket becomes its leader, and each node is compared with its
   nearest leader. This connects most of each duplicate cluster with one comparison per node.
3. Buckets whose leaders are in the same component form a candidate group (the ``crowd`` column).
   A group is resolved if all its members are in that component. Unresolved groups are pruned of
   nodes that overlap too little with other components, such as documents that only share a passage.
4. The remaining comparisons are partitioned into tiles of bounded size, pairing external members
   (those outside the leaders' component) with all members. Each task compares the signatures in
   its tile, verifies close matches, and returns only the edges that merge components.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursework.llm.arrays import to_list_array, lengths_to_offsets
from boursework.llm.corpus import document_key
from boursework.llm.minhash import MultiIndex, compute_shingle_sets
from boursework.llm.tasks import add_arrow_columns
from boursework.operators.common.graph import connected_components
from boursework.operators.common.joins import broadcast_if_small
from boursework.operators.common.reuse import Workspace, materialized

# Each node counts as at least this many shingles when sizing tiles, which also bounds nodes per tile.
_SHINGLES_PER_NODE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection."""

    shingle_words: int = 5
    min_percent: int = 80
    index: MultiIndex = MultiIndex()
    tile_shingles: int = 1 << 20

    def links(self, overlap, left_size, right_size):
        """Check the Jaccard threshold given intersection and set sizes, as columns or arrays."""
        return 100 * overlap >= self.min_percent * (left_size + right_size - overlap)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Two documents are linked if
    the Jaccard similarity of their shingle sets is at least ``min_percent`` (inclusive). A lower
    threshold requires an index with a larger maximum distance. ``component_id`` is the smallest id
    in the connected component, and the document with that id is kept.

    A text shorter than one shingle yields a single shingle. A text that is null or has no words
    yields none and is never linked. Duplicate rows each get the same result, and rows that share
    an id are evaluated on their own texts. ``component_id`` is null only if every id in the
    component is null. Other columns are ignored.
    """
    components = _find_connected_components(docs, similarity)
    is_canonical = F.col("key.doc_id").eqNullSafe(F.col("component_id"))
    return components.select(
        "key.doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per component: the one with the smallest id, with all columns unchanged.

    Ties on id are broken by the smaller text hash. If both are equal, an arbitrary row is kept.
    """
    canonical_keys = (
        _find_connected_components(docs, similarity).filter("wins").select("key")
    )
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def _find_connected_components(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each document to a connected component and flag the canonical document.

    All join inputs are materialized so that adaptive query execution can split skewed keys.
    """
    keyed_docs = docs.select(document_key().alias("key"), "text")
    sketch_schema = "n_shingles bigint, digest string, signature array<bigint>"
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    with Workspace() as workspace:
        sketches = add_arrow_columns(
            keyed_docs, partial(_compute_sketches, similarity), ["text"], sketch_schema
        )
        sketches = workspace.table(sketches.drop("text"))
        by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
        nodes = by_digest.agg(
            F.min(sort_key).alias("rank"), F.first("signature").alias("signature")
        )
        nodes = workspace.table(
            nodes.withColumn("node", F.monotonically_increasing_id())
        )

        leader_pairs = _pair_with_bucket_leaders(nodes, similarity.index, workspace)
        shingle_sets = workspace.table(
            _build_candidate_shingle_sets(
                keyed_docs, nodes, leader_pairs, similarity, workspace
            )
        )
        edges = workspace.table(
            _find_leader_edges(leader_pairs, shingle_sets, similarity)
        )
        labels = workspace.table(
            _label_components(
                shingle_sets.select("node", "size"), edges, workspace.table
            )
        )
        members = _find_unresolved_members(
            _build_candidate_groups(leader_pairs, labels), workspace
        )
        if not members.isEmpty():
            members = _find_unresolved_members(
                _filter_linkable_members(members, shingle_sets, similarity, workspace),
                workspace,
            )
            edges = edges.unionByName(
                _find_edges_by_tile(members, shingle_sets, similarity)
            )

        labeled_nodes = workspace.table(
            _label_components(nodes.drop("signature"), edges, workspace.table)
        )
        canonical_keys = workspace.table(
            labeled_nodes.groupBy("label").agg(F.min("rank")["key"].alias("first"))
        )
        canonical_by_digest = labeled_nodes.join(canonical_keys, "label").select(
            "digest", "first"
        )
        canonical_key = F.coalesce("first", "key")
        return materialized(
            sketches.join(canonical_by_digest, "digest", "left").select(
                "key",
                "n_shingles",
                canonical_key["doc_id"].alias("component_id"),
                (canonical_key == F.col("key")).alias("wins"),
            )
        )


def _pair_with_bucket_leaders(
    nodes: DataFrame, index: MultiIndex, workspace: Workspace
) -> DataFrame:
    """Return the distinct ``(node, leader)`` pairs from all buckets with more than one node."""
    entries = index.keys(nodes.select("node", "signature"))
    buckets = workspace.table(entries.groupBy("key").count().filter("count > 1"))
    collisions = workspace.table(entries.join(buckets, "key"))
    weights = workspace.table(
        collisions.groupBy("node").agg(F.sum("count").alias("weight"))
    )
    # Break ties by node id so that the buckets of one cluster pick the same leader.
    centrality = F.col("weight").cast("decimal(19)") * 10**18 + F.col("node")
    by_bucket = collisions.join(weights, "node").groupBy("key")
    leaders = workspace.table(
        by_bucket.agg(F.max_by("node", centrality).alias("leader"))
    )
    leader_pairs = workspace.table(
        collisions.join(leaders, "key").select("node", "leader").distinct()
    )
    workspace.release(buckets, collisions, weights, leaders)
    return leader_pairs


def _build_candidate_shingle_sets(
    keyed_docs: DataFrame,
    nodes: DataFrame,
    leader_pairs: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Recompute full shingle sets, but only for nodes that share a bucket with another node."""
    candidates = nodes.join(leader_pairs, "node", "left_semi").select(
        "node", "rank.key", "signature"
    )
    candidates = workspace.table(candidates)
    texts = keyed_docs.join(broadcast_if_small(candidates.select("key", "node")), "key")
    texts = texts.dropDuplicates(["node"]).join(
        candidates.select("node", "signature"), "node"
    )

    def compute_shingle_columns(batch: pa.Array) -> dict[str, object]:
        shingle_sets = compute_shingle_sets(batch, similarity.shingle_words)
        sizes = list(map(len, shingle_sets))
        return {
            "size": sizes,
            "shingles": to_list_array(
                np.concatenate(shingle_sets), lengths_to_offsets(sizes)
            ),
        }

    shingled = add_arrow_columns(
        texts, compute_shingle_columns, ["text"], "size bigint, shingles array<bigint>"
    )
    return shingled.select("node", "signature", "size", "shingles")


def _find_leader_edges(
    leader_pairs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return Jaccard-verified edges from each node to its nearest leader by Hamming distance."""
    leader_sets = shingle_sets.toDF(
        "leader", "their_signature", "their_size", "their_shingles"
    )
    distance = similarity.index.distance("signature", "their_signature").alias(
        "distance"
    )
    nearest_leaders = (
        leader_pairs.filter("node != leader")
        .join(leader_sets.select("leader", "their_signature"), "leader")
        .join(shingle_sets.select("node", "signature"), "node")
        .groupBy("node")
        .agg(F.min(F.struct(distance, "leader")).alias("best"))
        .filter(F.col("best.distance") <= similarity.index.max_distance)
        .select("node", "best.leader")
    )
    overlap = F.size(F.array_intersect("shingles", "their_shingles")).cast("bigint")
    pairs = nearest_leaders.join(leader_sets, "leader").join(shingle_sets, "node")
    verified_pairs = pairs.filter(
        similarity.links(overlap, F.col("size"), F.col("their_size"))
    )
    return verified_pairs.selectExpr("node AS a", "leader AS b")


def _label_components(
    nodes: DataFrame, edges: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add a ``label`` column holding the root node id of each node's connected component."""
    with_roots = nodes.join(
        connected_components(edges, keep=materialize), "node", "left"
    )
    return with_roots.withColumn("label", F.coalesce("root", "node")).drop("root")


def _build_candidate_groups(leader_pairs: DataFrame, labels: DataFrame) -> DataFrame:
    members = leader_pairs.join(
        labels.selectExpr("node AS leader", "label AS crowd"), "leader"
    )
    return (
        members.join(labels, "node").select("crowd", "node", "label", "size").distinct()
    )


def _find_unresolved_members(members: DataFrame, workspace: Workspace) -> DataFrame:
    """Return members of multi-component groups, with each group's external and internal load."""
    members = workspace.table(members.select("crowd", "node", "label", "size"))
    load = F.greatest("size", F.lit(_SHINGLES_PER_NODE))
    is_external = F.expr("label != crowd")
    group_stats = members.groupBy("crowd").agg(
        F.sum(F.when(is_external, load).otherwise(0)).alias("outside"),
        F.sum(F.when(~is_external, load).otherwise(0)).alias("inside"),
        (F.min("label") != F.max("label")).alias("mixed"),
    )
    return members.join(workspace.table(group_stats.filter("mixed")), "crowd")


def _filter_linkable_members(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Keep members that share enough shingles with other components to possibly match."""
    member_sets = shingle_sets.join(members.select("node", "label").distinct(), "node")
    shingles = member_sets.select(
        "node", "label", F.explode("shingles").alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("label") != F.max("label")).alias("shared")
    )
    shared_shingles = workspace.table(shingle_flags.filter("shared").select("shingle"))
    shared_counts = (
        shingles.join(shared_shingles, "shingle", "left_semi").groupBy("node").count()
    )
    can_meet_threshold = similarity.links(F.col("count"), F.col("size"), F.col("count"))
    return members.join(shared_counts, "node").filter(can_meet_threshold)


def _find_edges_by_tile(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges between components by comparing each candidate group tile by tile.

    Each group is hash-partitioned into slices, with the external members' slices numbered first.
    Every external slice is paired with every slice of the group, and each pair is one tile.
    """
    n_external_slices = F.ceil(F.col("outside") / similarity.tile_shingles)
    n_internal_slices = F.ceil(F.col("inside") / similarity.tile_shingles)
    is_external = F.expr("label != crowd")
    node_hash = F.xxhash64("node")
    slice_id = F.when(is_external, F.pmod(node_hash, n_external_slices)).otherwise(
        n_external_slices + F.pmod(node_hash, n_internal_slices)
    )
    paired_slices = F.sequence(
        F.lit(0),
        F.when(is_external, n_external_slices + n_internal_slices).otherwise(
            n_external_slices
        )
        - 1,
    )
    sliced = (
        members.drop("size").join(shingle_sets, "node").withColumn("slice", slice_id)
    )
    tiled = sliced.withColumn("partner", F.explode(paired_slices)).select(
        "crowd",
        F.least("slice", "partner").alias("row"),
        F.greatest("slice", "partner").alias("column"),
        *("slice", "label", "signature", "shingles"),
    )
    tiles = tiled.groupBy("crowd", "row", "column")
    return tiles.applyInArrow(
        lambda tile: _build_tile_spanning_forest(similarity, tile), "a bigint, b bigint"
    )


def _build_tile_spanning_forest(
    similarity: SimilarityConfig, tile: pa.Table
) -> pa.Table:
    """Return a spanning forest of the edges between a tile's two slices, as pairs of labels."""
    index = similarity.index
    labels = tile["label"].to_numpy().copy()
    signatures = (
        tile["signature"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    shingles = tile["shingles"].combine_chunks()
    sizes = np.diff(shingles.offsets).astype(np.int64)
    encoded = shingles.flatten().dictionary_encode()
    encoded_sets = to_list_array(encoded.indices, lengths_to_offsets(sizes))
    in_probe = np.zeros(len(encoded.dictionary), bool)
    slices, row, column = (tile[name].to_numpy() for name in ("slice", "row", "column"))

    edges, is_pending = [], slices == column
    for probe in np.flatnonzero(slices == row):
        is_pending[probe] = False
        passes_size_filter = similarity.links(
            np.minimum(sizes, sizes[probe]), sizes, sizes[probe]
        )
        candidates = np.flatnonzero(
            is_pending & (labels != labels[probe]) & passes_size_filter
        )
        candidates = candidates[
            index.distances(signatures[probe], signatures[candidates])
            <= index.max_distance
        ]
        if not len(candidates):
            continue
        probe_codes = encoded_sets[probe].values.to_numpy()
        candidate_codes = encoded_sets.take(candidates).values.to_numpy()
        in_probe[probe_codes] = True
        overlaps = np.add.reduceat(
            in_probe.take(candidate_codes),
            lengths_to_offsets(sizes[candidates])[:-1],
            dtype=int,
        )
        in_probe[probe_codes] = False
        matched_labels = np.unique(
            labels[
                candidates[similarity.links(overlaps, sizes[probe], sizes[candidates])]
            ]
        )
        edges += [(labels[probe], label) for label in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[probe]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])


def _compute_sketches(
    similarity: SimilarityConfig, texts: pa.Array
) -> dict[str, object]:
    shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
    signatures = similarity.index.signatures(shingle_sets)
    return {
        "n_shingles": list(map(len, shingle_sets)),
        "digest": list(map(xxhash.xxh3_128_hexdigest, shingle_sets)),
        "signature": to_list_array(
            signatures.ravel(), signatures.shape[1] * np.arange(len(shingle_sets) + 1)
        ),
    }
