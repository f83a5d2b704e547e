"""Detect credentials in documents, using a random forest to filter out false positives.

Broad regexes find candidates. The forest, trained with Spark ML on labelled findings, scores each
by its length, character transitions, dictionary coverage, path and neighbouring words. The trees
are shipped to the executors, so detection, scoring and redaction take one pass and no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boursework.folders import TempDirectory, get_checkpoint_dir
from boursework.llm.secret_candidates import (
    CONTEXT_CHARS,
    FEATURE_NAMES,
    features,
    find_candidates,
)
from boursework.llm.secret_examples import generate_synthetic_findings
from boursework.llm.tasks import temp_column_name, add_arrow_columns
from boursework.operators.common.reuse import cached

REDACTION_MARKER = "[SECRET]"

_RESULT_SCHEMA = """
    n_candidates bigint, n_secrets bigint,
    secrets array<struct<start: bigint, end: bigint, probability: double>>, redacted string
"""


@dataclass(frozen=True, eq=False)
class Forest:
    """A random forest stored as flat node arrays, with size bounded by the training parameters.

    A row goes left if its feature is at most the threshold. A leaf's children point to itself.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    secret_share: np.ndarray

    def probabilities(self, feature_rows: np.ndarray) -> np.ndarray:
        """Return each row's probability of being a secret, averaged over all trees."""
        nodes = np.tile(self.roots, (len(feature_rows), 1))
        while (self.left[nodes] != nodes).any():
            values = np.take_along_axis(feature_rows, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return self.secret_share[nodes].mean(axis=1)


def add_features(findings: DataFrame) -> DataFrame:
    """Add a ``features`` column computed from ``value``, ``before``, ``after`` and ``path``."""

    def compute_features(*columns: pa.Array) -> dict[str, object]:
        return {
            "features": list(
                map(features, *(c.fill_null("").to_pylist() for c in columns))
            )
        }

    input_cols = ["value", "before", "after", "path"]
    return add_arrow_columns(
        findings, compute_features, input_cols, "features array<double>"
    )


def train_forest(
    findings: DataFrame, num_trees: int = 30, max_depth: int = 10, seed: int = 0
) -> Forest:
    """Train on findings with non-null ``value`` and ``is_secret``. Both classes must be present.

    A null context or path is treated as empty. Findings are not deduplicated.
    """
    labelled_df = add_features(findings.dropna(subset=["value", "is_secret"])).select(
        array_to_vector("features").alias("features"),
        F.col("is_secret").cast("double").alias("label"),
    )
    classifier = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="onethird",
        seed=seed,
    )
    with cached(labelled_df) as train_df:
        if tuple(train_df.agg(F.min("label"), F.max("label")).first()) != (0, 1):
            raise ValueError("training needs both secrets and false alarms")
        return export_forest(findings.sparkSession, classifier.fit(train_df))


def train_default_forest(spark: SparkSession) -> Forest:
    """Train a forest on the built-in synthetic findings."""
    return train_forest(generate_synthetic_findings(spark))


def export_forest(
    spark: SparkSession, model: RandomForestClassificationModel
) -> Forest:
    """Convert a fitted model to a ``Forest`` by saving it and reading back Spark's node table."""
    temp_dir = TempDirectory(get_checkpoint_dir(spark))
    try:
        model.save(temp_dir.location.uri)
        nodes_df = spark.read.parquet((temp_dir.location / "data").uri)
        nodes = nodes_df.select("treeID", "nodeData.*").collect()
    finally:
        temp_dir.discard()
    nodes.sort(key=lambda node: (node.treeID, node.id))
    node_index = {(node.treeID, node.id): i for i, node in enumerate(nodes)}

    def get_child_indices(side: str) -> np.ndarray:
        return np.array(
            [
                node_index.get((node.treeID, node[side]), i)
                for i, node in enumerate(nodes)
            ]
        )

    class_counts = np.array([node.impurityStats for node in nodes])
    return Forest(
        roots=np.flatnonzero([node.id == 0 for node in nodes]),
        feature=np.array([max(node.split.featureIndex, 0) for node in nodes]),
        threshold=np.array(
            [(node.split.leftCategoriesOrThreshold or [0.0])[0] for node in nodes]
        ),
        left=get_child_indices("leftChild"),
        right=get_child_indices("rightChild"),
        secret_share=class_counts[:, 1] / np.maximum(class_counts.sum(axis=1), 1),
    )


def scan_secrets(
    docs: DataFrame, forest: Forest, path: str | None = None, threshold: float = 0.5
) -> DataFrame:
    """Scan ``text`` and add ``n_candidates``, ``n_secrets``, ``secrets`` and ``redacted`` columns.

    ``path`` names the column holding each document's source path. A secret is a candidate with a
    probability of at least ``threshold``, reported as ``(start, end, probability)`` with zero-based,
    end-exclusive character offsets. Overlapping secrets are merged, keeping the higher probability.

    Null or empty text has no candidates and is left unchanged. A null path is treated as empty.
    Each row is scanned independently, without truncation or deduplication.
    """
    path_col = F.col(path).cast("string") if path else F.lit("")
    input_cols = [
        F.make_valid_utf8("text"),
        F.make_valid_utf8(F.coalesce(path_col, F.lit(""))),
    ]
    scanned_df = add_arrow_columns(
        docs, partial(_scan_batch, forest, threshold), input_cols, _RESULT_SCHEMA
    )
    return scanned_df.withColumn("redacted", F.coalesce("redacted", "text"))


def redact_secrets(
    docs: DataFrame, forest: Forest, path: str | None = None, threshold: float = 0.5
) -> DataFrame:
    """Replace each secret in ``text`` with ``REDACTION_MARKER``, keeping all rows and columns."""
    row_col = temp_column_name()
    wrapped_df = docs.select(F.struct("*").alias(row_col), "text")
    scanned_df = scan_secrets(
        wrapped_df, forest, path and f"{row_col}.{path}", threshold
    )
    redacted_row = F.col(row_col).withField("text", F.col("redacted"))
    return scanned_df.select(redacted_row.alias(row_col)).select(f"{row_col}.*")


def _scan_batch(
    forest: Forest, threshold: float, batch: pa.Array, paths: pa.Array
) -> dict[str, object]:
    texts = batch.fill_null("").to_pylist()
    candidates = list(map(find_candidates, texts))
    feature_rows = (
        features(*_extract_with_context(text, start, end), path)
        for text, path, spans in zip(texts, paths.to_pylist(), candidates)
        for start, end in spans
    )
    probs = iter(
        forest.probabilities(
            np.fromiter(feature_rows, (float, len(FEATURE_NAMES)))
        ).tolist()
    )
    secrets = [
        _merge_spans(
            [(*span, prob) for span, prob in zip(spans, probs) if prob >= threshold]
        )
        for spans in candidates
    ]
    return {
        "n_candidates": list(map(len, candidates)),
        "n_secrets": list(map(len, secrets)),
        "secrets": secrets,
        "redacted": list(map(_redact_text, texts, secrets)),
    }


def _extract_with_context(text: str, start: int, end: int) -> tuple[str, str, str]:
    return (
        text[start:end],
        text[max(0, start - CONTEXT_CHARS) : start],
        text[end : end + CONTEXT_CHARS],
    )


def _merge_spans(spans: list[tuple[int, int, float]]) -> list[tuple[int, int, float]]:
    merged: list[tuple[int, int, float]] = []
    for start, end, prob in spans:
        if merged and start < merged[-1][1]:
            start, prev_end, prev_prob = merged.pop()
            end = max(end, prev_end)
            prob = max(prob, prev_prob)
        merged.append((start, end, prob))
    return merged


def _redact_text(text: str, secrets: list[tuple[int, int, float]]) -> str | None:
    """Return the redacted text, or None if it has no secrets, to avoid sending it back to the JVM."""
    if not secrets:
        return None
    starts, ends, _ = zip(*secrets)
    return REDACTION_MARKER.join(
        text[start:end] for start, end in zip((0, *ends), (*starts, None))
    )
