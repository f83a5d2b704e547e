"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All but the last preserve the input columns. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boursework.llm.compression_quality import drop_low_quality
from boursework.llm.corpus import BENCHMARK, DOCUMENTS, resolve_tokenizer_path
from boursework.llm.decontamination import drop_contaminated
from boursework.llm.near_duplicates import drop_near_duplicates
from boursework.llm.queries import PIECE_MODEL
from boursework.llm.secret_scan import (
    REDACTION_MARKER,
    redact_secrets,
    train_default_forest,
)
from boursework.llm.sentence_pieces import encode_pieces
from boursework.operators.common.reuse import Workspace, materialized
from boursework.sources.inputs import read_for_parsing, read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and incompressible texts, including null and empty ones."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a marker and update ``n_chars`` for those rows. Keep all rows."""
    redacted = redact_secrets(docs, train_default_forest(spark), path="source")
    redacted_length = F.when(F.col("text").contains(REDACTION_MARKER), F.length("text"))
    return redacted.withColumn("n_chars", F.coalesce(redacted_length, "n_chars"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its verified SentencePiece ids. Null or empty text yields no ids."""
    return encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL)).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = read_for_parsing(spark, sf_dir, DOCUMENTS)
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with Workspace() as workspace:
        for stage in upstream_stages:
            docs, previous_docs = workspace.table(stage(spark, docs, sf_dir)), docs
            workspace.release(previous_docs)
        return materialized(final_stage(spark, docs, sf_dir))
