"""Predefined queries over a directory of corpus tables, each a function of ``(spark, data_dir)``.

Where a query can be expressed in SQL, the ``*_SQL`` constant after it holds the DuckDB equivalent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boursework.folders import new_temp_path
from boursework.llm import backoff_lm, license_templates, token_files, warc
from boursework.llm.compression_quality import evaluate_quality
from boursework.llm.corpus import BENCHMARK, DOCUMENTS, PAGES, resolve_tokenizer_path
from boursework.llm.decontamination import find_contamination
from boursework.llm.licenses import scan_licenses
from boursework.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from boursework.llm.secret_scan import scan_secrets, train_default_forest
from boursework.llm.sentence_pieces import encode_pieces
from boursework.sources.inputs import read_for_parsing, read_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each record's metadata."""
    archives = warc.write_warc(
        read_for_parsing(spark, data_dir, PAGES), new_temp_path(spark)
    )
    return warc.read_warc(archives).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "error",
    )


def range_coded_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as range-coded token ids, read them back, and checksum each one."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    output_dir = new_temp_path(spark)
    token_files.write_tokens(
        docs, output_dir, resolve_tokenizer_path(WORD_TOKENIZER), END_ID, by_word=True
    )
    tokens = token_files.read_tokens(spark, output_dir, packed=True)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions a license family, and all licenses its text matches."""
    name_templates = [template for template, _, _ in license_templates.NAME_TEMPLATES]
    scanned = scan_licenses(read_table(spark, data_dir, DOCUMENTS))
    with_mentions = scanned.withColumn(
        "base", F.filter("spans", lambda span: span["template"].isin(name_templates))
    )
    return with_mentions.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        _to_sorted_distinct_csv(F.col("base.label")).alias("base_labels"),
        _to_sorted_distinct_csv(F.col("labels")).alias("labels"),
        "score",
    )


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode documents as SentencePiece ids, with reference-library parity and round-trip checks."""
    docs = read_for_parsing(spark, data_dir, DOCUMENTS)
    encoded = encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL))
    return encoded.select("doc_id", "n_tokens", "parity", "round_trip", "ids")


def compression_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and compression metrics, and whether it passes quality filters."""
    return evaluate_quality(read_for_parsing(spark, data_dir, DOCUMENTS)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(
            "base_failed",
            "kept",
            "reason",
            "ratio",
            "n_chunks",
            "n_low_chunks",
            "n_high_chunks",
        ),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document match benchmark text verbatim, and from which items."""
    docs = read_for_parsing(spark, data_dir, DOCUMENTS)
    return find_contamination(docs, read_table(spark, data_dir, BENCHMARK)).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(
            _to_sorted_distinct_csv(F.col("item_ids").cast("array<string>")), 256
        ).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secrets detected in each document, plus its redacted text if any were found."""
    docs = read_for_parsing(spark, data_dir, DOCUMENTS)
    scanned = scan_secrets(docs, train_default_forest(spark), path="source")
    redacted = F.when(F.col("n_secrets") > 0, F.col("redacted")).alias("redacted")
    return scanned.select("doc_id", "n_candidates", "n_secrets", "secrets", redacted)


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram backoff model fitted on the whole corpus."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return backoff_lm.score_documents(
        docs, backoff_lm.fit_model(docs, leave_one_out=True)
    )


BACKOFF_SCORES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS c, generate_subscripts(words, 1) AS place FROM split
), trigrams AS (
    SELECT *, lag(c, 2) OVER doc AS a, lag(c) OVER doc AS b
    FROM placed WINDOW doc AS (PARTITION BY doc_id ORDER BY place)
), counted AS (
    SELECT doc_id, place,
        greatest(count(*) OVER () - 1, 1) AS total,
        count(*) OVER (PARTITION BY c) - 1 AS n1,
        count(b) OVER (PARTITION BY b, c) - 1 AS n2,
        count(a) OVER (PARTITION BY a, b, c) - 1 AS n3
    FROM trigrams
), scored AS (
    SELECT doc_id, log10(CASE
        WHEN n3 > 0 THEN n3 / lag(n2) OVER doc
        WHEN n2 > 0 THEN pow(0.4, least(place, 3) - 2) * n2 / lag(n1) OVER doc
        WHEN n1 > 0 THEN pow(0.4, least(place, 3) - 1) * n1 / total
        ELSE pow(0.4, least(place, 3)) / total END) AS score
    FROM counted WINDOW doc AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, coalesce(sum(score), 0) AS log_score,
    pow(10, -avg(score)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, using four-word shingles."""
    docs = read_for_parsing(spark, data_dir, DOCUMENTS)
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=4))


def _to_sorted_distinct_csv(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")
