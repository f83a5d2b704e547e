"""Filter out text whose compression ratio is too low or too high for prose.

Boilerplate, loops and padding are highly compressible, while encoded or random data barely
compresses. The expected ratio depends on length, since a compressor needs enough input to find
patterns. The document-level ratio detects long-range repetition; fixed-size chunks detect bad
sections that it would average out. All metrics are computed map-side, without a shuffle.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boursework.llm.arrays import count_per_row
from boursework.llm.tasks import temp_column_name, add_arrow_columns
from boursework.llm.words import WHITESPACE, Words, combine_hashes


class CompressionBand(NamedTuple):
    """The accepted range of compressed / uncompressed size for texts of ``length`` bytes."""

    length: int
    lowest: float
    highest: float


# Wide enough for prose in scripts of one to three bytes per letter. Limits are interpolated on log
# length between bands and clamped to the nearest band outside this range.
PROSE_BANDS = (
    CompressionBand(16, 0.50, 2.00),
    CompressionBand(64, 0.45, 1.30),
    CompressionBand(256, 0.30, 1.02),
    CompressionBand(1_024, 0.22, 0.77),
    CompressionBand(4_096, 0.17, 0.70),
    CompressionBand(65_536, 0.12, 0.66),
)

_SYMBOLS = b"#*$%&|<>"
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_ZSTD_LEVEL = 3

_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    ratio double, lowest_ratio double, highest_ratio double,
    n_chunks bigint, n_low_chunks bigint, n_high_chunks bigint
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter."""

    bands: tuple[CompressionBand, ...] = PROSE_BANDS
    chunk_bytes: int = 2_048
    max_odd_chunk_percent: int = 30
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20

    def limits(self, lengths: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum accepted compression ratio for each length."""
        band_lengths, min_ratios, max_ratios = zip(*sorted(self.bands))
        log_lengths = np.log(np.maximum(lengths, 1))
        return np.interp(log_lengths, np.log(band_lengths), min_ratios), np.interp(
            log_lengths, np.log(band_lengths), max_ratios
        )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, a ``kept`` flag and the rejection ``reason``, if any, to each document.

    Words are delimited by ASCII whitespace. In addition to ``n_words``, the metrics are:

    - ``word_chars`` and ``n_symbols``: the code points in words, and those among ``#*$%&|<>``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by any window that occurs more than once in the text;
    - ``base_failed``: too few words, or too many repeated words;
    - ``ratio``, ``lowest_ratio``, ``highest_ratio``: the zstandard ratio and its accepted range;
    - ``n_chunks``, ``n_low_chunks``, ``n_high_chunks``: total and out-of-range chunk counts.
      The last chunk overlaps the previous one, and a text shorter than one chunk has no chunks.

    Rows are evaluated independently on ``text`` alone, so duplicates are preserved. A null or
    empty text has no words and a null ratio, and is rejected. A value equal to a threshold passes.
    """
    metrics_df = add_arrow_columns(
        docs, partial(_compute_quality_metrics, rules), ["text"], _METRICS_SCHEMA
    )
    too_short = F.col("n_words") < rules.min_words
    too_many_repeats = _exceeds_percent(
        F.col("n_repeat_words"), rules.max_repeat_percent, "n_words"
    )
    outlier_chunks = F.col("n_low_chunks") + F.col("n_high_chunks")
    too_many_outliers = _exceeds_percent(
        outlier_chunks, rules.max_odd_chunk_percent, "n_chunks"
    )
    reason = (
        F.when(too_short, "too_short")
        .when(F.col("ratio") < F.col("lowest_ratio"), "repetitive")
        .when(F.col("ratio") > F.col("highest_ratio"), "incompressible")
        .when(
            too_many_outliers & (F.col("n_low_chunks") >= F.col("n_high_chunks")),
            "repetitive_chunks",
        )
        .when(too_many_outliers, "incompressible_chunks")
        .when(too_many_repeats, "repeated_words")
    )
    return metrics_df.withColumns(
        {
            "base_failed": too_short | too_many_repeats,
            "kept": reason.isNull(),
            "reason": reason,
        }
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns unchanged."""
    row_col = temp_column_name()
    evaluated_df = evaluate_quality(
        docs.select(F.struct("*").alias(row_col), "text"), rules
    )
    return evaluated_df.filter("kept").select(f"{row_col}.*")


def _exceeds_percent(count: Column, percent: int, total_col: str) -> Column:
    return 100 * count > percent * F.col(total_col)


def _compute_quality_metrics(rules: QualityRules, texts: pa.Array) -> dict[str, object]:
    words = Words(texts, WHITESPACE, fold_case=False)
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ignored_bytes = WHITESPACE + _UTF8_CONTINUATIONS
    return _compute_compression_metrics(rules, encoded) | {
        "n_words": words.counts,
        "word_chars": [len(text.translate(None, ignored_bytes)) for text in encoded],
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in encoded
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in encoded],
        "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
    }


def _compute_compression_metrics(
    rules: QualityRules, texts: list[bytes]
) -> dict[str, object]:
    compress = zstandard.ZstdCompressor(_ZSTD_LEVEL).compress
    chunk_bytes = rules.chunk_bytes

    def compute_chunk_ratios(text: bytes) -> list[float]:
        last_start = len(text) - chunk_bytes
        starts = (
            [*range(0, last_start, chunk_bytes), last_start] if last_start >= 0 else []
        )
        return [
            len(compress(text[start : start + chunk_bytes])) / chunk_bytes
            for start in starts
        ]

    chunk_ratios = [compute_chunk_ratios(text) for text in texts]
    min_ratios, max_ratios = rules.limits(np.array([len(text) for text in texts]))
    min_chunk_ratio, max_chunk_ratio = map(float, rules.limits(chunk_bytes))
    return {
        "ratio": [len(compress(text)) / len(text) if text else None for text in texts],
        "lowest_ratio": min_ratios,
        "highest_ratio": max_ratios,
        "n_chunks": [len(ratios) for ratios in chunk_ratios],
        "n_low_chunks": [
            sum(ratio < min_chunk_ratio for ratio in ratios) for ratios in chunk_ratios
        ],
        "n_high_chunks": [
            sum(ratio > max_chunk_ratio for ratio in ratios) for ratios in chunk_ratios
        ],
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITESPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words, window: int) -> np.ndarray:
    starts = np.flatnonzero(words.starts_window(window))
    keys = combine_hashes(words.window_hashes(window), words.owners())[starts]
    sort_order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[sort_order]) == 0)
    repeated_starts = starts[
        sort_order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_covered = np.zeros(words.offsets[-1], bool)
    for offset in range(window):
        is_covered[repeated_starts + offset] = True
    return count_per_row(is_covered, words.offsets)
