"""Summarise articles within word-count limits using a pluggable model."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursework.functions.text import summary_length_bounds, word_count
from boursework.operators.common.rowwise import flat_map_rows
from boursework.operators.news.summarizers import (
    ModelUnavailableError,
    Summarizer,
    key_sentences,
)


def with_summary_length_limits(articles: DataFrame) -> DataFrame:
    """Add each body's ``word_count`` and the ``max_len`` and ``min_len`` of its summary."""
    with_word_count = articles.withColumn("word_count", word_count("body"))
    return with_word_count.select("*", *summary_length_bounds(F.col("word_count")))


def summarize(articles: DataFrame, model: Summarizer = key_sentences) -> DataFrame:
    """Add a ``summary`` of each ``body``.

    If the model raises or doesn't return text within the length limits, that row falls back to
    the full body and ``used_fallback`` is true. ``ModelUnavailableError`` is re-raised.
    """

    def try_summarize(
        body: str | None, min_len: int, max_len: int
    ) -> Iterator[tuple[str | None]]:
        try:
            summary = None if body is None else model(body, min_len, max_len)
        except ModelUnavailableError:
            raise
        except Exception:
            summary = None
        is_valid = (
            isinstance(summary, str) and min_len <= len(summary.split()) <= max_len
        )
        yield (summary if is_valid else None,)

    input_cols = ["body", "min_len", "max_len"]
    summarized = flat_map_rows(
        with_summary_length_limits(articles),
        try_summarize,
        input_cols,
        "summary string",
        articles.columns,
    )
    return summarized.withColumns(
        {
            "summary": F.coalesce("summary", "body"),
            "used_fallback": F.col("summary").isNull(),
        }
    )
