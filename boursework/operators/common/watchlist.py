"""The prioritized watchlist of companies, with helpers to join and match rows against it."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from boursework.operators.common import joins

_WORD_CHARACTERS = "A-Za-z0-9"


class Watchlist:
    """Wraps a table of ``priority`` and ``ticker``, which may contain duplicate tickers.

    The list grows with the market, so its size is checked before it is broadcast.
    """

    def __init__(self, entries: DataFrame) -> None:
        self._entries = entries.select("ticker", "priority")

    @property
    def tickers(self) -> DataFrame:
        """The distinct tickers."""
        return self._entries.select("ticker").distinct()

    def join(self, df: DataFrame, how: str, spread_by: Sequence[str]) -> DataFrame:
        """Join each row to the first watchlist entry for its ``ticker``, handling skewed tickers."""
        first_entries = self._entries.groupBy("ticker").agg(
            F.min("priority").alias("priority")
        )
        if (self._shape.bytes or 0) > joins.MAX_BROADCAST_BYTES:
            return joins.replicated_join(df, first_entries, ["ticker"], how, spread_by)
        entries = self._entries if how == "left_semi" else first_entries
        return df.join(F.broadcast(entries), "ticker", how)

    def candidate_words(self, text: Column) -> Column:
        """Extract the ASCII alphanumeric tokens in ``text`` that could be tickers.

        Tokens must fit the tickers' character set and length range, which excludes most prose.
        """
        alphabet = "".join(sorted(self._shape.alphabet))
        lengths = self._shape.lengths
        token_pattern = (
            f"[{alphabet}]{{{max(min(lengths), 1)},{max(lengths)}}}"
            if alphabet
            else "(?!)"
        )
        pattern = f"(?<![{_WORD_CHARACTERS}]){token_pattern}(?![{_WORD_CHARACTERS}])"
        return F.regexp_extract_all(text, F.lit(pattern), 0)

    def match(self, df: DataFrame, text: Column) -> DataFrame:
        """Add ``ticker``: the first in watchlist order that is a substring of ``text``, or null.

        Each text is split into character n-grams of the ticker lengths, turning the search into an
        equi-join whose cost doesn't grow with the watchlist. The rows must be distinct.
        """
        ngrams_by_length = (
            F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}})).?"), 1)
            for length in sorted(self._shape.lengths)
        )
        ngrams = F.array_distinct(
            F.concat(F.array().cast("array<string>"), *ngrams_by_length)
        )
        candidates = df.select("*", F.posexplode_outer(ngrams).alias("piece", "ticker"))
        # Always keep a row's first n-gram so that unmatched rows aren't dropped.
        is_first = F.coalesce("piece", F.lit(0)) == 0
        return (
            self.join(candidates, "left", spread_by=df.columns)
            .filter(F.col("priority").isNotNull() | is_first)
            .groupBy(*df.columns)
            .agg(F.min_by("ticker", "priority").alias("ticker"))
        )

    @cached_property
    def _shape(self) -> Row:
        """The watchlist's estimated size in bytes, distinct ticker lengths and word characters."""
        characters = F.regexp_extract_all("ticker", F.lit(f"[{_WORD_CHARACTERS}]"), 0)
        entry_bytes = F.octet_length("ticker") + joins.ENTRY_BYTES
        return (
            self._entries.select(
                "ticker", F.posexplode_outer(characters).alias("at", "character")
            )
            .agg(
                F.sum(F.when(F.coalesce("at", F.lit(0)) == 0, entry_bytes)).alias(
                    "bytes"
                ),
                F.collect_set(F.length("ticker")).alias("lengths"),
                F.collect_set("character").alias("alphabet"),
            )
            .first()
        )
