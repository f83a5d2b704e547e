"""Find benchmark passages in training documents with suffix arrays, and remove those documents.

Each task groups its documents into shards and builds a word-level suffix array for each. Every
suffix of every benchmark item is then binary-searched in every shard. Words are compared by their
ids in the shard's own vocabulary, so matches are exact, and the corpus is not shuffled.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boursework.llm.arrays import to_list_array
from boursework.llm.corpus import document_key
from boursework.llm.suffix_array import SuffixArray
from boursework.llm.tasks import (
    broadcast_with_worker_cache,
    temp_column_name,
    add_arrow_columns,
)
from boursework.llm.words import NON_ALPHANUMERIC, Words
from boursework.operators.common.batches import union_batches
from boursework.operators.common.joins import ENTRY_BYTES, broadcast_if_small
from boursework.operators.common.reuse import Workspace, materialized

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20

# Maximum size of benchmark text to broadcast at once. Larger benchmarks take multiple passes.
BENCHMARK_BYTES = 16 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    benchmark_bytes: int = BENCHMARK_BYTES,
) -> DataFrame:
    """Annotate each document with its verbatim matches to the benchmark's ``(item_id, text)`` rows.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    A match must span at least ``window`` words, or the whole of a shorter item. New columns:

    - ``matches``: maximal matches as ``(start, length, item_id, item_start)``, in words, 0-based;
    - ``n_words``, ``n_hit`` (words covered by any match) and ``longest_match``;
    - ``item_ids`` (distinct, sorted) and ``contaminated``.

    Null and empty texts have no words and match nothing. Every document row gets a result,
    regardless of its id. Items are deduplicated; one with a null id matches but is omitted from
    ``item_ids``. Documents are never split, so a long one makes its shard larger.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    items_df = (
        benchmark.select("item_id", "text").filter(F.col("text").isNotNull()).distinct()
    )
    [total_bytes] = items_df.agg(F.sum(F.octet_length("text") + ENTRY_BYTES)).first()
    passes = math.ceil((total_bytes or 1) / benchmark_bytes)
    batch_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    first_batch, *remaining_batches = (
        items_df.filter(batch_id == index) for index in range(passes)
    )

    result_df = _find_matches(docs, first_batch, window, shard_bytes)
    if remaining_batches:
        key_col = temp_column_name()
        extra_matches_col = temp_column_name()
        extra_matches_df = broadcast_if_small(
            _materialize_matches(docs, remaining_batches, window, shard_bytes)
        )
        result_df = result_df.join(
            extra_matches_df.toDF(key_col, extra_matches_col),
            document_key() == F.col(key_col),
            "left",
        )
        matches = F.concat("matches", F.coalesce(extra_matches_col, F.array()))
        result_df = result_df.withColumn("matches", matches).drop(
            key_col, extra_matches_col
        )
    return result_df.withColumn("matches", F.sort_array("matches")).withColumns(
        {
            "n_hit": _count_covered_words(F.col("matches")),
            "longest_match": F.zeroifnull(F.array_max("matches.length")),
            "item_ids": F.sort_array(
                F.array_compact(F.array_distinct("matches.item_id"))
            ),
            "contaminated": F.size("matches") > 0,
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows not flagged by ``find_contamination``, with all their columns unchanged."""
    row_col = temp_column_name()
    wrapped_df = docs.select(F.struct("*").alias(row_col), "doc_id", "text")
    clean_df = find_contamination(wrapped_df, benchmark, window).filter(
        ~F.col("contaminated")
    )
    return clean_df.select(f"{row_col}.*")


def get_longest_matches(contamination_df: DataFrame) -> DataFrame:
    """Return each leaked item's longest match and its location from ``find_contamination`` output.

    Matches are compared across all shards. Ties are broken by smallest document id, then earliest
    position.
    """
    matches_df = contamination_df.select("doc_id", F.inline("matches"))
    sort_key = F.struct(
        (-F.col("length")).alias("rank"), "length", "doc_id", "start", "item_start"
    )
    longest_df = matches_df.groupBy("item_id").agg(
        F.count("*").alias("n_matches"), F.min(sort_key).alias("at")
    )
    return longest_df.select("item_id", "n_matches", "at.*").drop("rank")


def _find_matches(
    docs: DataFrame, items_df: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    get_index = broadcast_with_worker_cache(
        docs.sparkSession,
        items_df.toArrow(),
        lambda table: _BenchmarkIndex(table, window),
    )
    id_type = items_df.schema["item_id"].dataType.simpleString()
    match_type = (
        f"struct<start: bigint, length: bigint, item_id: {id_type}, item_start: bigint>"
    )
    output_schema = f"n_words bigint, matches array<{match_type}>"
    return add_arrow_columns(
        docs,
        lambda texts: get_index().search(texts),
        ["text"],
        output_schema,
        shard_bytes,
    )


def _materialize_matches(
    docs: DataFrame, item_batches: list[DataFrame], window: int, shard_bytes: int
) -> DataFrame:
    """Return matches by key for contaminated documents, searching one item batch at a time."""
    keyed_df = docs.select(document_key().alias("key"), "text")
    with Workspace() as workspace:
        result_dfs = (
            _find_matches(keyed_df, batch, window, shard_bytes)
            for batch in item_batches
        )
        matched_dfs = (
            df.filter(F.size("matches") > 0).select("key", "matches")
            for df in result_dfs
        )
        deduped_matches = F.flatten(F.collect_set(F.sort_array("matches"))).alias(
            "matches"
        )
        return materialized(
            union_batches(*map(workspace.table, matched_dfs))
            .groupBy("key")
            .agg(deduped_matches)
        )


def _count_covered_words(matches: Column) -> Column:
    def accumulate_coverage(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["length"])
        word_count = acc["words"] + end - F.greatest(acc["end"], match["start"])
        return F.struct(word_count.alias("words"), end.alias("end"))

    return F.aggregate(
        matches, F.expr("struct(0L AS words, 0L AS end)"), accumulate_coverage
    )["words"]


class _BenchmarkIndex:
    """All benchmark items as one sequence of word ids, with a -1 separator after each item."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = Words(items["text"].combine_chunks(), NON_ALPHANUMERIC)
        self.ids = items["item_id"].combine_chunks()
        self.vocabulary, self.symbols, self.starts = _dictionary_encode_words(words)
        self.shortest = np.repeat(np.minimum(words.counts, window), words.counts + 1)
        self.depth = words.counts.max(initial=0)

    def search(self, texts: pa.Array) -> dict[str, object]:
        words = Words(texts, NON_ALPHANUMERIC)
        vocabulary, word_ids, doc_starts = _dictionary_encode_words(words)
        # In the shard, 0 separates documents. In the query, -1 marks words missing from the shard.
        shard_word_ids = (
            pc.index_in(self.vocabulary, vocabulary).fill_null(-2).to_numpy() + 1
        )
        query = np.append(shard_word_ids, -1)[self.symbols]
        match_batches = SuffixArray(word_ids + 1, self.depth).maximal_matches(
            query, self.shortest
        )

        match_rows = np.concatenate([np.empty((0, 3), np.int64), *match_batches])
        query_pos, shard_pos, length = match_rows[np.argsort(match_rows[:, 1])].T
        item_indices = np.searchsorted(self.starts, query_pos, "right") - 1
        offsets = np.searchsorted(shard_pos, doc_starts)
        start = shard_pos - np.repeat(doc_starts[:-1], np.diff(offsets))
        matches = pa.StructArray.from_arrays(
            [
                start,
                length,
                self.ids.take(item_indices),
                query_pos - self.starts[item_indices],
            ],
            ["start", "length", "item_id", "item_start"],
        )
        return {"n_words": words.counts, "matches": to_list_array(matches, offsets)}


def _dictionary_encode_words(words: Words) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the word ids with -1 after each text, and the text offsets."""
    encoded = words.array().dictionary_encode()
    word_ids = np.insert(encoded.indices.to_numpy(), words.offsets[1:], -1)
    return encoded.dictionary, word_ids, words.offsets + np.arange(len(words.offsets))
