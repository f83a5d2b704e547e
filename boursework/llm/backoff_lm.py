"""Stupid-backoff language model scoring (Brants et al., 2007), using joins to a count table.

A word scores ``count(context, word) / count(context)`` for the longest context it was observed
with, times ``backoff`` for each context word dropped. An n-gram can only have been observed if its
suffix was, so the log score is a sum over the observed n-grams that end in the word, each
contributing its ``gain`` over backing off to its suffix.

N-grams are represented as 64-bit hashes, and the model is a table of their counts, partitioned into
hash buckets. Documents are scored in batches (the ``lot`` column). Each batch's distinct n-grams
are joined to the model by bucket, and only their counts are shuffled back. This avoids hot keys and
shuffling a document id with each n-gram. Counting runs in ``passes`` slices of the hash space and
scoring in as many slices of the documents, so only one slice's shuffle is on disk at a time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boursework.llm.arrays import (
    to_binary_array,
    flatten_text_bytes,
    argsort_hashes,
    lengths_to_offsets,
    fast_mod,
    xxhash64,
)
from boursework.llm.hash_buckets import (
    HashedColumns,
    PackedSchema,
    assign_buckets,
    group_by_bucket,
    repartition_by_group,
)
from boursework.llm.tasks import chunks
from boursework.llm.words import NON_ALPHANUMERIC, Words
from boursework.operators.common.batches import union_batches
from boursework.operators.common.reuse import materialized

# An equal-sized slice of the hash space, as (slice index, number of slices).
HashSlice = tuple[int, int]

DEFAULT_PASSES = 3

# Target maximum number of n-grams per hash bucket in one pass. Determines the bucket count.
BUCKET_NGRAMS = 3_000_000

# Target size of a document batch in bytes. Determines the batch count.
LOT_BYTES = 4 << 20

# Gains are integer multiples of this unit, so their sums don't depend on the order of addition.
_FIXED_POINT_UNIT = 1e-9

# Texts are processed in chunks whose arrays fit in the CPU cache.
_CHUNK_BYTES = 256 << 10
_BYTES_PER_WORD = 6
_BYTES_PER_ROW = 32

# Stored rows are read thousands at a time, so cap the number of n-grams packed into each.
_NGRAMS_PER_STORED_ROW = 256

# The empty n-gram is counted once per word, so its count is the total word count.
_EMPTY_NGRAM_HASH = 0

_PARTIAL_COUNTS_SCHEMA = PackedSchema(gram="<i8", count="<i4")
_COUNTS_SCHEMA = PackedSchema(gram="<i8", count="<i8")
_NGRAMS_SCHEMA = PackedSchema(gram="<i8")


@dataclass(frozen=True)
class BackoffModel:
    """The ``count`` of each ``gram`` in a corpus of ``total`` words, packed by hash bucket."""

    counts: DataFrame
    buckets: int
    order: int
    backoff: float
    total: int


def fit_model(
    docs: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    leave_one_out: bool = False,
    passes: int = DEFAULT_PASSES,
) -> BackoffModel:
    """Count all n-grams of up to ``order`` words, without crossing document boundaries.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    Set ``leave_one_out`` to score the training documents: every count is decremented by one, so no
    occurrence contributes to its own score. Null and empty texts add nothing, and duplicate rows
    are each counted. A model fitted on no words treats every word as out of vocabulary.
    """
    if order < 1 or passes < 1 or not 0 < backoff <= 1:
        raise ValueError("order and passes must be positive, and backoff in (0, 1]")
    discount = int(leave_one_out)
    buckets = max(
        _estimate_num_buckets(_get_text_bytes(docs), order, passes),
        _get_shuffle_partitions(docs),
    )
    slices = (
        _counts(docs, order, discount, (index, passes), buckets)
        for index in range(passes)
    )
    counts_df = union_batches(*map(materialized, slices))
    [total_words] = counts_df.agg(F.sum("words")).first()
    return BackoffModel(
        counts_df.drop("words"), buckets, order, backoff, total_words or 1
    )


def score_documents(
    docs: DataFrame, model: BackoffModel, passes: int = DEFAULT_PASSES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log_score`` (base 10, summed) and ``perplexity`` per row.

    A document's first words are not penalised for having less context. An out-of-vocabulary word
    backs off once more, to ``1 / model.total``. Scores aren't normalised, so the perplexity is only
    useful for comparing documents.

    A text without words scores 0 and has null perplexity. Duplicate rows each get the score of a
    single copy, documents with null or duplicate ids stay separate, and other columns are ignored.
    """
    text_bytes = _get_text_bytes(docs)
    replication_factor = math.ceil(
        _estimate_num_buckets(text_bytes, model.order, passes) / model.buckets
    )
    num_batches = max(
        math.ceil(text_bytes / passes / LOT_BYTES), _get_shuffle_partitions(docs)
    )
    global_batch_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(passes * num_batches))
    batched_df = docs.select(
        "doc_id", "text", (global_batch_id % num_batches).cast("int").alias("lot")
    )
    slices = (
        batched_df.filter(F.floor(global_batch_id / num_batches) == index)
        for index in range(passes)
    )
    gains_df = union_batches(
        *(
            materialized(_sum_score_gains(s, model, num_batches, replication_factor))
            for s in slices
        )
    )

    ngram_count = sum(
        F.greatest(F.col("n_words") - n, F.lit(0)) for n in range(model.order)
    )
    log_score = (
        F.col("gain") * _FIXED_POINT_UNIT
        + ngram_count * math.log10(model.backoff)
        - F.col("n_words") * math.log10(model.total)
    )
    perplexity = F.pow(10, -F.try_divide(log_score, "n_words"))
    return gains_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select(
        "doc_id",
        "n_words",
        log_score.alias("log_score"),
        perplexity.alias("perplexity"),
    )


def _get_text_bytes(docs: DataFrame) -> int:
    [total_bytes] = docs.agg(
        F.sum(F.zeroifnull(F.octet_length("text")) + _BYTES_PER_ROW)
    ).first()
    return total_bytes or 1


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_num_buckets(text_bytes: int, order: int, passes: int) -> int:
    return math.ceil(order * text_bytes / _BYTES_PER_WORD / passes / BUCKET_NGRAMS)


def _counts(
    docs: DataFrame, order: int, own: int, hash_slice: HashSlice, buckets: int
) -> DataFrame:
    """Count one slice's n-grams, keeping counts that are positive after subtracting ``own``.

    ``words`` holds the count of the empty n-gram. Counts are pre-aggregated over every few
    megabytes of text to avoid hot keys in the shuffle.
    """

    def compute_partial_counts(batch: pa.RecordBatch) -> Iterator[HashedColumns]:
        for chunk in chunks(batch["text"], LOT_BYTES):
            hash_arrays, word_count = [], 0
            for ngrams in _iter_ngram_chunks(batch["text"][chunk], order):
                hash_arrays.append(_filter_to_slice(ngrams.grams, hash_slice))
                word_count += ngrams.offsets[-1]
            hashes, counts = np.unique(np.concatenate(hash_arrays), return_counts=True)
            if hash_slice[0] == 0:
                hashes = np.append(hashes, _EMPTY_NGRAM_HASH)
                counts = np.append(counts, word_count)
            yield hashes, {"gram": hashes, "count": counts}

    def merge_counts(bucket: pa.Table) -> pa.Table:
        hashes, counts = _PARTIAL_COUNTS_SCHEMA.unpack(bucket).values()
        sort_order, boundaries = _sort_and_group_keys(hashes)
        counts = (
            np.diff(lengths_to_offsets(counts.take(sort_order)).take(boundaries)) - own
        )
        positive_indices = np.flatnonzero(counts > 0)
        hashes, counts = hashes.take(
            sort_order.take(boundaries.take(positive_indices))
        ), counts.take(positive_indices)
        offsets = np.append(
            np.arange(0, len(positive_indices), _NGRAMS_PER_STORED_ROW),
            len(positive_indices),
        )
        bucket_ids = pa.repeat(bucket["bucket"][0], len(offsets) - 1)
        packed = (
            to_binary_array(values, offsets * 8).cast(pa.binary())
            for values in (hashes, counts)
        )
        word_counts = np.diff(
            lengths_to_offsets(counts * (hashes == _EMPTY_NGRAM_HASH))[offsets]
        )
        return pa.table(
            [bucket_ids, *packed, word_counts], ["bucket", "gram", "count", "words"]
        )

    grouped = group_by_bucket(
        _PARTIAL_COUNTS_SCHEMA.packed(
            docs.select("text"), compute_partial_counts, buckets
        ),
        buckets,
    )
    return grouped.applyInArrow(merge_counts, f"{_COUNTS_SCHEMA.ddl}, words bigint")


def _sum_score_gains(
    batched_df: DataFrame,
    model: BackoffModel,
    num_batches: int,
    replication_factor: int,
) -> DataFrame:
    """Join n-grams to the model and return each distinct row's ``copies``, word count and gain.

    When scoring more text than the model was fitted on, each model bucket is replicated to
    ``replication_factor`` buckets.
    """
    order = model.order
    total_words = model.total
    backoff = model.backoff
    buckets = model.buckets * replication_factor
    count_dtype = np.min_scalar_type(total_words)

    def pack_distinct_ngrams(batch: pa.Table) -> pa.Table:
        ngram_chunks = _iter_ngram_chunks(batch["text"].combine_chunks(), order)
        hashes = np.concatenate([ngrams.grams for ngrams in ngram_chunks])
        hashes.sort()
        hashes = hashes.take(_find_run_boundaries(hashes)[:-1])
        packed = pa.table(_NGRAMS_SCHEMA.pack((hashes, {"gram": hashes}), buckets))
        return packed.append_column("lot", pa.repeat(batch["lot"][0], len(packed)))

    def join_bucket(queries: pa.Table, model_bucket: pa.Table) -> pa.Table:
        hash_bytes, offsets = flatten_text_bytes(queries["gram"].combine_chunks())
        model_hashes, model_counts = _COUNTS_SCHEMA.unpack(model_bucket).values()
        indices = pc.index_in(
            hash_bytes.view(np.int64), pa.array(model_hashes)
        ).fill_null(len(model_hashes))
        counts = np.append(model_counts, 0).astype(count_dtype).take(indices.to_numpy())
        packed_counts = to_binary_array(counts, offsets // 8 * counts.itemsize).cast(
            pa.binary()
        )
        return queries.select(["lot", "bucket"]).append_column("count", packed_counts)

    def sum_batch_gains(batch: pa.Table, batch_counts: pa.Table) -> pa.Table:
        ngram_chunks = list(_iter_ngram_chunks(batch["text"].combine_chunks(), order))
        ngram_counts = flatten_text_bytes(
            batch_counts.sort_by("bucket")["count"].combine_chunks()
        )[0].view(count_dtype)
        chunk_counts = _expand_counts_to_occurrences(
            [ngrams.grams for ngrams in ngram_chunks], ngram_counts, buckets
        )
        gains = [
            ngrams.gains(counts, total_words, backoff)
            for ngrams, counts in zip(ngram_chunks, chunk_counts)
        ]
        word_counts = [np.diff(ngrams.offsets) for ngrams in ngram_chunks]
        result = batch.select(["doc_id", "copies"]).append_column(
            "n_words", [np.concatenate(word_counts)]
        )
        return result.append_column("gain", [np.concatenate(gains)])

    deduped_df = (
        repartition_by_group(batched_df, "lot", num_batches)
        .groupBy(*batched_df.columns)
        .agg(F.count("*").alias("copies"))
    )
    queries_df = deduped_df.groupBy("lot").applyInArrow(
        pack_distinct_ngrams, f"{_NGRAMS_SCHEMA.ddl}, lot int"
    )
    replica_bucket = F.explode(
        F.sequence("bucket", F.lit(buckets - 1), F.lit(model.buckets))
    )
    model_groups = group_by_bucket(
        model.counts.withColumn("bucket", replica_bucket), buckets
    )
    bucket_cogroups = group_by_bucket(queries_df, buckets).cogroup(model_groups)
    counts_df = bucket_cogroups.applyInArrow(
        join_bucket, "lot int, bucket int, count binary"
    )
    gains_schema = StructType.fromDDL("copies bigint, n_words bigint, gain bigint")
    batch_cogroups = deduped_df.groupBy("lot").cogroup(
        repartition_by_group(counts_df, "lot", num_batches).groupBy("lot")
    )
    return batch_cogroups.applyInArrow(
        sum_batch_gains, StructType([batched_df.schema["doc_id"], *gains_schema])
    )


class _NGrams:
    """N-gram hashes for an array of texts: all unigrams in order, then all bigrams, and so on."""

    def __init__(self, texts: pa.Array, order: int) -> None:
        words = Words(texts, NON_ALPHANUMERIC)
        hashes = words.hashes().view(np.int64)
        self.offsets = words.offsets
        self._fits = []
        hashes_by_order = [hashes]
        for n in range(2, order + 1):
            hashes = xxhash64(hashes[:-1]) ^ hashes[1:]
            self._fits.append(words.starts_window(n)[: len(hashes)])
            hashes_by_order.append(hashes[self._fits[-1]])
        self.grams = np.concatenate(hashes_by_order)

    def gains(self, counts: np.ndarray, total_words: int, backoff: float) -> np.ndarray:
        """Return each text's total gain, given a count for each entry in ``grams``."""
        num_words = self.offsets[-1]
        word_gains = np.zeros(num_words, np.int64)
        context_counts = np.full(num_words, float(total_words))
        suffix_scores = np.full(num_words, 1 / total_words)
        for is_valid_start in (np.ones(num_words, bool), *self._fits):
            ngram_counts = np.zeros(len(is_valid_start))
            scores = np.zeros(len(is_valid_start))
            ngram_counts[is_valid_start], counts = np.split(
                counts, [np.count_nonzero(is_valid_start)]
            )
            observed = np.flatnonzero(
                (ngram_counts > 0) & (context_counts > 0) & (suffix_scores > 0)
            )
            scores[observed] = relative_freq = ngram_counts.take(
                observed
            ) / context_counts.take(observed)
            gain = np.log10(relative_freq / (suffix_scores.take(observed) * backoff))
            word_gains[observed] += np.rint(gain / _FIXED_POINT_UNIT).astype(np.int64)
            context_counts = ngram_counts[:-1]
            suffix_scores = scores[1:]
        return np.diff(lengths_to_offsets(word_gains)[self.offsets])


def _iter_ngram_chunks(texts: pa.Array, order: int) -> Iterator[_NGrams]:
    return (_NGrams(texts[chunk], order) for chunk in chunks(texts, _CHUNK_BYTES))


def _filter_to_slice(hashes: np.ndarray, hash_slice: HashSlice) -> np.ndarray:
    slice_index, passes = hash_slice
    return hashes.compress(
        fast_mod((hashes >> 48).astype(np.uint16), passes) == slice_index
    )


def _expand_counts_to_occurrences(
    pieces: list[np.ndarray], ngram_counts: np.ndarray, buckets: int
) -> list[np.ndarray]:
    """Map counts of distinct n-grams, ordered by bucket and hash, to each chunk's occurrences."""
    hashes = np.concatenate(pieces)
    sort_order, boundaries = _sort_and_group_keys(hashes)
    bucket_order = np.argsort(
        assign_buckets(hashes.take(sort_order.take(boundaries[:-1])), buckets),
        kind="stable",
    )
    counts_by_hash = np.empty_like(ngram_counts)
    counts = np.empty(len(hashes), ngram_counts.dtype)
    counts_by_hash[bucket_order] = ngram_counts
    counts[sort_order] = np.repeat(counts_by_hash, np.diff(boundaries))
    return np.split(counts, np.cumsum([len(chunk) for chunk in pieces])[:-1])


def _sort_and_group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys and the offsets of each sorted run of equal keys."""
    sort_order = argsort_hashes(keys)
    return sort_order, _find_run_boundaries(keys.take(sort_order))


def _find_run_boundaries(sorted_keys: np.ndarray) -> np.ndarray:
    is_boundary = np.ones(len(sorted_keys) + 1, bool)
    is_boundary[1:-1] = sorted_keys[1:] != sorted_keys[:-1]
    return np.flatnonzero(is_boundary)
