"""Tokenize long texts by encoding each distinct segment only once.

A tokenizer never merges characters across certain boundaries, such as the start of a word. Text
split at these boundaries encodes to the same ids, and nearly all segments are cache hits.
"""

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from tokenizers import Tokenizer

from boursework.llm.arrays import to_binary_array, flatten_text_bytes, to_list_array

EncodeFn = Callable[[pa.Array], pa.ListArray]

ID_LIST_TYPE = pa.list_(pa.int32())

# A worker clears its segment cache once it exceeds this size.
CACHE_BYTES = 80 << 20

_TEXTS_PER_BATCH = 512
_WORDS_PER_LINE = 100


def make_batch_encoder(tokenizer: Tokenizer) -> EncodeFn:
    """Return a function that encodes whole texts in batches, using ``spark.task.cpus`` threads."""
    if task_context := TaskContext.get():
        os.environ.setdefault("RAYON_NUM_THREADS", str(task_context.cpus()))
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def iter_token_ids(texts: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(texts), _TEXTS_PER_BATCH):
            batch = texts[start : start + _TEXTS_PER_BATCH]
            for encoding in tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids

    return lambda texts: pa.array(
        iter_token_ids(np.asarray(texts).tolist()), ID_LIST_TYPE
    )


def make_word_encoder(tokenizer: Tokenizer) -> EncodeFn:
    """Like ``make_batch_encoder``, for single words and a tokenizer with an end-of-word suffix.

    Per-call overhead dominates, so words are joined into lines, encoded, and split at the suffix.
    """
    encode = make_batch_encoder(tokenizer)
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not suffix:
        return encode
    word_end_ids = np.array(
        [
            token_id
            for piece, token_id in tokenizer.get_vocab().items()
            if piece.endswith(suffix)
        ]
    )

    def encode_words(segments: pa.Array) -> pa.ListArray:
        is_word = pc.utf8_is_alpha(pc.ascii_ltrim_whitespace(segments))
        words = segments.filter(is_word).cast(pa.string())
        lines = to_list_array(
            words, [*range(0, len(words), _WORDS_PER_LINE), len(words)]
        )
        ids = encode(pc.binary_join(lines, " ")).values
        word_ends = np.flatnonzero(np.isin(ids, word_end_ids)) + 1
        if len(word_ends) != len(words):
            return encode(segments)
        parts = [
            encode(segments.filter(pc.invert(is_word))),
            to_list_array(ids, np.append(0, word_ends)),
        ]
        return pa.concat_arrays(parts).take(pc.subtract(pc.rank(is_word), 1))

    return encode_words


class SegmentEncoder:
    """Splits texts into segments and caches the 32-bit ids that ``encode_fn`` returns for each.

    ``split_table[a, b]`` indicates whether a text may be split between bytes ``a`` and ``b``.
    """

    def __init__(
        self,
        encode_fn: EncodeFn,
        split_table: np.ndarray,
        cache_bytes: int = CACHE_BYTES,
    ) -> None:
        self._encode = encode_fn
        self._cuts = split_table.T.ravel()
        self._cache_bytes = cache_bytes
        self._cache: list[tuple[pa.Array, pa.Array]] = []

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Null text is treated as empty."""
        data, text_offsets = flatten_text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[
            np.ndarray(len(data[1:]), "<u2", data, strides=(1,))
        ]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        segments = to_binary_array(data, boundaries).dictionary_encode()
        packed, offsets = flatten_text_bytes(
            self._packed_ids(segments.dictionary).take(segments.indices)
        )
        return (
            packed.view(np.int32),
            offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def _packed_ids(self, segments: pa.Array) -> pa.Array:
        """Return each segment's ids as bytes, encoding only cache misses. Segments must be distinct."""
        if (
            sum(keys.nbytes + ids.nbytes for keys, ids in self._cache)
            > self._cache_bytes
        ):
            self._cache = []
        cached_segments = pa.chunked_array(
            [keys for keys, _ in self._cache], segments.type
        )
        segment_indices = (
            pc.index_in(cached_segments, segments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(segments), -1)
        hits = np.flatnonzero(segment_indices >= 0)
        cache_indices[segment_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(cached_segments) + np.arange(len(misses))
        new_segments = segments.take(misses)
        id_lists = self._encode(new_segments.cast(pa.large_string()))
        packed = to_binary_array(
            id_lists.values.to_numpy(), 4 * np.int64(id_lists.offsets)
        )
        self._cache.append((new_segments, packed))
        return pa.concat_arrays([ids for _, ids in self._cache]).take(cache_indices)
