"""Split a batch of texts into words without allocating a Python object per word."""

import numpy as np
import pyarrow as pa
import xxhash

from boursework.llm.arrays import (
    to_binary_array,
    flatten_text_bytes,
    mix64,
    lengths_to_offsets,
)

# Separators for the two definitions of a word. Both are ASCII-only, so other scripts stay intact.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_SPACE = ord(" ")
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Words up to this size use vectorized hashing, 8 bytes at a time; longer ones are hashed in a loop.
_SHORT_WORD_BYTES = 32


class Words:
    """The words in a batch of texts, in order. Text ``i`` has words ``offsets[i]:offsets[i + 1]``.

    A null text has no words. With ``fold_case``, ASCII letters are lowercased.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes, fold_case: bool = True
    ) -> None:
        table = bytes.maketrans(separators, b" " * len(separators))
        data, text_offsets = flatten_text_bytes(texts)
        delimited = np.insert(data, text_offsets, _SPACE).tobytes()
        delimited = delimited.translate(table.lower() if fold_case else table)
        in_word = np.frombuffer(delimited, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])

        self._spaced = delimited
        self._starts = boundaries[0::2] + 1
        self._lengths = boundaries[1::2] - boundaries[0::2]
        self.offsets = np.searchsorted(
            self._starts, text_offsets + np.arange(len(text_offsets))
        )
        self.counts = np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def array(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return to_binary_array(
            self._spaced.translate(None, b" "), lengths_to_offsets(self._lengths)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, stable across batches."""
        starts, lengths = self._starts, self._lengths
        uint64_view = np.ndarray(
            len(self._spaced), "<u8", self._spaced + bytes(8), strides=(1,)
        )
        prefixes = uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        hashes = mix64(prefixes + lengths.view(np.uint64) * _GOLDEN_RATIO)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunks = uint64_view[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                remaining, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining > 8]
        for index, start, length in zip(
            pending, starts[pending].tolist(), lengths[pending].tolist()
        ):
            hashes[index] = xxhash.xxh3_64_intdigest(
                self._spaced[start : start + length]
            )
        return hashes

    def starts_window(self, size: int) -> np.ndarray:
        """Return a mask of the words that start an n-gram of ``size`` words within their text."""
        mask = np.ones(len(self._starts), bool)
        for from_end in range(1, size):
            mask[self.offsets[1:][self.counts >= from_end] - from_end] = False
        return mask

    def window_hashes(self, size: int) -> np.ndarray:
        """Hash the ``size``-word n-gram starting at each word, truncated at the end of its text."""
        word_hashes = self.hashes()
        ngram_hashes = word_hashes.copy()
        for step in range(1, size):
            combined = combine_hashes(ngram_hashes[:-step], word_hashes[step:])
            np.copyto(
                ngram_hashes[:-step],
                combined,
                where=self.starts_window(step + 1)[:-step],
            )
        return ngram_hashes


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit hashes element-wise. The result is order-sensitive."""
    return mix64(first.view(np.uint64) * _GOLDEN_RATIO + second.view(np.uint64))
