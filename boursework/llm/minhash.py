"""Word shingling, b-bit MinHash signatures, and multi-index hashing over those signatures.

The index is from Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boursework.llm.arrays import mix64
from boursework.llm.words import WHITESPACE, Words

_SHINGLE_BATCH_SIZE = 1024


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles.

    A text with fewer words yields a single shingle, and a text with no words yields none.
    """
    words = Words(texts, WHITESPACE)
    window_hashes = words.window_hashes(shingle_size).view(np.int64)

    def get_distinct_hashes(start: int, end: int) -> np.ndarray:
        hashes = np.sort(
            window_hashes[start : max(end - shingle_size + 1, min(start + 1, end))]
        )
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])

    return [get_distinct_hashes(*bounds) for bounds in pairwise(words.offsets.tolist())]


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing scheme for Hamming search over b-bit MinHash signatures.

    A signature has ``chunks`` integers, each packing ``symbols`` MinHash values truncated to
    ``bits`` bits. The Hamming distance is the number of differing symbols. If it is at most
    ``max_distance``, then by the pigeonhole principle some chunk has at most ``errors`` mismatches.
    Each chunk is indexed once for every way of masking out that many symbols, so two such
    signatures always share a key.

    With the defaults, sets with a Jaccard similarity of exactly 0.8 have a mean distance of 38 out
    of 192. Fewer than one such pair in 100,000 exceeds 63, falling to one in a billion at 0.85.
    """

    chunks: int = 32
    symbols: int = 6
    bits: int = 10
    errors: int = 1

    def __post_init__(self) -> None:
        if (
            self.chunks < 1
            or not 0 <= self.errors < self.symbols <= self.symbols * self.bits < 64
        ):
            raise ValueError(
                "a chunk must fit 63 bits and have more symbols than errors"
            )

    @property
    def max_distance(self) -> int:
        """The largest Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.errors + 1) - 1

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute the signature of each shingle set, as one row of packed chunks per set."""
        num_hashes = self.chunks * self.symbols
        # Shingle hashes are already random, so multiplying by an odd number is a good permutation.
        multipliers = (
            mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32)[
                :, None
            ]
            | 1
        )
        min_hashes = np.full(
            (len(shingle_sets), num_hashes), np.iinfo(np.uint32).max, np.uint32
        )
        for min_hash_row, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                batch = (
                    shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32) | 1
                )
                np.minimum(
                    min_hash_row, (multipliers * batch).min(axis=1), out=min_hash_row
                )
        symbols = (mix64(min_hashes.astype(np.uint64)) >> 64 - self.bits).view(np.int64)
        shifts = self.bits * np.arange(self.symbols)
        return (symbols.reshape(-1, self.chunks, self.symbols) << shifts).sum(axis=2)

    def keys(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per index ``key``, dropping its ``signature``."""
        symbol_mask = (1 << self.bits) - 1
        masked_positions = combinations(range(self.symbols), self.errors)
        masks = [
            ~sum(symbol_mask << self.bits * pos for pos in positions)
            for positions in masked_positions
        ]
        chunked = df.select("*", F.posexplode("signature").alias("chunk", "value"))
        masked = chunked.withColumn("mask", F.explode(F.lit(np.array(masks, np.int64))))
        key = F.xxhash64("chunk", "mask", F.col("value").bitwiseAND(F.col("mask")))
        return masked.withColumn("key", key).drop("signature", "chunk", "mask", "value")

    def distance(self, left_col: str, right_col: str) -> Column:
        """Return the Hamming distance between two signature columns."""
        low_mask, high_mask = self._symbol_masks()

        def count_mismatches(left: Column, right: Column) -> Column:
            diff = left.bitwiseXOR(right)
            return F.bit_count(
                (diff.bitwiseAND(low_mask) + low_mask)
                .bitwiseOR(diff)
                .bitwiseAND(high_mask)
            )

        return F.aggregate(
            F.zip_with(left_col, right_col, count_mismatches),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    def distances(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the Hamming distance from ``signature`` to each candidate signature."""
        (low_mask, high_mask), diff = self._symbol_masks(), signature ^ candidates
        return np.bitwise_count(((diff & low_mask) + low_mask | diff) & high_mask).sum(
            axis=1
        )

    def _symbol_masks(self) -> tuple[int, int]:
        """Return bitmasks for the low bits and the high bit of every symbol.

        Adding the low mask carries any difference in a symbol's low bits into its high bit.
        """
        lsb_mask = sum(1 << self.bits * pos for pos in range(self.symbols))
        high_mask = lsb_mask << self.bits - 1
        return high_mask - lsb_mask, high_mask
