"""A suffix array over one shard of word ids, with vectorised search for many suffixes at once."""

from collections.abc import Iterator

import numpy as np

from boursework.llm.arrays import concat_ranges


class SuffixArray:
    """The suffixes of ``symbols``, sorted by at least their first ``depth`` symbols.

    Symbols must be non-negative and end with a separator that never appears in a query.
    """

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        self.symbols = symbols
        self.order = _sort_suffixes(symbols, depth)

    def maximal_matches(
        self, query: np.ndarray, min_lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of maximal exact matches as (query position, shard position, length) rows.

        A negative query symbol matches nothing, and the query must end in one. A match from query
        position ``i`` is reported if it has at least ``min_lengths[i]`` symbols.

        Each query suffix narrows its suffix array range by one symbol per step. Shard suffixes
        that leave the range at a given step match exactly up to that length.
        """
        prev_symbols = self.symbols[self.order - 1]
        run_ids = np.cumsum(np.diff(prev_symbols, prepend=-1) != 0)
        query_pos = np.flatnonzero(query >= 0)
        low = np.zeros_like(query_pos)
        high = np.full_like(query_pos, len(self.order))
        length = 0
        while len(query_pos):
            next_low = self._lower_bound(low, high, length, query[query_pos + length])
            next_high = self._lower_bound(
                next_low, high, length, query[query_pos + length] + 1
            )
            meets_min_length = min_lengths[query_pos] <= length
            for start, end in ((low, next_low), (next_high, high)):
                sizes = (end - start) * meets_min_length
                if sizes.any():
                    indices = concat_ranges(start, sizes)
                    query_starts = np.repeat(query_pos, sizes)
                    matches = np.stack(
                        [
                            query_starts,
                            self.order[indices],
                            np.full_like(indices, length),
                        ],
                        1,
                    )
                    yield matches[prev_symbols[indices] != query[query_starts - 1]]
            query_pos, low, high = (
                values[next_low < next_high]
                for values in (query_pos, next_low, next_high)
            )
            # Prune ranges where every match extends left: the longer query suffix reports those.
            has_left_maximal = (run_ids[low] != run_ids[high - 1]) | (
                prev_symbols[low] != query[query_pos - 1]
            )
            query_pos, low, high, length = (
                query_pos[has_left_maximal],
                low[has_left_maximal],
                high[has_left_maximal],
                length + 1,
            )

    def _lower_bound(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose symbol at ``depth`` is >= its target."""
        while (is_active := low < high).any():
            mid = (low + high) >> 1
            mid_symbols = self.symbols.take(
                self.order.take(mid, mode="clip") + depth, mode="clip"
            )
            below_target = is_active & (mid_symbols < targets)
            low = np.where(below_target, mid + 1, low)
            high = np.where(below_target, high, mid)
        return low


def _sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties (Larsson and Sadakane, 2007)."""
    count = len(symbols)
    symbol_bits = int(symbols.max() + 1).bit_length()
    prefix_length = min(63 // symbol_bits, count)
    keys = np.zeros(count, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: count - offset] |= symbols[offset:] + 1

    order = np.arange(count)
    unsorted_indices = np.arange(count)
    rank = np.zeros(count + 1, np.int64)
    while True:
        key_order = np.argsort(keys)
        order[unsorted_indices] = suffixes = order[unsorted_indices[key_order]]
        is_group_start = np.diff(keys[key_order], prepend=-1, append=-1) != 0
        rank[suffixes] = (
            np.maximum.accumulate(unsorted_indices * is_group_start[:-1]) + 1
        )
        unsorted_indices = unsorted_indices[~(is_group_start[:-1] & is_group_start[1:])]
        if prefix_length >= depth or not len(unsorted_indices):
            return order
        tied_suffixes = order[unsorted_indices]
        keys = rank[tied_suffixes] * (count + 1) + rank.take(
            tied_suffixes + prefix_length, mode="clip"
        )
        prefix_length *= 2
