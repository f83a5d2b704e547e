"""An adaptive range coder for one block of token ids.

The probability of an id mixes three predictions: its frequency so far (order 0), the id that
usually follows the previous one (order 1), and the id that usually follows the previous two
(order 2). The mixing weights depend on the confidence of the two contexts and are learned from
their hit rates. Blocks share no state and all arithmetic is on integers, so decoding is
deterministic across machines.

To vectorise with NumPy, a block is split into lanes that are coded in lockstep. Each lane has its
own range coder, and all lanes share the model.
"""

import struct
import zlib

import numpy as np

from boursework.llm.arrays import lengths_to_offsets, concat_ranges

MAX_TOKEN_ID = (1 << 22) - 1

_IDS_PER_LANE = 400
_WEIGHT_BITS = 8
_ORDER_2_BITS = 17
_WORD_RANGE = 1 << 32

# A context entry packs the confidence into these low bits and the predicted symbol above them.
_CONFIDENCE_BITS = 4
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_NUM_STATES = 2 << 2 * _CONFIDENCE_BITS

# Id count, alphabet size, and byte size of the compressed table of distinct ids and lane lengths.
_HEADER_FORMAT = "<QII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


def compress(ids: np.ndarray) -> bytes:
    """Compress a block of token ids between 0 and ``MAX_TOKEN_ID``."""
    if not len(ids):
        return struct.pack(_HEADER_FORMAT, 0, 0, 0)
    if ids.min() < 0 or ids.max() > MAX_TOKEN_ID:
        raise ValueError(f"ids must lie between 0 and {MAX_TOKEN_ID}")
    is_used = np.zeros(ids.max() + 1, bool)
    is_used[ids] = True
    alphabet = np.flatnonzero(is_used)
    lanes, steps = _shape(len(ids))
    symbols = np.zeros(lanes * steps, np.int32)
    symbols[: len(ids)] = (np.cumsum(is_used, dtype=np.int32) - 1)[ids]

    words, lengths = _encode(
        symbols.reshape(lanes, steps).T.copy(), _ProbabilityModel(len(alphabet), lanes)
    )
    table = zlib.compress(
        np.append(np.diff(alphabet, prepend=0), lengths).astype("<u4")
    )
    header = struct.pack(_HEADER_FORMAT, len(ids), len(alphabet), len(table))
    return header + table + words.astype("<u4").tobytes()


def decompress(data: bytes) -> np.ndarray:
    """Decode the output of ``compress`` into little-endian 32-bit token ids."""
    num_ids, alphabet_size, table_bytes = struct.unpack_from(_HEADER_FORMAT, data)
    if not num_ids:
        return np.empty(0, "<i4")
    body_offset = _HEADER_BYTES + table_bytes
    table = np.frombuffer(zlib.decompress(data[_HEADER_BYTES:body_offset]), "<u4")
    alphabet = np.cumsum(table[:alphabet_size]).astype("<i4")
    starts = lengths_to_offsets(table[alphabet_size:])
    lanes, steps = _shape(num_ids)
    words = np.frombuffer(data, "<u4", offset=body_offset)
    return alphabet[
        _decode_symbols(
            words, starts[:-1], steps, _ProbabilityModel(alphabet_size, lanes)
        ).T.ravel()[:num_ids]
    ]


def _shape(num_ids: int) -> tuple[int, int]:
    lanes = -(-num_ids // _IDS_PER_LANE)
    return lanes, -(-num_ids // lanes)


class _ContextPredictor:
    """Tracks a predicted symbol and its confidence per context, using a running majority vote."""

    def __init__(self, size: int) -> None:
        self._entries = np.zeros(size, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        self._contexts, self._found = contexts, self._entries.take(contexts)
        self.guess, self.confidence = (
            self._found >> _CONFIDENCE_BITS,
            self._found & _MAX_CONFIDENCE,
        )

    def learn(self, symbols: np.ndarray) -> np.ndarray:
        """Update the votes and return the hit mask. If lanes share a context, the last write wins."""
        is_hit = self.guess == symbols
        is_miss = ~is_hit
        increment = is_hit & (self.confidence < _MAX_CONFIDENCE)
        updated = self._found + (increment.view(np.int8) - is_miss.view(np.int8))
        is_evicted = is_miss & (self.confidence <= 1)
        self._entries[self._contexts] = updated + is_evicted * (
            (symbols << _CONFIDENCE_BITS | 1) - updated
        )
        return is_hit


class _ProbabilityModel:
    """Models each lane's next-symbol distribution as frequencies that sum to ``2 ** bits``."""

    def __init__(self, size: int, lanes: int) -> None:
        self._base_bits = max(16, size.bit_length() + 1)
        self.bits = self._base_bits + _WEIGHT_BITS
        self._counts = np.ones(size, np.int64)
        self._first = _ContextPredictor(size)
        self._second = _ContextPredictor(1 << _ORDER_2_BITS)
        # Per-state counts of which predictor was correct: neither, order 1 only, order 2 only, or
        # both. As a prior for unseen states, each vote counts as one observation.
        votes_2, votes_1, agree = np.indices(
            (_MAX_CONFIDENCE + 1, _MAX_CONFIDENCE + 1, 2)
        ).reshape(3, -1)
        self._outcomes = np.stack(
            [0 * agree, votes_1 * (1 - agree), votes_2, votes_1 * agree], 1
        )
        self._steps = 0
        self._previous = np.zeros(lanes, np.uint32)
        self._rescale_counts()
        self._reweigh()
        self._predict(np.zeros(lanes, np.int32))

    def interval(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's exclusive cumulative frequency and its own frequency."""
        indices = symbols.astype(np.intp)
        pred_1 = self._first.guess
        pred_2 = self._second.guess
        cum_freq = self._weight * self._below.take(indices)
        cum_freq += self._mass_1 * (pred_1 < symbols) + self._mass_2 * (
            pred_2 < symbols
        )
        freq = self._weight * self._own.take(indices)
        freq += self._mass_1 * (pred_1 == symbols) + self._mass_2 * (pred_2 == symbols)
        return cum_freq.astype(np.uint64), freq.astype(np.uint64)

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Map points to symbols: subtract both predictions' mass, then use the order-0 table."""
        pred_1 = self._first.guess
        pred_2 = self._second.guess
        start_1 = self._weight * self._below.take(pred_1) + self._mass_2 * (
            pred_2 < pred_1
        )
        start_2 = self._weight * self._below.take(pred_2) + self._mass_1 * (
            pred_1 <= pred_2
        )
        mass_below_1 = np.minimum(np.maximum(points, start_1) - start_1, self._mass_1)
        mass_below_2 = np.minimum(np.maximum(points, start_2) - start_2, self._mass_2)
        if self._owner is None:
            self._owner = np.repeat(
                np.arange(len(self._own), dtype=np.int32), self._own
            )
        return self._owner.take((points - mass_below_1 - mass_below_2) // self._weight)

    def learn(self, symbols: np.ndarray) -> None:
        """Update the model with each lane's symbol and predict the next."""
        outcomes = (
            self._state * 2 + self._second.learn(symbols)
        ) * 2 + self._first.learn(symbols)
        self._outcomes += np.bincount(outcomes, minlength=4 * _NUM_STATES).reshape(
            -1, 4
        )
        self._reweigh()
        np.add.at(self._counts, symbols, 1)
        self._steps += 1
        # Frequencies converge, so only rebuild their table once the step count has grown by a third.
        if 3 * self._steps >= 4 * self._rescaled_at:
            self._rescale_counts()
        self._predict(symbols)

    def _rescale_counts(self) -> None:
        total = 1 << self._base_bits
        freq = self._counts * (total - len(self._counts)) // self._counts.sum() + 1
        freq[freq.argmax()] += total - freq.sum()
        self._own, self._below = freq.astype(np.int32), (freq.cumsum() - freq).astype(
            np.int32
        )
        self._owner, self._rescaled_at = None, self._steps

    def _reweigh(self) -> None:
        neither, only_1, only_2, both = self._outcomes.T
        hits = np.array([only_1, only_2 + both]) << _WEIGHT_BITS
        self._weights = (hits // (neither + only_1 + only_2 + both + 2)).astype(
            np.int32
        )

    def _predict(self, symbols: np.ndarray) -> None:
        order_1 = self._first
        order_2 = self._second
        unsigned = symbols.view(np.uint32)
        context_hash = (
            self._previous * 0x9E3779B1 + unsigned
        ) * 0x85EBCA77 >> 32 - _ORDER_2_BITS
        order_1.look_up(symbols.astype(np.intp))
        order_2.look_up(context_hash.astype(np.intp))
        confidences = order_2.confidence << _CONFIDENCE_BITS | order_1.confidence
        self._state, self._previous = (
            confidences * 2 + (order_1.guess == order_2.guess),
            unsigned,
        )
        weights = self._weights.take(self._state, axis=1)
        self._weight = (1 << _WEIGHT_BITS) - weights[0] - weights[1]
        self._mass_1, self._mass_2 = weights << self._base_bits


def _encode(
    symbols: np.ndarray, model: _ProbabilityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded 32-bit words, concatenated by lane, and each lane's word count."""
    steps, lanes = symbols.shape
    words = np.empty(lanes * (steps + 2), np.uint32)
    lane_starts = np.arange(lanes) * (steps + 2)
    low = np.zeros(lanes, np.uint64)
    width = np.full(lanes, _WORD_RANGE * _WORD_RANGE - 1, np.uint64)
    cursor, carries = lane_starts.copy(), []

    def add_to_low(amount: np.ndarray) -> None:
        np.add(low, amount, out=low)
        carries.append(cursor[(low < amount).nonzero()] - 1)

    def emit_words(lane_indices: np.ndarray) -> None:
        pos = cursor[lane_indices]
        lane_low = low[lane_indices]
        words[pos], low[lane_indices], cursor[lane_indices] = (
            lane_low >> 32,
            lane_low << 32,
            pos + 1,
        )

    for row in symbols:
        cum_freq, freq = model.interval(row)
        width >>= model.bits
        add_to_low(cum_freq * width)
        width *= freq
        emit_words(narrow_lanes := np.flatnonzero(width < _WORD_RANGE))
        width[narrow_lanes] <<= 32
        model.learn(row)

    # Flush. If width >= 2 * _WORD_RANGE, one word identifies a value in range whatever follows it.
    narrow_lanes = width < 2 * _WORD_RANGE
    add_to_low(~narrow_lanes * np.uint64(_WORD_RANGE - 1))
    emit_words(np.arange(lanes))
    emit_words(np.flatnonzero(narrow_lanes))

    # Each word receives at most one carry, which propagates to the previous word on overflow.
    carry_indices = np.concatenate(carries)
    while len(carry_indices):
        words[carry_indices] += 1
        carry_indices = carry_indices[words[carry_indices] == 0] - 1
    lengths = cursor - lane_starts
    return words[concat_ranges(lane_starts, lengths)], lengths


def _decode_symbols(
    words: np.ndarray, starts: np.ndarray, steps: int, model: _ProbabilityModel
) -> np.ndarray:
    symbols = np.empty((steps, len(starts)), np.int32)
    code = words[starts].astype(np.uint64) << 32 | words.take(starts + 1, mode="clip")
    width = np.full(len(starts), _WORD_RANGE * _WORD_RANGE - 1, np.uint64)
    cursor = starts + 2
    for step in range(steps):
        width >>= model.bits
        symbols[step] = row = model.symbols_at((code // width).astype(np.int32))
        cum_freq, freq = model.interval(row)
        code -= cum_freq * width
        width *= freq
        narrow_lanes = np.flatnonzero(width < _WORD_RANGE)
        pos = cursor[narrow_lanes]
        code[narrow_lanes], cursor[narrow_lanes] = (
            code[narrow_lanes] << 32 | words.take(pos, mode="clip"),
            pos + 1,
        )
        width[narrow_lanes] <<= 32
        model.learn(row)
    return symbols
