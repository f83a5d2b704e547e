"""NumPy helpers for ragged arrays stored as flat values plus row offsets.

The values of row ``i`` are ``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa

_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = lengths_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def count_per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per row, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of ``texts``, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of 64-bit integers, optimized for uniformly distributed values.

    Presorting with each index packed into its value's low bits leaves the input nearly sorted.
    """
    index_mask = (1 << len(hashes).bit_length()) - 1
    approx_order = hashes & ~index_mask
    approx_order |= np.arange(len(hashes))
    approx_order.sort()
    approx_order &= index_mask
    return approx_order.take(np.argsort(hashes.take(approx_order), kind="stable"))


def fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``values % divisor`` using floor division, which is several times faster in NumPy."""
    return values - values // divisor * divisor


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def xxhash64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers using XXH64 with seed 42, matching Spark's ``xxhash64``."""
    prime1, prime2, prime3, prime4, prime5 = _XXH64_PRIMES
    state = values.view(np.uint64) * prime2
    scratch = np.empty_like(state)

    def rotate_left(bits: int) -> np.ndarray:
        np.right_shift(state, 64 - bits, out=scratch)
        return np.bitwise_or(np.left_shift(state, bits, out=state), scratch, out=state)

    np.multiply(rotate_left(31), prime1, out=state)
    state ^= 42 + prime5 + 8
    np.multiply(rotate_left(27), prime1, out=state)
    state += prime4
    for shift, prime in ((33, prime2), (29, prime3)):
        state ^= np.right_shift(state, shift, out=scratch)
        state *= prime
    state ^= np.right_shift(state, 32, out=scratch)
    return state.view(np.int64)
