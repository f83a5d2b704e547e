"""Test the flat-array helpers and packed buckets against simple reference results."""

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from boursework.llm.arrays import argsort_hashes, xxhash64
from boursework.llm.hash_buckets import PackedSchema

NUMBERS = st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(-4, 4))


@given(NUMBERS)
@settings(deadline=None)
def test_argsort_hashes_is_exact_when_only_low_bits_differ(numbers):
    expected = sorted(range(len(numbers)), key=numbers.__getitem__)
    assert argsort_hashes(np.array(numbers, np.int64)).tolist() == expected


@given(NUMBERS)
@settings(deadline=None)
def test_xxhash64_matches_library_without_mutating_input(numbers):
    values = np.array(numbers, np.int64)
    expected = [xxhash.xxh64_intdigest(value.tobytes(), 42) for value in values]
    assert xxhash64(values).view(np.uint64).tolist() == expected
    assert values.tolist() == numbers


def test_combined_packed_schema_round_trips_both_tables():
    schema_a = PackedSchema(a="<i8")
    schema_b = PackedSchema(b="<i4")
    combined = schema_a | schema_b
    values_a = np.arange(10)
    values_b = np.arange(3)
    batches = [
        combined.pack((values_a, {"a": values_a}), 4),
        combined.pack((values_b, {"b": values_b}), 4),
    ]
    packed = pa.Table.from_batches(batches)
    assert sorted(schema_a.unpack(packed)["a"]) == list(values_a)
    assert sorted(schema_b.unpack(packed)["b"]) == list(values_b)
