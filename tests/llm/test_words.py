"""Test the vectorised word splitter against a regex reference implementation."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from boursework.llm.tasks import chunks
from boursework.llm.words import NON_ALPHANUMERIC, WHITESPACE, Words
from tests.llm.samples import EDGE_CASE_TEXTS, alphanumeric_words, spaced_words

TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_TEXTS) | st.text("aB \n\x00.é") | st.text(), max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_whitespace_and_alphanumeric_tokenization_match_regex(texts):
    batch = pa.array(["skipped", *texts], pa.string())[1:]
    for words, reference_split in (
        (Words(batch, WHITESPACE, fold_case=False), spaced_words),
        (Words(batch, NON_ALPHANUMERIC), alphanumeric_words),
    ):
        expected = [word.encode() for text in texts for word in reference_split(text)]
        assert words.array().to_pylist() == expected
        assert words.counts.tolist() == [len(reference_split(text)) for text in texts]
        hashes = words.hashes().tolist()
        assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_word_hash_depends_on_every_byte():
    variants = [
        "a" * position + "b" + "a" * (size - position)
        for size in range(80)
        for position in range(size)
    ]
    assert len(set(Words(pa.array(variants), WHITESPACE).hashes())) == len(variants)


def test_chunks_cover_batch_without_splitting_texts():
    batch = pa.array(["a" * 500, None, "b", "c" * 90, "d"])
    assert [len(batch[chunk]) for chunk in chunks(batch, 100)] == [1, 3, 1]
    assert chunks(batch[:0]) == []
