"""Test suffix-array matching against a brute-force reference on synthetic texts."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boursework.llm import queries
from boursework.llm.corpus import BENCHMARK, DOCUMENTS
from boursework.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    get_longest_matches,
)
from boursework.llm.suffix_array import SuffixArray
from tests.helpers import make_df, records_of, collect_sorted_rows
from tests.llm.samples import (
    alphanumeric_words,
    make_documents_df,
    generate_prose,
    collect_records,
    with_edge_case_rows,
)

BENCHMARK_ITEMS = [
    (1, generate_prose("a", 30)),
    (1, generate_prose("a", 30)),
    (10, generate_prose("a", 12)),
    (2, "two, words!"),
    (3, "la " * 15),
    (None, generate_prose("b", 11)),
    (4, None),
    (5, "?!"),
    (6, generate_prose("c", 2_000)),
]


def build_ngram_index(items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = alphanumeric_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    return ngram_index


def compute_overlap(text, ngram_index):
    words = alphanumeric_words(text)
    matched_positions = set()
    item_ids = set()
    for size in set(map(len, ngram_index)):
        for start in range(len(words) - size + 1):
            if matched_ids := ngram_index.get(tuple(words[start : start + size])):
                matched_positions.update(range(start, start + size))
                item_ids |= matched_ids
    return len(words), len(matched_positions), sorted(item_ids - {None})


@given(
    st.lists(st.integers(0, 3), max_size=150),
    st.lists(st.sampled_from([-1, 1, 1, 2, 3])),
)
@settings(deadline=None)
def test_suffix_array_is_sorted_and_finds_all_maximal_matches(shard, query):
    shard, query = [*shard, *shard, 0], [*query, -1]
    suffix_array = SuffixArray(np.array(shard), len(shard))
    assert suffix_array.order.tolist() == sorted(
        range(len(shard)), key=lambda start: shard[start:]
    )
    expected = [
        (i, j, next(n for n in range(len(query)) if query[i + n] != shard[j + n]))
        for i in range(len(query))
        for j in range(len(shard))
        if query[i - 1] != shard[j - 1]
    ]
    match_batches = suffix_array.maximal_matches(
        np.array(query), np.full(len(query), 2)
    )
    rows = sorted(tuple(row) for batch in match_batches for row in batch.tolist())
    assert rows == [row for row in expected if row[2] >= 2]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 200, "benchmark_bytes": 8_000}])
def test_handles_edge_cases_in_single_and_multiple_passes(spark, sizes):
    rows = with_edge_case_rows(
        [
            f"{generate_prose(1, 20)} {generate_prose('a', 30).upper()} and {generate_prose('a', 10)}",
            generate_prose("a", 9),
            "la " * 400,
            f"{generate_prose(2, 100_000)} {generate_prose('b', 11)}",
            f"{generate_prose('c', 2_000)} two words",
        ]
    )
    docs_df = make_documents_df(spark, rows, "matches n_hit item_id")
    results = collect_records(
        find_contamination(docs_df, make_df(spark, BENCHMARK, BENCHMARK_ITEMS), **sizes)
    )
    assert Counter((row["doc_id"], row["text"]) for row in results) == Counter(rows)
    ngram_index = build_ngram_index(BENCHMARK_ITEMS)
    for row in results:
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == compute_overlap(
            row["text"], ngram_index
        )
        assert row["contaminated"] == (row["n_hit"] > 0)
        assert len({tuple(match.values()) for match in row["matches"]}) == len(
            row["matches"]
        )


def test_locates_longest_matches_within_document_boundaries(spark):
    words = generate_prose("a", 30).split()
    spans = {7: words[3:18], 5: ["x", *words[10:25]], 1: words[20:25], 2: words[25:]}
    docs_df = make_documents_df(
        spark,
        [(doc_id, " ".join(span)) for doc_id, span in spans.items()],
        "contaminated",
    )
    docs_df = docs_df.coalesce(1).sortWithinPartitions("doc_id")
    benchmark_df = make_df(spark, BENCHMARK, BENCHMARK_ITEMS[:1])
    assert collect_sorted_rows(
        get_longest_matches(find_contamination(docs_df, benchmark_df))
    ) == [(1, 2, 15, 5, 1, 10)]
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_sorted_rows(docs_df.filter("doc_id < 3"))


def test_handles_empty_inputs(spark):
    docs_df = make_documents_df(spark, [(1, "two words")])
    benchmark_df = make_df(spark, BENCHMARK, BENCHMARK_ITEMS)
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 1
    assert find_contamination(docs_df.limit(0), benchmark_df).count() == 0


def test_query_matches_brute_force(spark, small_dir):
    ngram_index = build_ngram_index(
        item.values() for item in records_of(small_dir, BENCHMARK)
    )
    expected = []
    for doc in records_of(small_dir, DOCUMENTS):
        n_words, n_matched, item_ids = compute_overlap(doc["text"], ngram_index)
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (doc["doc_id"], n_words, n_matched, len(item_ids), digest, n_matched > 0)
        )
    assert any(row[-1] for row in expected)
    result_df = queries.benchmark_overlap(spark, small_dir).drop("longest_match")
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected)
