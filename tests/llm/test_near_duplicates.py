"""Test the Hamming-distance join against an all-pairs comparison on synthetic texts."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from boursework.llm import queries
from boursework.llm.corpus import DOCUMENTS
from boursework.llm.minhash import MultiIndex
from boursework.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from boursework.operators.common import joins
from tests.helpers import make_df, records_of, collect_sorted_rows
from tests.llm.samples import (
    make_documents_df,
    lowercase_ascii,
    generate_prose,
    collect_records,
    spaced_words,
    with_edge_case_rows,
)


def find_duplicates_brute_force(rows, shingle_size):
    shingle_sets = []
    for _, text in rows:
        words = spaced_words(lowercase_ascii(text))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    inverted_index = defaultdict(list)
    for row_index, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(row_index)
    groups = [{row_index} for row_index in range(len(rows))]
    overlap_counts = Counter(
        pair
        for row_indices in inverted_index.values()
        for pair in combinations(row_indices, 2)
    )
    for (a, b), overlap in overlap_counts.items():
        if (
            100 * overlap
            >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            and b not in groups[a]
        ):
            for row_index in (merged := groups[a] | groups[b]):
                groups[row_index] = merged
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        canonical_id = min(
            (rows[n][0] for n in group if rows[n][0] is not None), default=None
        )
        yield doc_id, len(shingles), canonical_id, doc_id == canonical_id


def mutate_text(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["x", "y", ""])
    return " ".join(words)


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(4, 16, 1, 2), MultiIndex(5, 3, 8, 0)]
)
def test_signatures_within_max_distance_share_join_key(spark, index):
    rng, rows = random.Random(0), []
    for pair_id in range(40):
        # Worst case: spread the mismatches so that at most one chunk is within its error tolerance.
        signature_a = [
            rng.getrandbits(index.symbols * index.bits) for _ in range(index.chunks)
        ]
        signature_b = list(signature_a)
        matching_chunk = rng.randrange(index.chunks) if pair_id % 2 else None
        for chunk in range(index.chunks):
            for position in rng.sample(
                range(index.symbols), index.errors + (chunk != matching_chunk)
            ):
                signature_b[chunk] ^= (
                    rng.randrange(1, 1 << index.bits) << index.bits * position
                )
        distance = index.max_distance + (matching_chunk is None)
        assert (
            index.distances(np.array(signature_a), np.array([signature_b])) == distance
        )
        rows.append((pair_id, distance, signature_a, signature_b))
    pairs_df = make_df(
        spark, "pair int, distance int, a array<bigint>, b array<bigint>", rows
    )
    assert pairs_df.filter(index.distance("a", "b") != pairs_df["distance"]).isEmpty()
    left_df, right_df = (
        index.keys(pairs_df.selectExpr("pair", f"{side} AS signature")) for side in "ab"
    )
    assert {row["pair"] for row in collect_records(left_df.intersect(right_df))} == set(
        range(1, 40, 2)
    )


def test_finds_all_duplicates_in_sparse_clusters_chains_and_shared_passages(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(0)
    texts = [
        mutate_text(generate_prose(n % 2, 150), rng.randint(2, 5), rng)
        for n in range(200)
    ]
    for _ in range(40):
        texts.append(mutate_text(texts[-1], 3, rng))
    texts += [
        f"{generate_prose('passage', 100)} {generate_prose(n, rng.randint(5, 60))}"
        for n in range(2, 60)
    ]
    texts += [
        generate_prose("long", 60_000),
        mutate_text(generate_prose("long", 60_000), 500, rng),
    ]
    unique_words = [f"w{n}" for n in range(103)]
    texts += [
        " ".join(words)
        for words in (unique_words, unique_words[:83], unique_words[21:], ["ONE"])
    ]
    rng.shuffle(texts)
    rows = with_edge_case_rows(texts)
    config = SimilarityConfig(shingle_words=4, tile_shingles=20_000)
    result_df = find_near_duplicates(
        make_documents_df(spark, rows, "node label digest"), config
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        find_duplicates_brute_force(rows, 4)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_prose(1, 200)
    rows = [
        (5, text),
        (3, text.upper()),
        (3, text),
        (None, f"{text} end"),
        (8, None),
        (8, None),
    ]
    rows += [
        (9, None),
        (None, generate_prose(2, 50)),
        *((n, text) for n in range(10, 3_000)),
    ]
    docs_df = make_documents_df(spark, rows, "wins kept")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        row["doc_id"] for row in collect_records(deduplicated_df)
    ) == Counter([3, 8, 9, None])


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, small_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in records_of(small_dir, DOCUMENTS)]
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, small_dir)
    ) == collect_sorted_rows(find_duplicates_brute_force(rows, 4))
