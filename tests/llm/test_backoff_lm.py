"""Test the relational backoff scores against a recursive reference implementation and SQL."""

import math
from collections import Counter

import pytest

from boursework.llm import backoff_lm, queries
from tests.helpers import collect_sorted_rows, run_sql, measure_shuffle_bytes
from tests.llm.samples import (
    alphanumeric_words,
    make_documents_df,
    generate_prose,
    with_edge_case_rows,
)


def compute_reference_scores(training_rows, rows, order, own):
    counts = Counter()
    for _, text in training_rows:
        words = alphanumeric_words(text)
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(zip(*(words[offset:] for offset in range(n))))

    def score(ngram):
        if not ngram:
            return 1 / max(counts[()] - own, 1)
        if counts[ngram] > own:
            return (counts[ngram] - own) / (counts[ngram[:-1]] - own)
        return 0.4 * score(ngram[1:])

    for doc_id, text in rows:
        words = tuple(alphanumeric_words(text))
        ngrams = (words[max(0, end - order) : end] for end in range(1, len(words) + 1))
        log_score = sum(math.log10(score(ngram)) for ngram in ngrams)
        yield doc_id, len(words), log_score, (
            10 ** (-log_score / len(words)) if words else None
        )


def assert_close(actual, expected):
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert list(actual_row) == [
            pytest.approx(x, rel=1e-6) if type(x) is float else x for x in expected_row
        ]


def test_leave_one_out_scores_match_reference_with_edge_cases(spark):
    rows = with_edge_case_rows(
        [
            generate_prose(1, 300),
            generate_prose(1, 200),
            "a b c " * 500,
            generate_prose(2, 60_000),
        ]
    )
    docs = make_documents_df(spark, rows, "gram gain bucket n")
    model = backoff_lm.fit_model(docs, leave_one_out=True, passes=3)
    scores = backoff_lm.score_documents(docs, model, passes=2)
    assert_close(scores, compute_reference_scores(rows, rows, 3, own=1))


def test_scores_new_documents_with_higher_order_and_split_buckets(spark, monkeypatch):
    training_rows = [(n, generate_prose(n, 500)) for n in range(4)]
    reordered_text = " ".join(sorted(generate_prose(0, 100).split()))
    rows = [
        (1, generate_prose(0, 100)),
        (2, reordered_text),
        (3, "quite unknown words"),
    ]
    model = backoff_lm.fit_model(
        make_documents_df(spark, training_rows), order=4, passes=1
    )
    monkeypatch.setattr(backoff_lm, "BUCKET_NGRAMS", 40)
    scores = backoff_lm.score_documents(make_documents_df(spark, rows), model, passes=1)
    assert_close(scores, compute_reference_scores(training_rows, rows, 4, own=0))
    perplexities = [row[-1] for row in collect_sorted_rows(scores)]
    assert perplexities == sorted(perplexities)


def test_shuffle_bytes_per_word_are_bounded_with_many_buckets_and_batches(
    spark, monkeypatch
):
    rows = [(n, generate_prose(n % 150, 300)) for n in range(200)]
    docs = make_documents_df(spark, rows).localCheckpoint()
    monkeypatch.setattr(backoff_lm, "BUCKET_NGRAMS", 4_000)
    monkeypatch.setattr(backoff_lm, "LOT_BYTES", 40_000, raising=False)
    shuffle_bytes, scores = measure_shuffle_bytes(
        lambda: backoff_lm.score_documents(
            docs, backoff_lm.fit_model(docs, leave_one_out=True, passes=1), passes=1
        )
    )
    assert_close(scores, compute_reference_scores(rows, rows, 3, own=1))
    assert 0 < shuffle_bytes / (200 * 300) < 90


def test_empty_tables(spark):
    model = backoff_lm.fit_model(make_documents_df(spark, []), passes=1)
    assert (
        backoff_lm.score_documents(
            make_documents_df(spark, []), model, passes=1
        ).count()
        == 0
    )
    scores = backoff_lm.score_documents(
        make_documents_df(spark, [(1, "a b")]), model, passes=1
    )
    assert_close(scores, compute_reference_scores([], [(1, "a b")], 3, own=0))


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_sql(small_dir, queries.BACKOFF_SCORES_SQL)
    assert_close(queries.backoff_scores(spark, small_dir), expected)
