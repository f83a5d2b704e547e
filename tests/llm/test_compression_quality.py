"""Test quality metrics against a brute-force reference, and filtering on synthetic texts."""

import base64
import random
from collections import Counter

import pyarrow.parquet as pq
import zstandard

from boursework.llm import queries
from boursework.llm.compression_quality import (
    CompressionBand,
    QualityRules,
    drop_low_quality,
    evaluate_quality,
)
from boursework.llm.corpus import DOCUMENTS
from tests.helpers import get_query_plan, records_of
from tests.llm.samples import (
    make_documents_df,
    generate_prose,
    collect_records,
    spaced_words,
    with_edge_case_rows,
)

NOISE = base64.encodebytes(random.Random(0).randbytes(9000)).decode()


def compute_expected_metrics(text):
    words = spaced_words(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_metrics_match_brute_force_on_edge_cases(spark):
    texts = [
        generate_prose(1, 50),
        "a " * 6,
        "x <y>\nx <y>\n \n \nx <y>\r\n",
        generate_prose(2, 200_000),
    ]
    rows = with_edge_case_rows(texts)
    results = collect_records(
        evaluate_quality(make_documents_df(spark, rows, "n_words KEPT ratio"))
    )
    assert Counter((row["doc_id"], row["text"]) for row in results) == Counter(rows)
    for row in results:
        assert compute_expected_metrics(row["text"]).items() <= row.items()
        assert not (row["kept"] and row["base_failed"])
        assert (row["ratio"] is None) == (not row["text"])


def test_assigns_expected_rejection_reasons(spark):
    repetitive_text = " ".join(f"item-{i:012d}-of-the-list" for i in range(400))
    expected = {
        generate_prose(1, 12): None,
        generate_prose(2, 300): None,
        generate_prose(3, 30_000): None,
        generate_prose(4, 9): "too_short",
        repetitive_text: "repetitive",
        NOISE: "incompressible",
        f"{generate_prose(5, 2000)} {repetitive_text}": "repetitive_chunks",
        f"{generate_prose(6, 2000)} {NOISE}": "incompressible_chunks",
        f"{generate_prose(7, 200)} {generate_prose(7, 40)}": "repeated_words",
    }
    results = collect_records(
        evaluate_quality(make_documents_df(spark, list(enumerate(expected))))
    )
    assert {row["doc_id"]: row["reason"] for row in results} == dict(
        enumerate(expected.values())
    )


def test_thresholds_are_inclusive(spark):
    text = f"a b c d e {generate_prose(1, 40)} a b c d e"
    ratio = len(zstandard.compress(text.encode(), 3)) / len(text)
    rules = QualityRules(bands=(CompressionBand(1, ratio, ratio),))
    [row] = collect_records(
        evaluate_quality(make_documents_df(spark, [(1, text)]), rules)
    )
    assert (row["n_words"], row["n_repeat_words"], row["kept"]) == (50, 10, True)


def test_filter_preserves_columns_in_single_pass_without_shuffle(spark, tiny_dir):
    docs_df = make_documents_df(
        spark, [(1, generate_prose(1, 99)), (2, None)], "kept reason"
    )
    assert collect_records(drop_low_quality(docs_df)) == collect_records(
        docs_df.filter("doc_id = 1")
    )
    assert drop_low_quality(docs_df.limit(0)).count() == 0
    plan = get_query_plan(
        drop_low_quality(spark.read.parquet(f"{tiny_dir}/documents.parquet"))
    )
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan


def test_query_matches_brute_force_and_keeps_high_quality_documents(spark, small_dir):
    results_by_id = {
        row["doc_id"]: row
        for row in collect_records(queries.compression_bands(spark, small_dir))
    }
    for doc in records_of(small_dir, DOCUMENTS):
        assert (
            compute_expected_metrics(doc["text"]).items()
            <= results_by_id[doc["doc_id"]].items()
        )
    labels = pq.read_table(f"{small_dir}/labels.parquet").to_pylist()
    high_quality_rows = [
        results_by_id[label["doc_id"]] for label in labels if label["quality"]
    ]
    assert all(row["kept"] or row["base_failed"] for row in high_quality_rows)
