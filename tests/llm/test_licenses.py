"""Test license detection by diagonal voting on synthetic documents and against brute force."""

import re

import pytest

from boursework.llm import queries
from boursework.llm.corpus import DOCUMENTS
from boursework.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES
from boursework.llm.licenses import scan_licenses
from boursework.operators.common import joins
from tests.helpers import (
    make_df,
    append_input_file,
    get_query_plan,
    records_of,
    collect_sorted_rows,
)
from tests.llm.samples import (
    alphanumeric_words,
    make_documents_df,
    generate_prose,
    collect_records,
    with_edge_case_rows,
)

NOTICE_BY_LABEL = {label: text for _, label, text in NOTICE_TEMPLATES}
TEMPLATE_SCHEMA = "template string, label string, text string"


def compute_expected_license_matches(doc_id, text):
    words = alphanumeric_words(text)
    phrases = [(label, alphanumeric_words(name)) for _, label, name in NAME_TEMPLATES]
    matches = [
        (start, label)
        for label, phrase in phrases
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *start_bounds, labels


def test_license_names_match_brute_force_on_edge_cases(spark, tmp_path):
    rows = with_edge_case_rows(
        [
            "MIT License mit-license MIT\nLICENSE apache license",
            "general public general public license, general public",
            "submit license; mit licenses; mİt license; mit license; mit",
            f"{generate_prose(1, 100_000)} {NOTICE_BY_LABEL['lgpl']}",
            "mit license " * 5_000,
        ]
    )
    append_input_file(tmp_path, DOCUMENTS, rows)
    result_df = queries.license_scan(spark, str(tmp_path)).drop("labels", "score")
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        compute_expected_license_matches(*row) for row in rows
    )


def test_detects_edited_notices_but_not_scrambled_notices(spark):
    words = alphanumeric_words(NOTICE_BY_LABEL["mit"])
    edited = [
        *words[:15],
        "two",
        "more",
        *words[15:40],
        *words[43:60],
        "other",
        *words[61:],
    ]
    scrambled = [
        word for start in range(70, -1, -10) for word in words[start : start + 10]
    ]
    texts = [
        " ".join(variant) for variant in (edited, scrambled, words[:30], words + words)
    ]
    texts += [NOTICE_BY_LABEL["lgpl"], "Licensed under CC BY-NC 4.0."]
    rows = [(n, f"{generate_prose(n, 20)} {text}") for n, text in enumerate(texts)]
    docs_df = make_documents_df(spark, rows, "spans label")
    results = sorted(
        collect_records(scan_licenses(docs_df)), key=lambda row: row["doc_id"]
    )
    expected_labels = [["mit"], [], [], ["mit"], ["gpl", "lgpl"], ["cc-by-nc"]]
    assert [row["labels"] for row in results] == expected_labels

    [span] = results[0]["spans"]
    assert (span["start"], span["end"]) == (20, 20 + len(edited))
    assert results[0]["score"] == pytest.approx((len(words) - 4) / len(words))
    assert [span["start"] for span in results[3]["spans"]] == [20, 20 + len(words)]
    assert {span["template"] for span in results[4]["spans"]} == {
        "lgpl-notice",
        "gpl-name",
    }


def test_handles_custom_templates_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rows = [
        ("a", "x", "Zlib"),
        ("a", "x", "Zlib"),
        ("b", "y", "zlib"),
        ("c", None, "zlib"),
    ]
    templates_df = make_df(
        spark, TEMPLATE_SCHEMA, [*rows, ("d", "z", None), ("e", "z", "?")]
    )
    [row] = collect_records(
        scan_licenses(make_documents_df(spark, [(1, "under zlib")]), templates_df)
    )
    assert (row["labels"], len(row["spans"]), row["score"]) == (["x", "y"], 2, 1.0)


def test_handles_empty_inputs(spark):
    assert scan_licenses(make_documents_df(spark, [])).count() == 0
    result_df = scan_licenses(
        make_documents_df(spark, [(1, "mit license")]),
        make_df(spark, TEMPLATE_SCHEMA, []),
    )
    assert collect_sorted_rows(result_df) == [(1, 2, [], [], 0.0)]


def test_query_matches_brute_force_without_python_udfs(spark, small_dir):
    result_df = queries.license_scan(spark, small_dir)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", get_query_plan(result_df)
    )
    expected = (
        compute_expected_license_matches(doc["doc_id"], doc["text"])
        for doc in records_of(small_dir, DOCUMENTS)
    )
    assert collect_sorted_rows(
        result_df.drop("labels", "score")
    ) == collect_sorted_rows(expected)
