"""Integration tests for the corpus pipeline. The documents and the credential are synthetic."""

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from boursework.llm.corpus import BENCHMARK, DOCUMENTS, resolve_tokenizer_path
from boursework.llm.queries import PIECE_MODEL
from tests.helpers import make_df, append_input_file
from tests.llm.samples import generate_prose, collect_records

LEAKED_TEXT = generate_prose("leak", 15)
TOKEN = "7c1e94b0d35a8f62e07b49c1a5d83f2690be4c17"


@pytest.fixture
def folder(tmp_path):
    append_input_file(tmp_path, BENCHMARK, [(1, LEAKED_TEXT)])
    return tmp_path


def test_pipeline_applies_all_stages(spark, folder):
    clean_texts = {
        1: generate_prose(1, 300),
        2: generate_prose(2, 50_000),
        None: generate_prose(3, 40),
    }
    secret_template = generate_prose(4, 80) + ' token = "{}"'
    dirty_texts = {
        3: generate_prose(1, 300),
        4: generate_prose(1, 295),
        5: "spam " * 200,
        6: None,
        7: "",
        8: f"{generate_prose(5, 100)} {LEAKED_TEXT}",
        9: secret_template.format(TOKEN),
    }
    rows = [
        (doc_id, text, None, None, len(text or ""))
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    append_input_file(folder, DOCUMENTS, [*rows, rows[0]])

    results = collect_records(corpus_pipeline.run(spark, str(folder)))
    decode = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL))
    ).decode
    expected = clean_texts | {9: secret_template.format("[SECRET]")}
    assert {row["doc_id"]: decode(row["ids"]) for row in results} == expected
    assert sorted(row["n_chars"] for row in results) == sorted(
        map(len, expected.values())
    )


@pytest.mark.parametrize(("number", "rows_left"), list(enumerate([2, 3, 4, 4, 4])))
def test_each_stage_handles_edge_cases_and_column_name_collisions(
    spark, folder, number, rows_left
):
    _, stage = corpus_pipeline.STAGES[number]
    rows = [
        (None, None),
        (1, ""),
        (2, generate_prose(1, 50)),
        (2, generate_prose(1, 50)),
    ]
    extra_columns = dict.fromkeys(
        ["kept", "key", "row", "matches", "redacted"], F.lit("mine")
    )
    docs_df = make_df(spark, DOCUMENTS, rows).withColumns(extra_columns)
    result_df = stage(spark, docs_df, str(folder))
    assert [
        [row[name] for name in extra_columns] for row in collect_records(result_df)
    ] == [["mine"] * 5] * rows_left
    assert result_df.dtypes == docs_df.dtypes or stage is corpus_pipeline.encode


def test_handles_empty_corpus(spark, folder):
    append_input_file(folder, DOCUMENTS, [])
    assert corpus_pipeline.run(spark, str(folder)).count() == 0
