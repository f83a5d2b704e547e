"""Test the reimplemented tokenizer for parity with the sentencepiece library on full texts."""

import random
import struct

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from boursework.llm import queries
from boursework.llm.corpus import DOCUMENTS, resolve_tokenizer_path
from boursework.llm.piece_model import PieceType, PieceModel
from boursework.llm.sentence_pieces import decode_pieces, encode_pieces
from tests.helpers import make_df, records_of
from tests.llm.samples import (
    make_documents_df,
    generate_prose,
    collect_records,
    with_edge_case_rows,
)

MODEL = resolve_tokenizer_path(queries.PIECE_MODEL)


def encode_bytes_field(field_number, payload):
    """Encode a length-delimited protobuf field."""
    size, varint_prefix = len(payload), b""
    while size >= 128:
        varint_prefix = varint_prefix + bytes([size % 128 + 128])
        size = size // 128
    return bytes([8 * field_number + 2]) + varint_prefix + bytes([size]) + payload


def build_model(pieces, trainer=b"", normalizer=b""):
    """Build a serialized SentencePiece model with a synthetic vocabulary."""
    special_pieces = [
        ("<unk>", 0, PieceType.UNKNOWN),
        ("<s>", 0, PieceType.CONTROL),
        ("</s>", 0, PieceType.CONTROL),
    ]
    entries = (
        encode_bytes_field(1, text.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + bytes([0x18, piece_type])
        for text, score, piece_type in [*special_pieces, *pieces]
    )
    return (
        b"".join(encode_bytes_field(1, entry) for entry in entries)
        + encode_bytes_field(2, trainer)
        + encode_bytes_field(3, normalizer)
    )


def build_unigram_model(byte_fallback):
    rng = random.Random(0)
    vocabulary = "▁ a b c é < > s 0 x 4 1 ▁a ab bc abc ▁ab ca ▁é cab bb".split()
    pieces = [(text, -1 - 5 * rng.random(), PieceType.NORMAL) for text in vocabulary]
    if not byte_fallback:
        normalizer_spec = SentencePieceNormalizer(
            rule_name="nfkc", add_dummy_prefix=True, escape_whitespaces=True
        ).serialized_normalizer_spec()
        return build_model(
            [*pieces, ("[x]", 0, PieceType.USER_DEFINED)], normalizer=normalizer_spec
        )
    byte_pieces = [(f"<0x{byte:02X}>", 0, PieceType.BYTE) for byte in range(256)]
    return build_model(pieces + byte_pieces, trainer=b"\x98\x02\x01")


def generate_random_texts(fragments, count=300):
    rng = random.Random(1)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(count)]


def assert_tokenizer_parity(
    spark, model_path, rows, allow_score_tie=lambda text: False
):
    reference = SentencePieceProcessor(model_file=str(model_path))
    encoded_df = encode_pieces(make_documents_df(spark, rows, "ids parity"), model_path)
    results = collect_records(decode_pieces(encoded_df, model_path, "decoded"))
    assert len(results) == len(rows)
    for row in results:
        expected_ids = reference.encode(row["text"] or "")
        assert row["parity"] == (row["ids"] == expected_ids)
        assert (
            row["parity"]
            or allow_score_tie(row["text"])
            and sorted(row["ids"]) == sorted(expected_ids)
        )
        assert row["decoded"] == reference.decode(row["ids"])
        assert row["n_tokens"] == len(row["ids"])
        assert row["round_trip"] == (row["decoded"] == (row["text"] or ""))


def test_bpe_model_matches_reference_on_edge_cases(spark):
    whitespace_texts = [
        prefix + " " * n + suffix
        for n in range(50)
        for prefix in ("", "a")
        for suffix in ("", "the")
    ]
    mixed_texts = generate_random_texts(
        [*"the rain.\n\t▁é漢🙂\x00", "   ", "<s>", "<0x41>", "<unk>"]
    )
    assert_tokenizer_parity(
        spark,
        MODEL,
        with_edge_case_rows(
            [*whitespace_texts, *mixed_texts, generate_prose(1, 100_000)]
        ),
    )


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_model_matches_reference(spark, tmp_path, byte_fallback):
    (model_path := tmp_path / "unigram.model").write_bytes(
        build_unigram_model(byte_fallback)
    )
    texts = generate_random_texts([*"aabbc  é漢ａ?", "<s>", "<0x41>", "[x]"])
    # "bbb" has tied segmentations: "b" and "bb" score the same in either order.
    assert_tokenizer_parity(
        spark,
        model_path,
        list(enumerate([None, "", "  ", *texts])),
        lambda text: "bbb" in text,
    )


def test_reports_parity_mismatch(spark, tmp_path):
    # sentencepiece can merge an out-of-vocabulary "b" into "ab"; the reimplementation cannot.
    pieces = [(text, -1, PieceType.NORMAL) for text in ("ab", "a", "▁")]
    (model_path := tmp_path / "gap.model").write_bytes(
        build_model(pieces, trainer=b"\x18\x02")
    )
    results = collect_records(
        encode_pieces(make_documents_df(spark, [(1, "a a"), (2, "a ab a")]), model_path)
    )
    assert {row["doc_id"]: row["parity"] for row in results} == {1: True, 2: False}
    assert min(min(row["ids"]) for row in results) >= 0


def test_decode_handles_edge_case_token_ids(spark):
    valid_id_lists = [[], [1, 415, 2], [0, 415], [233, 191, 415], [35, 415]]
    id_lists = [*valid_id_lists, None, [415, None], [32_000], [-1]]
    ids_df = make_df(spark, "n int, ids array<int>", enumerate(id_lists))
    decoded = [
        row["text"]
        for row in collect_records(decode_pieces(ids_df, MODEL).orderBy("n"))
    ]
    reference = SentencePieceProcessor(model_file=str(MODEL))
    assert decoded == [*map(reference.decode, valid_id_lists), None, None, None, None]


@pytest.mark.parametrize(
    "proto", [b"{not a model}", build_model([], b"\x18\x03"), build_model([])[:20]]
)
def test_rejects_malformed_or_unsupported_models(proto):
    with pytest.raises(ValueError):
        PieceModel.parse(proto)


def test_encode_handles_empty_input_and_disabled_verification(spark):
    assert encode_pieces(make_documents_df(spark, []), MODEL).count() == 0
    [row] = collect_records(
        encode_pieces(make_documents_df(spark, [(1, "The")]), MODEL, verify=False)
    )
    assert (row["ids"], row["parity"], row["round_trip"]) == ([415], None, None)


def test_query_matches_reference(spark, small_dir):
    docs = records_of(small_dir, DOCUMENTS)
    results = collect_records(queries.sentencepiece_ids(spark, small_dir))
    expected_ids = SentencePieceProcessor(model_file=str(MODEL)).encode(
        [doc["text"] for doc in docs]
    )
    assert {row["doc_id"]: row["ids"] for row in results} == {
        doc["doc_id"]: ids for doc, ids in zip(docs, expected_ids)
    }
    assert all(row["parity"] and row["round_trip"] for row in results)
