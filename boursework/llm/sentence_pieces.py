"""Encode and decode documents with a SentencePiece model, run by the tokenizers library.

Both operations process whole texts within each partition, without a shuffle. The model file is
read once, and its bytes are broadcast.
"""

from functools import partial
from itertools import pairwise
from operator import eq
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from boursework.llm.arrays import (
    count_per_row,
    flatten_text_bytes,
    to_list_array,
    lengths_to_offsets,
)
from boursework.llm.piece_model import METASPACE, WITHOUT_NORMALIZATION, PieceModel
from boursework.llm.segments import ID_LIST_TYPE, SegmentEncoder, make_batch_encoder
from boursework.llm.tasks import broadcast_with_worker_cache, add_arrow_columns

_CHUNK_BYTES = 3 << 20

# Sentinel appended to a segment's ids when tokenizers and sentencepiece disagree.
_MISMATCH_ID = -1

# Maps each invalid UTF-8 byte to one replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def encode_pieces(
    docs: DataFrame, model_path: str | Path, verify: bool = True
) -> DataFrame:
    """Tokenize ``text`` and add ``ids``, ``n_tokens``, ``parity`` and ``round_trip`` columns.

    ``parity`` is true if the sentencepiece library produces the same ids for the whole text. With a
    unigram model it may be false when two segmentations tie, since rounding then breaks the tie.
    ``round_trip`` is true if the ids decode to exactly the input, which fails if the text contains
    the metaspace character or the model's normalisation is lossy. Both are null when ``verify`` is
    false.

    Null text is treated as empty and gets no ids. Invalid UTF-8 is read as replacement characters.
    Each row is encoded independently, without truncation or deduplication. Only ``text`` is read.
    """
    proto = _load_model_bytes(model_path)
    get_encoder = broadcast_with_worker_cache(
        docs.sparkSession, proto, partial(_Encoder, verify)
    )
    text_col = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    output_schema = (
        "ids array<int>, n_tokens bigint, parity boolean, round_trip boolean"
    )
    return add_arrow_columns(
        docs,
        lambda texts: get_encoder().encode(texts),
        [text_col],
        output_schema,
        _CHUNK_BYTES,
    )


def decode_pieces(
    df: DataFrame, model_path: str | Path, output_col: str = "text"
) -> DataFrame:
    """Decode ``ids`` into a text column. Control tokens are skipped.

    The result is null if the list is null, or contains a null or an out-of-vocabulary id.
    """
    proto = _load_model_bytes(model_path)
    get_decoder = broadcast_with_worker_cache(
        df.sparkSession, proto, lambda data: _Decoder(PieceModel.parse(data))
    )

    def decode(ids: pa.Array) -> dict[str, object]:
        return {output_col: get_decoder().decode(ids)}

    return add_arrow_columns(df, decode, ["ids"], f"{output_col} string")


def _load_model_bytes(path: str | Path) -> bytes:
    """Read and validate the model file, so that an invalid model fails before any task starts."""
    proto = Path(path).read_bytes()
    if not PieceModel.parse(proto).pieces:
        raise ValueError(f"{path} has no pieces")
    return proto


class _Decoder:
    def __init__(self, model: PieceModel) -> None:
        surfaces = model.surfaces()
        strips_leading_space = model.adds_space or model.trims_spaces
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._is_visible = np.array([bool(surface) for surface in surfaces])
        self._opening_space = np.array(
            [
                strips_leading_space and piece.text.startswith(METASPACE)
                for piece in model.pieces
            ]
        )

    def decode(self, id_lists: pa.Array) -> list[str | None]:
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self._surfaces))
        valid_mask = np.asarray(id_lists.is_valid()) & (
            count_per_row(~in_vocab, offsets) == 0
        )
        ids = ids * in_vocab
        data, byte_offsets = flatten_text_bytes(self._surfaces.take(ids))

        def decode_row(start: int, end: int) -> str:
            while start < end and not self._is_visible[ids[start]]:
                start += 1
            skip_space = start < end and self._opening_space[ids[start]]
            raw = data[byte_offsets[start] + skip_space : byte_offsets[end]].tobytes()
            try:
                return raw.decode()
            except UnicodeDecodeError:
                return raw.decode(errors="surrogateescape").translate(
                    _INVALID_BYTE_REPLACEMENTS
                )

        return [
            decode_row(*bounds) if is_valid else None
            for bounds, is_valid in zip(pairwise(offsets.tolist()), valid_mask)
        ]


class _Encoder:
    """Encodes with the converted tokenizer and optionally verifies against sentencepiece.

    BPE merges never span segments, so comparing the normalised text and each distinct segment is
    sufficient. Unigram scores accumulate across the text, so those models compare whole texts.
    """

    def __init__(self, verify: bool, proto: bytes) -> None:
        model = PieceModel.parse(proto)
        self._verify = verify
        self._by_segment = verify and not model.is_unigram
        self._normalizer = model.normalizer()
        self._encode = make_batch_encoder(model.tokenizer())
        encode_fn = self._compared if self._by_segment else self._encode
        self._segments = SegmentEncoder(encode_fn, model.cuts())
        if verify:
            self._decoder = _Decoder(model)
            self._original = SentencePieceProcessor(model_proto=proto)
            self._bare_original = SentencePieceProcessor(
                model_proto=proto + WITHOUT_NORMALIZATION
            )

    def encode(self, batch: pa.Array) -> dict[str, object]:
        texts = batch.to_pylist()
        normalized = [
            self._normalizer.normalize_str(text).replace(METASPACE, " ")
            for text in texts
        ]
        flat_ids, offsets = self._segments.encode(
            pa.array(normalized, pa.large_string())
        )
        mismatch_counts = count_per_row(flat_ids == _MISMATCH_ID, offsets)
        token_counts = np.diff(offsets) - mismatch_counts
        ids = to_list_array(
            flat_ids[flat_ids != _MISMATCH_ID], lengths_to_offsets(token_counts)
        )

        parity = round_trip = [None] * len(texts)
        if self._by_segment:
            expected = (
                self._original.normalize(text).replace(METASPACE, " ") for text in texts
            )
            parity = (mismatch_counts == 0) & list(map(eq, normalized, expected))
        elif self._verify:
            parity = list(
                map(eq, ids.to_pylist(), self._original.encode(texts, num_threads=1))
            )
        if self._verify:
            round_trip = list(map(eq, self._decoder.decode(ids), texts))
        return {
            "ids": ids,
            "n_tokens": token_counts,
            "parity": parity,
            "round_trip": round_trip,
        }

    def _compared(self, segments: pa.Array) -> pa.ListArray:
        actual = self._encode(segments)
        expected = self._bare_original.encode(
            np.asarray(segments).tolist(), num_threads=1
        )
        if actual.equals(pa.array(expected, ID_LIST_TYPE)):
            return actual
        pairs = zip(actual.to_pylist(), expected, strict=True)
        return pa.array(
            (
                ids + [_MISMATCH_ID] * (ids != expected_ids)
                for ids, expected_ids in pairs
            ),
            ID_LIST_TYPE,
        )
