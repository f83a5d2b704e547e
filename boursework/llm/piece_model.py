"""Parse a SentencePiece model file and rebuild it from ``tokenizers`` library components."""

from __future__ import annotations

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

import numpy as np
from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers

METASPACE = "\u2581"

# Append this field to a serialized model to disable normalization: no character map, leading space
# or trimming. This works because later values in a protobuf message override earlier ones.
WITHOUT_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    """Piece types, with the enum values used in the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry."""

    text: str
    score: float
    kind: PieceType

    @property
    def is_text(self) -> bool:
        """Whether the piece represents literal text."""
        return self.kind in (PieceType.NORMAL, PieceType.USER_DEFINED)


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary and settings of a unigram or BPE model. A piece's id is its index in ``pieces``."""

    pieces: tuple[Piece, ...]
    is_unigram: bool
    byte_fallback: bool
    unknown_text: bytes
    character_map: bytes
    adds_space: bool
    trims_spaces: bool

    @classmethod
    def parse(cls, proto: bytes) -> PieceModel:
        """Parse a serialized ``ModelProto``. Field numbers follow its public protobuf schema."""
        model = _parse_protobuf_fields(proto)
        trainer, normalizer = (
            _parse_singular_fields(b"".join(model[field_number]))
            for field_number in (2, 3)
        )
        model_type = trainer.get(3, _UNIGRAM)
        whitespace_as_suffix = trainer.get(24, False)
        if (
            model_type not in (_UNIGRAM, _BPE)
            or whitespace_as_suffix
            or not normalizer.get(5, True)
        ):
            raise ValueError(
                "only unigram and BPE models with a leading metaspace are supported"
            )
        return cls(
            pieces=tuple(
                Piece(
                    piece[1].decode(),
                    _unpack_float(piece.get(2, bytes(4))),
                    PieceType(piece.get(3, 1)),
                )
                for piece in map(_parse_singular_fields, model[1])
            ),
            is_unigram=model_type == _UNIGRAM,
            byte_fallback=bool(trainer.get(35, False)),
            unknown_text=trainer.get(44, " \u2047 ".encode()),
            character_map=normalizer.get(2, b""),
            adds_space=bool(normalizer.get(3, True)),
            trims_spaces=bool(normalizer.get(4, True)),
        )

    def normalizer(self) -> normalizers.Normalizer:
        """Build the normalizer applied to the full text before tokenization."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.trims_spaces:
            steps.append(normalizers.Replace(Regex(" {2,}"), " "))
            steps.append(normalizers.Replace(Regex(r"\A | \z"), ""))
        if self.adds_space:
            steps.append(normalizers.Prepend(" "))
        return normalizers.Sequence(steps)

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer for normalized text or any segment of it."""
        tokenizer = Tokenizer(self._unigram() if self.is_unigram else self._bpe())
        tokenizer.normalizer = normalizers.Replace(" ", METASPACE)
        user_defined = (
            piece.text for piece in self.pieces if piece.kind == PieceType.USER_DEFINED
        )
        tokenizer.add_tokens(
            [AddedToken(text, normalized=True) for text in user_defined]
        )
        return tokenizer

    def cuts(self) -> np.ndarray:
        """Return a 256x256 mask of the byte pairs between which text can safely be split.

        A split is safe at a character boundary that no piece spans.
        """
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        if not self.byte_fallback:
            # Consecutive unknown characters fuse into one piece; only a space is certain to end it.
            can_split[:, np.arange(256) != ord(" ")] = False
        for piece, surface in zip(self.pieces, self.surfaces()):
            if piece.is_text:
                can_split[list(surface[:-1]), list(surface[1:])] = False
        return can_split

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each piece id."""

        def decode_piece(piece: Piece) -> bytes:
            if piece.kind == PieceType.BYTE:
                return bytes([int(piece.text[1:-1], 16)])
            if piece.kind == PieceType.UNKNOWN:
                return self.unknown_text
            if piece.kind == PieceType.CONTROL:
                return b""
            return piece.text.replace(METASPACE, " ").encode()

        return list(map(decode_piece, self.pieces))

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)

    def _unigram(self) -> models.Model:
        # Literal "<s>" or "<0x41>" in the input must not match a special piece. A space prefix makes
        # a piece unmatchable; byte pieces must keep their names, so they rely on a prohibitive score.
        penalty_score = 8 * min(-1.0, *(piece.score for piece in self.pieces))
        vocab = [
            (
                (piece.text, piece.score)
                if piece.is_text
                else (
                    piece.text if piece.kind == PieceType.BYTE else f" {piece.text}",
                    penalty_score,
                )
            )
            for piece in self.pieces
        ]
        return models.Unigram(vocab, self._unknown_id(), self.byte_fallback)

    def _bpe(self) -> models.Model:
        # The file stores no merges, so derive them: any two pieces that concatenate to a third merge,
        # highest score first. Ties go to the leftmost pair, which in a run of spaces is the one with
        # the longer left piece.
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == PieceType.NORMAL
        }
        splits = (
            (text[:pos], text[pos:]) for text in scores for pos in range(1, len(text))
        )
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
        return models.BPE(
            {piece.text: piece_id for piece_id, piece in enumerate(self.pieces)},
            merges,
            unk_token=self.pieces[self._unknown_id()].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Map each protobuf field number to its values: integers for varints, raw bytes otherwise."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        elif wire_type in (1, 2, 5):
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        else:
            raise ValueError("this is not a SentencePiece model")
        fields[field_number].append(value)
    if offset > len(message):
        raise ValueError("the model is cut off")
    return fields


def _parse_singular_fields(message: bytes) -> dict:
    return {
        field_number: values[-1]
        for field_number, values in _parse_protobuf_fields(message).items()
    }


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("the model is cut off")


def _unpack_float(data: bytes) -> float:
    return struct.unpack("<f", data)[0]
