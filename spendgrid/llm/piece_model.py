"""Parse the vocabulary and settings of a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from itertools import count
from typing import NamedTuple, Self


class PieceType(IntEnum):
    """Piece types, numbered as in the SentencePiece file format."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry, with the whitespace marker replaced by a plain space."""

    text: str
    score: float = 0.0
    kind: PieceType = PieceType.NORMAL


# Field numbers of the file's Protocol Buffers messages.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_ADD_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_UNIGRAM, _BPE = 1, 2

SPACE_MARKER = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model, with its pieces ordered by id.

    Scores are log probabilities, or merge priorities if ``merges_pairs`` is set (BPE).
    ``normalizer`` holds the whole model file if it has normalization rules to apply before
    tokenization.
    """

    pieces: tuple[Piece, ...]
    merges_pairs: bool = False
    adds_space: bool = True
    normalizer: bytes | None = None

    @classmethod
    def parse(cls, content: bytes) -> Self:
        """Parse a unigram or BPE model that has no user-defined or unused pieces."""
        fields = list(_iter_protobuf_fields(content))
        pieces = tuple(
            _parse_piece(dict(_iter_protobuf_fields(value)))
            for key, value in fields
            if key == _PIECES
        )
        trainer_spec, normalizer_spec = (
            dict(_iter_protobuf_fields(dict(fields).get(n, b"")))
            for n in (_TRAINER, _NORMALIZER)
        )
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or trainer_spec.get(_SPACE_AS_SUFFIX):
            raise ValueError(
                "only unigram and BPE models that put spaces first are supported"
            )
        if any(
            piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for piece in pieces
        ):
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        normalizes = normalizer_spec.get(_CHARACTER_MAP) or normalizer_spec.get(
            _REMOVE_EXTRA_SPACES, True
        )
        adds_space = bool(normalizer_spec.get(_ADD_PREFIX, True))
        return cls(
            pieces, model_type == _BPE, adds_space, content if normalizes else None
        )

    def ids_of(self, piece_type: PieceType) -> dict[str, int]:
        """Return a text-to-id mapping for the pieces of the given type."""
        return {
            piece.text: i
            for i, piece in enumerate(self.pieces)
            if piece.kind == piece_type
        }

    def surfaces(self) -> list[bytes]:
        """Return the bytes each piece decodes to, indexed by id."""
        special = {PieceType.UNKNOWN: " ⁇ ", PieceType.CONTROL: ""}
        return [
            (
                bytes([int(text[1:-1], 16)])
                if piece_type == PieceType.BYTE
                else special.get(piece_type, text).encode()
            )
            for text, _, piece_type in self.pieces
        ]


def _parse_piece(fields: dict[int, int | bytes]) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    text = fields[_TEXT].decode().replace(SPACE_MARKER, " ")
    return Piece(text, score, PieceType(fields.get(_KIND, PieceType.NORMAL)))


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or _read_varint(stream)
            )


def _read_varint(stream: BytesIO) -> int:
    value = 0
    for shift in count(0, 7):
        (byte,) = stream.read(1)
        value |= (byte & 0x7F) << shift
        if byte < 0x80:
            return value
