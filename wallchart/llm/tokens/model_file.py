"""Parse the fields needed for encoding from a SentencePiece ``.model`` protobuf file."""

import struct
from collections.abc import Iterator
from enum import IntEnum
from io import BytesIO
from typing import NamedTuple

# Field numbers from the SentencePiece protobuf schema, one line per message.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE = 2
# Payload size in bytes of each fixed-width wire type.
_WIRE_TYPE_SIZES = {1: 8, 5: 4}


class PieceType(IntEnum):
    """The type of a vocabulary piece."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Its id is its index in the model file."""

    text: str
    score: float
    kind: PieceType


class ModelFile(NamedTuple):
    """The vocabulary and the normalisation settings."""

    pieces: list[Piece]
    unknown_surface: bytes
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while (byte := stream.read(1)[0]) & 0x80:
        value |= (byte & 0x7F) << shift
        shift += 7
    return value | byte << shift


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)
    while stream.tell() < len(message):
        number, wire_type = divmod(_read_varint(stream), 8)
        yield number, (
            stream.read(_WIRE_TYPE_SIZES.get(wire_type) or _read_varint(stream))
            if wire_type
            else _read_varint(stream)
        )


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_fields(message))
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceType(fields.get(_KIND, PieceType.NORMAL))
    )


def parse_model(content: bytes) -> ModelFile:
    """Parse a BPE model with byte fallback. Raise ``ValueError`` for unsupported models, which would encode incorrectly."""
    fields = list(_fields(content))
    pieces = [_parse_piece(value) for number, value in fields if number == _PIECES]
    trainer, normalizer, denormalizer = (
        dict(
            _fields(b"".join(value for number, value in fields if number == spec_field))
        )
        for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    if trainer.get(_ALGORITHM) != _BPE or not trainer.get(_BYTE_FALLBACK):
        raise ValueError("Only BPE models with byte fallback are supported.")
    if (
        trainer.get(_SPACE_AS_SUFFIX)
        or not normalizer.get(_ESCAPE_SPACES, 1)
        or denormalizer.get(_CHARACTER_MAP)
    ):
        raise ValueError(
            "Only models that mark spaces before words and have no denormalizer are supported."
        )
    if any(
        piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for piece in pieces
    ):
        raise ValueError("Models with user-defined or unused pieces are not supported.")
    return ModelFile(
        pieces,
        unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
        character_map=normalizer.get(_CHARACTER_MAP, b""),
        dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, 1)),
        squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, 1)),
    )
