"""Serialise a byte-level BPE vocabulary as a SentencePiece model, without training.

SentencePiece merges characters, so each byte is mapped to a distinct character. It always applies
the highest-scoring merge, leftmost first, so scoring each piece by its negative rank reproduces
rank-based BPE.
"""

import struct
from collections.abc import Sequence

# Map byte n to U+0100 + n. These are all letters, which have no special meaning in SentencePiece.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}

# Field numbers and enum values from sentencepiece_model.proto.
_MODEL_FIELDS = {"pieces": 1, "trainer_spec": 2, "normalizer_spec": 3}
_PIECE_FIELDS = {"piece": 1, "score": 2, "type": 3}
_TRAINER_FIELDS = {"model_type": 3, "vocab_size": 4}
_NORMALIZER_FIELDS = {
    "name": 1,
    "add_dummy_prefix": 3,
    "remove_extra_whitespaces": 4,
    "escape_whitespaces": 5,
}
_UNKNOWN_PIECE_TYPE = 2
_BPE_MODEL_TYPE = 2


def to_piece(raw_bytes: bytes) -> str:
    """Convert bytes to a piece string, one character per byte."""
    return raw_bytes.decode("latin-1").translate(_BYTE_TO_CHAR)


def from_piece(piece: str) -> bytes:
    """Convert a piece string back to bytes; the inverse of ``to_piece``."""
    return piece.translate(_CHAR_TO_BYTE).encode("latin-1")


def serialise_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise a model in which each token's id is its index, with the unknown piece last."""
    pieces = [
        _encode_message(
            _PIECE_FIELDS, piece=to_piece(token).encode(), score=-float(rank)
        )
        for rank, token in enumerate(tokens)
    ]
    pieces.append(
        _encode_message(_PIECE_FIELDS, piece=b"<unk>", type=_UNKNOWN_PIECE_TYPE)
    )
    specs = _encode_message(
        _MODEL_FIELDS,
        trainer_spec=_encode_message(
            _TRAINER_FIELDS, model_type=_BPE_MODEL_TYPE, vocab_size=len(pieces)
        ),
        normalizer_spec=_encode_message(
            _NORMALIZER_FIELDS,
            name=b"identity",
            add_dummy_prefix=False,
            remove_extra_whitespaces=False,
            escape_whitespaces=False,
        ),
    )
    return (
        b"".join(_encode_message(_MODEL_FIELDS, pieces=piece) for piece in pieces)
        + specs
    )


def _encode_message(
    field_numbers: dict[str, int], **fields: bytes | float | int
) -> bytes:
    """Encode ``fields`` in the Protocol Buffers wire format."""
    encoded = b""
    for name, value in fields.items():
        if isinstance(value, bytes):
            wire_type = 2
            payload = _encode_varint(len(value)) + value
        elif isinstance(value, float):
            wire_type, payload = 5, struct.pack("<f", value)
        else:
            wire_type, payload = 0, _encode_varint(value)
        encoded += _encode_varint(field_numbers[name] << 3 | wire_type) + payload
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
