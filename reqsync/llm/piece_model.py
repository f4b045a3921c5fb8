"""Parse the parts of a SentencePiece model file needed for encoding and decoding."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

SPACE_MARKER = "▁"

# Enum values for piece types and model types, as stored in the model file.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
UNIGRAM, BYTE_PAIR = 1, 2

# Protobuf field numbers for the model, a piece, the trainer spec and the normalizer spec.
PIECE, TRAINER, NORMALIZER = 1, 2, 3
TEXT, SCORE, KIND = 1, 2, 3
MODEL_KIND, SPACE_AS_SUFFIX = 3, 24
CHARACTER_MAP = 2
ADD_LEADING_SPACE = 3
REMOVE_EXTRA_SPACES = 4
MARK_SPACES = 5


@dataclass(frozen=True)
class PieceModel:
    """Pieces, scores and piece types indexed by id, with space markers replaced by plain spaces.

    In a unigram model, scores are log probabilities. In a BPE model (`merging` is true), they give
    the merge priority of adjacent pieces.
    """

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    merging: bool
    adds_leading_space: bool = True

    def ids_of(self, kind: int) -> dict[str, int]:
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == kind
        }


def parse_piece_model(content: bytes) -> PieceModel:
    """Parse a serialized model, which must be lossless: byte fallback and no text normalization."""
    fields = list(_fields(content))
    entries = [
        dict(_fields(value)) for field_number, value in fields if field_number == PIECE
    ]
    trainer, normalizer = (
        dict(_fields(dict(fields).get(n, b""))) for n in (TRAINER, NORMALIZER)
    )
    kinds = tuple(entry.get(KIND, NORMAL) for entry in entries)
    model_kind = trainer.get(MODEL_KIND, UNIGRAM)
    checks = {
        "is neither unigram nor byte-pair": model_kind not in (UNIGRAM, BYTE_PAIR),
        "has no byte fallback": kinds.count(BYTE) != 256,
        "has user-defined or unused pieces": USER_DEFINED in kinds or UNUSED in kinds,
        "rewrites text": normalizer.get(CHARACTER_MAP)
        or normalizer.get(REMOVE_EXTRA_SPACES, 1),
        "puts spaces at the ends of words": trainer.get(SPACE_AS_SUFFIX),
        "does not mark spaces": not normalizer.get(MARK_SPACES, 1),
    }
    if errors := [error for error, failed in checks.items() if failed]:
        raise ValueError(f"the model {', '.join(errors)}")
    return PieceModel(
        tuple(entry[TEXT].decode().replace(SPACE_MARKER, " ") for entry in entries),
        tuple(struct.unpack("<f", entry.get(SCORE, bytes(4)))[0] for entry in entries),
        kinds,
        merging=model_kind == BYTE_PAIR,
        adds_leading_space=bool(normalizer.get(ADD_LEADING_SPACE, 1)),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
