"""SentencePiece encoding and decoding of DataFrames, without a shuffle."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqsync.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    flatten_code_points,
    flatten_lists,
    lengths_to_offsets,
)
from reqsync.llm.columns import text_or_empty
from reqsync.llm.piece_model import (
    BYTE,
    NORMAL,
    SPACE_MARKER,
    UNKNOWN,
    PieceModel,
    parse_piece_model,
)
from reqsync.llm.tasks import with_arrow_columns
from reqsync.llm.viterbi import Segmenter
from reqsync.llm.vocabularies import read_vocabulary
from reqsync.llm.words import WordCache

# The conventional decoded form of an unknown piece.
UNKNOWN_SURFACE = " ⁇ ".encode()


def encode_pieces(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Encode the full text, adding `piece_ids`, `n_pieces` and a `round_trip` decoding check.

    The ids match those of the SentencePiece library, without BOS and EOS. Out-of-vocabulary
    characters use byte fallback. Only text containing the space marker U+2581 fails the round trip,
    because the marker decodes as a space. Null or empty text has no ids. Duplicate rows get
    identical results, and empty input gives empty output. Existing columns with the output names
    are overwritten.
    """
    model = parse_piece_model(read_vocabulary(docs.sparkSession, model_path))
    output_schema = "piece_ids array<int>, n_pieces long, round_trip boolean"
    return with_arrow_columns(
        docs, text_or_empty(text), output_schema, PieceEncoder, model
    )


def decode_pieces(df: DataFrame, model_path: str, ids: str = "piece_ids") -> DataFrame:
    """Decode the `ids` array column into a `decoded` text column, which is null for a null array.

    Control ids are skipped, null or out-of-range ids decode to the unknown piece, and invalid UTF-8
    becomes U+FFFD. Arrays are never truncated, and an empty array gives an empty string. Duplicate
    rows get identical results, empty input gives empty output, and an existing `decoded` column is
    overwritten.
    """
    model = parse_piece_model(read_vocabulary(df.sparkSession, model_path))
    return with_arrow_columns(
        df, F.col(ids).cast("array<long>"), "decoded string", PieceDecoder, model
    )


class PieceEncoder:
    """Splits texts into words at boundaries no piece can span, and segments each uncached word."""

    def __init__(self, model: PieceModel):
        self._prefix = " " if model.adds_leading_space else ""
        self._decoder = PieceDecoder(model)
        byte_piece_to_id = model.ids_of(BYTE)
        byte_ids = np.array(
            [byte_piece_to_id[f"<0x{byte:02X}>"] for byte in range(256)], np.int32
        )
        # Never split inside a UTF-8 character or between two bytes that are adjacent in any piece.
        self._parted = np.tile(_is_utf8_start_byte(np.arange(256)), (256, 1))
        for piece in map(str.encode, model.ids_of(NORMAL)):
            self._parted[list(piece[:-1]), list(piece[1:])] = False
        self._memo = WordCache(partial(_encode_words, Segmenter(model), byte_ids))

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        texts = texts.cast(pa.string())
        normalized = pc.binary_join_element_wise(self._prefix, texts, "")
        normalized = pc.if_else(
            pc.equal(texts, ""), "", pc.replace_substring(normalized, SPACE_MARKER, " ")
        )
        ids = self._memo.joined_lists(*self._cut_words(normalized))
        return [ids, pc.list_value_length(ids), pc.equal(self._decoder(ids)[0], texts)]

    def _cut_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._parted.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return to_binary_array(data, word_offsets), np.searchsorted(
            word_offsets, offsets
        )


class PieceDecoder:
    def __init__(self, model: PieceModel):
        self._strips_space = model.adds_leading_space
        surfaces = [*map(_surface, model.pieces, model.kinds), UNKNOWN_SURFACE]
        self._surfaces = pa.array(surfaces, pa.large_binary())

    def __call__(self, id_lists: pa.Array) -> list[pa.Array]:
        ids, offsets = flatten_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        unknown_index = len(self._surfaces) - 1
        surfaces = self._surfaces.take(
            np.where((ids >= 0) & (ids < unknown_index), ids, unknown_index)
        )
        data, piece_offsets = flatten_bytes(surfaces)
        raw_texts = to_binary_array(data, piece_offsets[offsets]).to_pylist()
        prefix = b" " if self._strips_space else b""
        texts = [
            text.removeprefix(prefix).decode(errors="replace") for text in raw_texts
        ]
        return [pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)]


def _encode_words(
    segmenter: Segmenter, byte_ids: np.ndarray, words: pa.Array
) -> pa.Array:
    data, offsets = flatten_bytes(words)
    is_start_byte = _is_utf8_start_byte(data)
    pieces = segmenter.segment(*flatten_code_points(words))[
        np.cumsum(is_start_byte) - 1
    ]
    is_byte_fallback = pieces == segmenter.table.bare
    emit_mask = is_byte_fallback | (is_start_byte & (pieces != segmenter.table.missing))
    ids = np.where(is_byte_fallback, byte_ids[data], pieces)[emit_mask]
    return to_list_array(ids, lengths_to_offsets(emit_mask)[offsets])


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _surface(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(piece.strip("<>"), 16)])
    return {NORMAL: piece.encode(), UNKNOWN: UNKNOWN_SURFACE}.get(kind, b"")
