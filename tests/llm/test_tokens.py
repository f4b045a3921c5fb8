"""Tests for token files, token counts and SentencePiece encoding against reference libraries."""

import random
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reqsync.llm import queries
from reqsync.llm.piece_model import BYTE, NORMAL, PieceModel, parse_piece_model
from reqsync.llm.pieces import PieceEncoder, decode_pieces, encode_pieces
from reqsync.llm.token_counts import count_merges, count_tokens
from reqsync.llm.token_files import TokenShard, read_token_files, write_token_files
from reqsync.llm.vocabularies import vocabulary_path
from tests.llm.texts import (
    LARGE_DATA_CONF,
    collect_by_doc_id,
    documents,
    make_fuzz_texts,
    random_prose,
)
from tests.support import assert_same_rows, configured
from tests.tables import table

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXTS = [*make_fuzz_texts(600), random_prose(random.Random(1), 30_000), "ab" * 5000]


def reference_token_ids(path: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def to_stored_rows(doc_ids, id_lists) -> list[tuple]:
    """Return the ID, start offset, serialized tokens and token count of each document."""
    ids_with_eos = [np.array([*ids, 1], "<u4") for ids in id_lists]
    offsets = accumulate(map(len, ids_with_eos), initial=0)
    return [
        (doc_id, offset, ids.tobytes(), len(ids))
        for doc_id, offset, ids in zip(doc_ids, offsets, ids_with_eos)
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_token_files_round_trip_in_doc_id_order(spark, output, name):
    path = vocabulary_path(name)
    with configured(spark, LARGE_DATA_CONF):
        manifest = write_token_files(
            documents(spark, TEXTS).repartition(3), output, path, 1, 32
        )
    assert manifest.count() > 1
    expected = to_stored_rows(range(len(TEXTS)), reference_token_ids(path, TEXTS))
    assert_same_rows(read_token_files(spark, output), expected)


def test_sequences_and_masks_are_zero_copy_views(spark, output, word_tokenizer):
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        docs_df = documents(spark, TEXTS[:50])
        (manifest_row,) = write_token_files(
            docs_df, output, word_tokenizer, 1, 16
        ).collect()
    stream = [
        token
        for ids in reference_token_ids(word_tokenizer, TEXTS[:50])
        for token in [*ids, 1]
    ]
    allocated_before = pa.total_allocated_bytes()
    shard = TokenShard(f"{output}/{manifest_row.file}")
    sequences = {
        n: shard[n] for n in random.Random(1).sample(range(len(shard)), len(shard))
    }
    assert pa.total_allocated_bytes() <= allocated_before
    assert (manifest_row.n_documents, manifest_row.n_tokens) == (50, len(stream))
    assert manifest_row.n_sequences == len(shard)
    for index, (ids, mask) in sequences.items():
        unpadded_ids = stream[16 * index : 16 * index + 16]
        assert ids.tolist() == unpadded_ids + [0] * (16 - len(unpadded_ids))
        assert mask.to_pylist() == [
            position < len(unpadded_ids) for position in range(16)
        ]


def test_write_keeps_null_and_duplicate_ids_and_rejects_existing_output(
    spark, output, word_tokenizer
):
    docs_df = table(
        spark, "doc_id long, text string", [(7, "b"), (7, "a"), (7, "a"), (None, "c")]
    )
    write_token_files(docs_df, output, word_tokenizer, 1, 2)
    expected = to_stored_rows(
        [None, 7, 7, 7], reference_token_ids(word_tokenizer, "caab")
    )
    with pytest.raises(FileExistsError, match="already exists"):
        write_token_files(docs_df.limit(1), output, word_tokenizer, 1)
    assert_same_rows(read_token_files(spark, output), expected)


def test_skewed_doc_ids_are_distributed_across_shards(spark, output, word_tokenizer):
    docs_df = table(
        spark, "doc_id long, text string", [(None, "a " * n) for n in range(400)]
    )
    with configured(spark, LARGE_DATA_CONF):
        manifest = write_token_files(docs_df, output, word_tokenizer, 1)
    shard_sizes = [shard.n_documents for shard in manifest.collect()]
    assert sum(shard_sizes) == 400 and max(shard_sizes) < 100


def test_token_id_above_uint16_range_is_stored_as_uint32(spark, output, word_tokenizer):
    write_token_files(documents(spark, [""]), output, word_tokenizer, 70_000)
    assert read_token_files(spark, output).first().input_ids == (70_000).to_bytes(
        4, "little"
    )


def test_sample_token_ids_and_counts_match_reference(
    spark, data_dir, sample_documents, word_tokenizer
):
    doc_ids, texts = (
        [doc[name] for doc in sample_documents] for name in ("doc_id", "text")
    )
    ids = reference_token_ids(word_tokenizer, texts)
    assert_same_rows(
        queries.stored_token_ids(spark, data_dir),
        [
            (doc_id, offset, n, zlib.crc32(content))
            for doc_id, offset, content, n in to_stored_rows(doc_ids, ids)
        ],
    )
    sizes = zip(doc_ids, (len((text or "").encode()) for text in texts), map(len, ids))
    expected_counts = [(*row, row[2] > 2048) for row in sizes]
    assert_same_rows(queries.token_counts(spark, data_dir), expected_counts)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_token_counts_match_reference(spark, name):
    counts_df = count_tokens(documents(spark, TEXTS), vocabulary_path(name))
    assert collect_by_doc_id(counts_df, "n_tokens") == list(
        map(len, reference_token_ids(vocabulary_path(name), TEXTS))
    )


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    )
    assert count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges([], {}) == 0


def test_rejects_tokenizer_with_bpe_dropout(spark, tmp_path, word_tokenizer):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    tokenizer.model.dropout = 0.5
    tokenizer.save(str(tmp_path / "random.json"))
    with pytest.raises(ValueError, match="dropout"):
        count_tokens(documents(spark, []), str(tmp_path / "random.json"))


def test_pieces_match_sentencepiece_and_round_trip(spark, piece_model):
    texts = [*TEXTS, "the mark ▁ itself"]
    reference = SentencePieceProcessor(model_file=piece_model)
    decoded_df = decode_pieces(
        encode_pieces(documents(spark, texts), piece_model), piece_model
    )
    for row in decoded_df.collect():
        text = row.text or ""
        assert row.piece_ids == reference.encode(text) and row.n_pieces == len(
            row.piece_ids
        )
        assert row.decoded == reference.decode(row.piece_ids) == text.replace("▁", " ")
        assert row.round_trip == ("▁" not in text)


def test_sample_pieces_match_sentencepiece(
    spark, data_dir, sample_documents, piece_model
):
    result = queries.sentence_pieces(spark, data_dir).toArrow().sort_by("doc_id")
    reference = SentencePieceProcessor(model_file=piece_model)
    expected = reference.encode([doc["text"] or "" for doc in sample_documents])
    assert result["piece_ids"].to_pylist() == expected and all(
        result["round_trip"].to_pylist()
    )


def test_decode_handles_null_special_and_invalid_ids(spark, piece_model):
    id_lists = [None, [], [1, 264, 2], [264, None, -1, 32_000, 0], [3 + 0xC3]]
    df = table(spark, "doc_id long, piece_ids array<int>", enumerate(id_lists))
    expected = [None, "", "a", "a" + " ⁇ " * 4, "�"]
    assert collect_by_doc_id(decode_pieces(df, piece_model), "decoded") == expected


def test_unigram_model_selects_most_likely_segmentation():
    rng = random.Random(1)
    words = [
        "".join(letters) for n in range(1, 9) for letters in product("ab", repeat=n)
    ]
    scores = {
        piece: -rng.uniform(1, 6) for piece in ["a", "b", *rng.sample(words[2:30], 15)]
    }
    pieces = (*scores, *(f"<0x{byte:02X}>" for byte in range(256)))
    piece_types = (NORMAL,) * len(scores) + (BYTE,) * 256
    model = PieceModel(
        pieces, (*scores.values(), *[0.0] * 256), piece_types, False, False
    )

    def compute_best_score(word: str) -> float:
        prefixes = [piece for piece in scores if word.startswith(piece)]
        return max(
            (
                scores[piece] + compute_best_score(word[len(piece) :])
                for piece in prefixes
            ),
            default=0,
        )

    id_lists, _, round_trips = PieceEncoder(model)(pa.array([*words, "aéb"]))
    assert all(round_trips.to_pylist())
    for word, ids in zip(words, id_lists.to_pylist()):
        assert sum(model.scores[piece] for piece in ids) == pytest.approx(
            compute_best_score(word)
        )


def test_rejects_lossy_piece_model():
    with pytest.raises(ValueError, match="no byte fallback, rewrites text"):
        parse_piece_model(b"\n\x03\n\x01a")
