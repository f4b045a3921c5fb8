"""Store token ids as fixed-length sequences in Arrow stream files that a trainer can memory-map.

A dataset is a directory with one stream file per document id range under `shards/`, and a Parquet
`manifest` that lists them in order. The manifest is written last, so a dataset without one is
incomplete. Within a shard, documents are packed contiguously and may span sequences; only the last
sequence is padded. Each shard has the following schema:

    input_ids       fixed-size list of uint16, or uint32 if the vocabulary requires it
    attention_mask  fixed-size list of booleans, false for padding
    doc_ids         ids of the documents that end in this sequence
    doc_ends        position just after the EOS token of each of those documents
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from reqsync.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from reqsync.llm.columns import text_or_empty
from reqsync.llm.tasks import WorkerSingleton, chunk_slices
from reqsync.llm.vocabularies import read_vocabulary, splits_on_whitespace
from reqsync.llm.words import WordCache, split_words
from reqsync.task_files import create_file, open_file_system
from reqsync.workspace import exists, qualify_path

PADDING_ID = 0
WORDS_PER_CALL = 64

SHARD_SCHEMA = (
    "shard int, file string, n_documents long, n_sequences long, n_tokens long"
)
DOCUMENT_SCHEMA = "doc_id long, start long, input_ids binary"


def write_token_files(
    docs: DataFrame,
    dataset_dir: str,
    tokenizer_path: str,
    eos_token_id: int,
    sequence_length: int = 2048,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text, append `eos_token_id`, and write the ids in ascending `doc_id` order.

    Returns the manifest: `shard`, `file`, `n_documents`, `n_sequences`, `n_tokens` and `start`, the
    token count of all preceding shards. Raises `FileExistsError` if a manifest already exists.

    Texts are range-partitioned in a single shuffle, and each task streams its partition into one
    shard; a retried task rewrites the same file. Null or empty text produces only the EOS token,
    and long text is never truncated. Null ids sort first. Rows with duplicate ids are all written,
    ordered by byte length and then text, and may span shards. Empty input produces an empty
    manifest and no shards. Other columns are ignored, regardless of name.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    spark = docs.sparkSession
    root = qualify_path(spark, dataset_dir)
    if exists(spark, f"{root}/manifest"):
        raise FileExistsError(f"a data set already exists in {dataset_dir}")
    encoder = WorkerSingleton(
        spark, _Encoder, read_vocabulary(spark, tokenizer_path), eos_token_id
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_chunks = (
            (batch["doc_id"][chunk], *encoder.get()(batch["text"][chunk]))
            for batch in batches
            for chunk in chunk_slices(batch["text"])
        )
        packed_batches = _pack_sequences(encoded_chunks, sequence_length)
        first_batch = next(packed_batches, None)
        if first_batch is not None:
            shard_id = TaskContext.get().partitionId()
            shard_path = f"shards/{shard_id:06d}.arrows"
            stats = _write_stream(
                f"{root}/{shard_path}",
                first_batch.schema,
                chain([first_batch], packed_batches),
            )
            yield pa.record_batch(
                {
                    "shard": pa.array([shard_id], pa.int32()),
                    "file": [shard_path],
                    **stats,
                }
            )

    shards_df = (
        docs.select(
            F.col(doc_id).cast("long").alias("doc_id"),
            text_or_empty(text).alias("text"),
        )
        .repartitionByRange("doc_id", F.octet_length("text"))
        .sortWithinPartitions("doc_id", F.octet_length("text"), "text")
        .mapInArrow(write_shard, SHARD_SCHEMA)
    )
    # The unpartitioned window is safe because it processes one row per task, not per document.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("shard"))
    shards_df.withColumn("start", cumulative_tokens - F.col("n_tokens")).write.parquet(
        f"{root}/manifest"
    )
    return read_manifest(spark, root)


def read_manifest(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return spark.read.schema(f"{SHARD_SCHEMA}, start long").parquet(
        f"{dataset_dir}/manifest"
    )


def read_token_files(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read the shards in parallel and return one row per document.

    `input_ids` holds the document's `n_tokens` token ids, including EOS, as little-endian unsigned
    32-bit integers. `start` is the document's token offset in the dataset, excluding padding.
    """
    root = qualify_path(spark, dataset_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            file_system, path = open_file_system(f"{root}/{shard['file']}")
            with file_system.open_input_stream(path, compression=None) as stream:
                yield from _unpack_documents(pa.ipc.open_stream(stream), shard["start"])

    manifest_df = read_manifest(spark, root).select("file", "start")
    shards_df = manifest_df.repartition(max(manifest_df.count(), 1))
    docs_df = shards_df.mapInArrow(read_shards, DOCUMENT_SCHEMA)
    return docs_df.withColumn("n_tokens", (F.length("input_ids") / 4).cast("long"))


class TokenShard:
    """Zero-copy random access to the sequences of a memory-mapped local shard."""

    def __init__(self, path: str):
        self._batches = list(pa.ipc.open_stream(pa.memory_map(path)))
        self._starts = np.cumsum([0, *map(len, self._batches)])

    def __len__(self) -> int:
        return int(self._starts[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views of the memory-mapped file."""
        index = range(len(self))[index]
        batch_index = np.searchsorted(self._starts, index, "right") - 1
        batch = self._batches[batch_index]
        row_index = index - self._starts[batch_index]
        token_ids = batch["input_ids"][row_index].values.to_numpy(zero_copy_only=True)
        return token_ids, batch["attention_mask"][row_index].values


class _Encoder:
    """Encodes texts into a flat array of token ids and the end offset of each document."""

    def __init__(self, tokenizer_json: bytes, eos_token_id: int):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = eos_token_id
        max_token_id = max(eos_token_id, *self._tokenizer.get_vocab().values())
        self._id_type = pa.uint16() if max_token_id < 1 << 16 else pa.uint32()
        self._memo = (
            WordCache(self._encode_words)
            if splits_on_whitespace(self._tokenizer)
            else None
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._memo:
            token_lists = self._memo.joined_lists(*split_words(texts))
        else:
            encoded = (self._encode(text).ids for text in texts.to_pylist())
            token_lists = pa.array(encoded, pa.list_(self._id_type))
        token_ids, offsets = flatten_lists(token_lists)
        doc_ends = offsets[1:]
        return np.insert(
            token_ids.to_numpy(), doc_ends, self._end_id
        ), doc_ends + np.arange(1, len(doc_ends) + 1)

    def _encode(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in space-joined batches and map each token to its word by start offset."""
        word_starts = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        words = words.to_numpy(zero_copy_only=False)
        token_ids = []
        token_starts = []
        for batch_start in range(0, len(words), WORDS_PER_CALL):
            encoding = self._encode(
                " ".join(words[batch_start : batch_start + WORDS_PER_CALL])
            )
            char_offset = int(word_starts[batch_start])
            token_ids += encoding.ids
            token_starts += [char_offset + start for start, _ in encoding.offsets]
        return to_list_array(
            pa.array(token_ids, self._id_type),
            np.searchsorted(token_starts, word_starts),
        )


def _pack_sequences(
    encoded_chunks: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    sequence_length: int,
) -> Iterator[pa.RecordBatch]:
    """Pack encoded documents into sequences, carrying leftover tokens into the next chunk."""
    doc_ids = pa.array([], pa.int64())
    token_ids = np.zeros(0, np.uint16)
    doc_ends = np.zeros(0, np.int64)
    for new_doc_ids, new_token_ids, new_doc_ends in encoded_chunks:
        doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])
        doc_ends = np.concatenate([doc_ends, new_doc_ends + len(token_ids)])
        token_ids = np.concatenate([token_ids, new_token_ids])
        if token_stop := len(token_ids) - len(token_ids) % sequence_length:
            doc_stop = int(np.searchsorted(doc_ends, token_stop, "right"))
            yield _build_sequence_batch(
                doc_ids[:doc_stop],
                token_ids[:token_stop],
                doc_ends[:doc_stop],
                sequence_length,
            )
            doc_ids = doc_ids[doc_stop:]
            token_ids = token_ids[token_stop:]
            doc_ends = doc_ends[doc_stop:] - token_stop
    if len(token_ids):
        yield _build_sequence_batch(doc_ids, token_ids, doc_ends, sequence_length)


def _build_sequence_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_ends: np.ndarray, sequence_length: int
) -> pa.RecordBatch:
    padding = (0, -len(token_ids) % sequence_length)
    mask = np.pad(np.ones(len(token_ids), bool), padding)
    token_ids = np.pad(token_ids, padding, constant_values=PADDING_ID)
    list_offsets = np.searchsorted(
        doc_ends, np.arange(0, len(token_ids) + 1, sequence_length), "right"
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                pa.array(token_ids), sequence_length
            ),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                pa.array(mask), sequence_length
            ),
            "doc_ids": to_list_array(doc_ids, list_offsets),
            "doc_ends": to_list_array(
                pa.array((doc_ends - 1) % sequence_length + 1, pa.int32()), list_offsets
            ),
        }
    )


def _write_stream(
    path: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> dict:
    """Write a shard and return its document, sequence and token counts as manifest columns."""
    num_docs = num_sequences = num_tokens = 0
    with create_file(path) as file, pa.ipc.new_stream(file, schema) as writer:
        for batch in batches:
            writer.write_batch(batch)
            num_docs += len(batch["doc_ends"].values)
            num_sequences += len(batch)
            num_tokens += batch["attention_mask"].values.true_count
    return {
        "n_documents": [num_docs],
        "n_sequences": [num_sequences],
        "n_tokens": [num_tokens],
    }


def _unpack_documents(
    batches: Iterable[pa.RecordBatch], start_offset: int
) -> Iterator[pa.RecordBatch]:
    """Unpack the documents of a shard that begins at token `start_offset` in the dataset."""
    pending_ids = np.zeros(0, "<u4")
    for batch in batches:
        doc_ends, list_offsets = flatten_lists(batch["doc_ends"])
        sequence_starts = (
            offsets_to_segment_ids(list_offsets).astype(np.int64)
            * batch["input_ids"].type.list_size
        )
        offsets = np.concatenate(
            [[0], len(pending_ids) + sequence_starts + doc_ends.to_numpy()]
        )
        token_ids = np.concatenate(
            [pending_ids, batch["input_ids"].flatten().to_numpy()], dtype="<u4"
        )
        if len(doc_ends):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"].flatten(),
                    "start": start_offset + offsets[:-1],
                    "input_ids": to_binary_array(
                        token_ids.view(np.uint8), offsets * 4
                    ).cast(pa.binary()),
                }
            )
        start_offset = start_offset + offsets[-1]
        pending_ids = token_ids[offsets[-1] :]
