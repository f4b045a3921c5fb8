"""SimHash near-duplicate detection using single-bit wildcard variants of fingerprint segments.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, at least one
segment differs by at most one bit. Each segment is therefore indexed both unchanged and with each
bit as a wildcard. Wildcards are encoded as cleared bits, so only set bits need extra entries.
Entries are joined on their key and verified against the full fingerprints, with no false negatives.

Fingerprints are deduplicated before the search. Hot keys (all keys, in a corpus of billions) are
extended with additional bits, and keys that remain hot are salted into tiles of bounded size.
Each task emits only a spanning forest of the edges it verified.
"""

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reqsync.llm.columns import spare_name, text_or_empty
from reqsync.llm.skew import salted_lookup
from reqsync.llm.tasks import with_arrow_columns
from reqsync.operators.graphs import connected_components
from reqsync.operators.joins import lookup_join
from reqsync.workspace import materialize

BITS = 64
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 1 << 16
SLICE_ENTRIES = 4096

# Maximum number of duplicate row keys to broadcast. Each key takes under 100 bytes.
MAX_BROADCAST_KEYS = 1_000_000


def group_near_copies(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a long) and `component_id` for each row of `docs`.

    Fingerprints match if their Hamming distance is at most `max_distance`, and `component_id` is
    the minimum id in the connected component. Words are split on ASCII whitespace and only A-Z are
    lowercased. Each bit is a majority vote over all shingles, with ties set to 0. A text shorter
    than `shingle_words` is one shingle; null or blank text has fingerprint 0 and matches as usual.

    Duplicate rows are preserved. Rows with a null id still connect other rows, and `component_id`
    is null only if all ids in the component are null. Other columns are ignored, and empty input
    produces empty output.
    """
    fingerprints_df = _fingerprint_rows(docs, shingle_words, doc_id, text)
    groups_df = materialize(_with_component_leaders(fingerprints_df, max_distance))
    return salted_lookup(
        fingerprints_df, groups_df, "fingerprint", "copies", F.col("row")
    ).select("row.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id"))


def drop_near_copies(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate `docs`, keeping one row with the minimum id per `group_near_copies` component.

    A row with a null id is kept only if all ids in its component are null. Ties between rows with
    the same id and text are broken arbitrarily. All columns are preserved, regardless of name.

    Text is shuffled only for exact duplicate rows, or when more than `MAX_BROADCAST_KEYS` rows
    must be dropped.
    """
    fingerprints_df = _fingerprint_rows(docs, shingle_words, doc_id, text)
    leaders_df = _with_component_leaders(fingerprints_df, max_distance).filter(
        F.col("first") == F.col("leader")
    )
    leaders_df = leaders_df.select(
        F.col("leader").alias("row"), F.lit(True).alias("leads")
    )
    counts_df = fingerprints_df.groupBy("row").count().join(leaders_df, "row", "left")
    duplicates_df = materialize(
        counts_df.filter(F.isnull("leads") | (F.col("count") > 1))
    )
    num_keys, num_duplicate_leaders = duplicates_df.agg(
        F.count("*"), F.count("leads")
    ).first()
    key_col = spare_name("key")
    row_number_col = spare_name("copy")
    keyed_df = docs.withColumn(key_col, _row_key(doc_id, text))

    def join_on_row_key(keys_df: DataFrame, how: str) -> DataFrame:
        keys_df = keys_df.select(F.col("row").alias(key_col))
        if num_keys <= MAX_BROADCAST_KEYS:
            return keyed_df.join(F.broadcast(keys_df), key_col, how)
        return lookup_join(keyed_df, keys_df, key_col, how)

    unique_df = join_on_row_key(duplicates_df, "left_anti").drop(key_col)
    if not num_duplicate_leaders:
        return unique_df
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    ranked_df = join_on_row_key(duplicates_df.filter("leads"), "left_semi").withColumn(
        row_number_col, row_number
    )
    return unique_df.union(
        ranked_df.filter(F.col(row_number_col) == 1).drop(key_col, row_number_col)
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the unsigned fingerprint from the bits set in over half of the shingle hashes."""
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little"
    )


def find_spanning_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    entries_per_slice: int = SLICE_ENTRIES,
) -> DataFrame:
    """Return edges between distinct `fingerprint` values that span each component of matches."""
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entries in _rebatch_by_key(batches):
            yield _join_and_verify(entries, max_distance)

    return (
        _split_hot_keys(
            _index_entries(fingerprints_df, max_distance),
            max_distance,
            entries_per_slice,
        )
        .repartition("key")
        .sortWithinPartitions("key", "has_wildcard")
        .mapInArrow(find_partition_edges, "fingerprint long, linked long")
    )


def _row_key(doc_id: str, text: str) -> Column:
    """Build a key that distinguishes rows with null or duplicate ids. Sorts by id, nulls last."""
    return F.struct(
        F.col(doc_id).isNull().alias("nameless"),
        F.col(doc_id).cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty(text)).alias("digest"),
    )


def _fingerprint_rows(
    docs: DataFrame, shingle_words: int, doc_id: str, text: str
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        fingerprints = [
            simhash(text, shingle_words) for text in texts.cast(pa.binary()).to_pylist()
        ]
        return [np.array(fingerprints, np.uint64).view(np.int64)]

    keyed_df = docs.select(
        _row_key(doc_id, text).alias("row"), text_or_empty(text).alias("text")
    )
    hashed_df = with_arrow_columns(
        keyed_df, F.col("text"), "fingerprint long", lambda: compute_fingerprints
    )
    return materialize(hashed_df.drop("text"))


def _with_component_leaders(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Aggregate by `fingerprint` and attach the representative row of each connected component.

    `copies` is the row count, `first` is the fingerprint's minimum row key, and `leader` is the
    component's minimum row key.
    """
    groups_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.count("*").alias("copies"), F.min("row").alias("first")
        )
    )
    roots_df = connected_components(find_spanning_edges(groups_df, max_distance)).toDF(
        "fingerprint", "root"
    )
    components_df = groups_df.join(roots_df, "fingerprint", "left")
    components_df = components_df.withColumn("root", F.coalesce("root", "fingerprint"))
    leaders_df = components_df.groupBy("root").agg(F.min("first").alias("leader"))
    return lookup_join(components_df, leaders_df, "root").drop("root")


def _bit_mask(positions: Iterable[int]) -> Column:
    """Return a long literal with only the bits at `positions` set."""
    unsigned = sum(1 << int(position) for position in positions)
    return F.lit(unsigned - (unsigned >> (BITS - 1) << BITS)).cast("long")


def _index_entries(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Index each `fingerprint` under one `key` per segment and per single-bit wildcard variant."""
    patterns = [
        F.struct(
            _bit_mask(segment).alias("segment"), _bit_mask(wildcard).alias("wildcard")
        )
        for segment in np.array_split(np.arange(BITS), max_distance // 2 + 1)
        for wildcard in ([], *([position] for position in segment))
    ]
    fingerprint, segment, wildcard = map(F.col, ("fingerprint", "segment", "wildcard"))
    key = F.xxhash64(segment, fingerprint.bitwiseAND(segment).bitwiseXOR(wildcard))
    return (
        fingerprints_df.select(fingerprint, F.inline(F.array(*patterns)))
        .filter(fingerprint.bitwiseAND(wildcard) == wildcard)
        .select(key.alias("key"), (wildcard != 0).alias("has_wildcard"), fingerprint)
    )


def _split_hot_keys(
    entries_df: DataFrame, max_distance: int, entries_per_slice: int
) -> DataFrame:
    """Split keys with over `entries_per_slice` entries, ensuring matches still share a key.

    Matching fingerprints agree on at least one of `max_distance` + 1 interleaved bit stripes.
    Extending a hot key with each stripe therefore separates unrelated entries at a fixed
    replication factor. Salting is reserved for dense groups, as its replication factor grows with
    the number of entries per key.
    """
    stripes = [
        _bit_mask(range(start, BITS, max_distance + 1))
        for start in range(max_distance + 1)
    ]
    is_hot = F.isnotnull("slices")
    stripe = F.col("stripe")
    stripe_masks = F.when(is_hot, F.array(*stripes)).otherwise(F.array(_bit_mask([])))
    striped_df = (
        lookup_join(entries_df, _find_hot_keys(entries_df, entries_per_slice), "key")
        .withColumn("stripe", F.explode(stripe_masks))
        .withColumn(
            "key", F.xxhash64("key", stripe, F.col("fingerprint").bitwiseAND(stripe))
        )
    )
    hot_keys_df = _find_hot_keys(striped_df.filter(is_hot), entries_per_slice)
    return _salt_hot_keys(striped_df.select(*entries_df.columns), hot_keys_df)


def _find_hot_keys(entries_df: DataFrame, entries_per_slice: int) -> DataFrame:
    """Return each `key` that needs more than one slice, with the slice count in `slices`."""
    slice_counts_df = entries_df.groupBy("key").agg(
        F.ceil(F.count("*") / entries_per_slice).alias("slices")
    )
    return materialize(slice_counts_df.filter(F.col("slices") > 1))


def _salt_hot_keys(entries_df: DataFrame, hot_keys_df: DataFrame) -> DataFrame:
    """Hash each hot key's entries into slices and assign a salted key to every pair of slices."""
    num_slices = F.coalesce("slices", F.lit(1))
    salt = F.pmod(F.xxhash64("fingerprint"), num_slices)
    paired_salt = (salt + F.col("step")) % num_slices
    return (
        lookup_join(entries_df, hot_keys_df, "key")
        .withColumn(
            "step",
            F.explode(F.sequence(F.lit(1), F.greatest(num_slices - 1, F.lit(1)))),
        )
        .withColumn(
            "key",
            F.xxhash64(
                "key", F.least(salt, paired_salt), F.greatest(salt, paired_salt)
            ),
        )
        .select(*entries_df.columns)
    )


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted entries so that no key spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        entries = pa.concat_batches([*pending, batch])
        keys = entries["key"].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        yield entries[:last_key_start]
        pending = [entries[last_key_start:]]
    yield from pending


def _join_and_verify(entries: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Return a spanning forest of the candidate pairs within `max_distance`.

    Each non-wildcard entry is merge-joined to later entries with its key, vectorized across keys.
    """
    keys = entries["key"].to_numpy()
    fingerprints = entries["fingerprint"].to_numpy()
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    unsigned = fingerprints.view(np.uint64)
    key_ends = np.searchsorted(keys, keys, "right")
    left = np.flatnonzero(~entries["has_wildcard"].to_numpy(zero_copy_only=False))
    step = 1
    while len(left := left[left + step < key_ends[left]]):
        matches = left[
            np.bitwise_count(unsigned[left] ^ unsigned[left + step]) <= max_distance
        ]
        roots = _union_components(roots, node_ids[matches], node_ids[matches + step])
        step += 1
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {"fingerprint": nodes[non_roots], "linked": nodes[roots[non_roots]]}
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a union-find forest, keeping all paths fully compressed."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
