"""Convert Arrow string and list arrays to and from flat NumPy arrays with offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Return the sum of each segment, or zero for an empty segment."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = offsets[:-1] < offsets[1:]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def segment_value_counts(
    values: np.ndarray, segment_ids: np.ndarray, n_segments: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's sorted distinct `values`, their counts, and the segment offsets."""
    keys, counts = np.unique(
        segment_ids.astype(np.int64) << 32 | values, return_counts=True
    )
    return (
        keys & 0xFFFFFFFF,
        counts,
        np.searchsorted(keys, np.arange(n_segments + 1) << 32),
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements of `lists` and their offsets. Null lists count as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null strings, and each string's offsets."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of non-null strings, and each string's offsets."""
    joined = str(flatten_bytes(texts)[0], "utf-8")
    lengths = pc.utf8_length(texts).to_numpy()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(lengths)
