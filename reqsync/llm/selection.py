"""Select the exact k-th smallest key using a weighted median of medians, without a global sort.

In each pass, every partition reports the median and count of its remaining keys. The count-weighted
median of those medians has at least a quarter of the remaining keys on each side, regardless of how
they are distributed (Saukas and Song, "Efficient Selection Algorithms on Distributed Memory
Computers", 1998). The side that cannot contain the k-th key is discarded. In practice that is about
half, so a billion keys take around thirty passes of decreasing size.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsync.workspace import replace_materialized

Key = tuple[int, ...]

# Materialize the remaining keys once the table being scanned is this many times larger than needed.
REDUCTION_FACTOR = 16


def kth_smallest(keys: DataFrame, k: int) -> Key:
    """Return the `k`-th smallest key (1-based). Keys must be distinct rows of non-null longs.

    `keys` is scanned several times, so it should be materialized. Each pass collects two rows per
    partition, and each task holds its partition's remaining keys in memory.
    """
    # Use a new DataFrame so that `replace_materialized` does not free the caller's table.
    keys = keys.select("*")
    medians, _ = _partition_medians(keys, F.lit(False))
    materialized_count = _total(medians)
    low = None
    high = None
    if not 1 <= k <= materialized_count:
        raise ValueError(f"there is no key number {k} among {materialized_count}")
    while True:
        remaining = _filter_key_range(keys, low, high)
        if (
            len(medians) > 1
            and _total(medians) * REDUCTION_FACTOR <= materialized_count
        ):
            remaining = keys = replace_materialized(keys, remaining.hint("rebalance"))
            materialized_count = _total(medians)
        pivot = weighted_median(medians)
        lower_medians, upper_medians = _partition_medians(
            remaining.filter(F.array(*keys.columns) != key_literal(pivot)),
            F.array(*keys.columns) > key_literal(pivot),
        )
        if k == _total(lower_medians) + 1:
            return pivot
        if k <= _total(lower_medians):
            medians, high = lower_medians, pivot
        else:
            medians = upper_medians
            low = pivot
            k = k - _total(lower_medians) - 1


def weighted_median(medians: Sequence[tuple[Key, int]]) -> Key:
    """Return the smallest key whose cumulative count reaches half of the total."""
    sorted_keys, counts = zip(*sorted(medians))
    return sorted_keys[bisect_left(list(accumulate(counts)), (sum(counts) + 1) // 2)]


def key_literal(key: Key) -> Column:
    """Convert a key to an array literal, which Spark compares lexicographically."""
    return F.array(*(F.lit(part).cast("long") for part in key))


def _total(medians: Sequence[tuple[Key, int]]) -> int:
    return sum(count for _, count in medians)


def _filter_key_range(keys: DataFrame, low: Key | None, high: Key | None) -> DataFrame:
    """Keep keys strictly between the bounds. The first-column filters allow predicate pushdown."""
    composite_key = F.array(*keys.columns)
    first_col = F.col(keys.columns[0])
    if low is not None:
        keys = keys.filter((first_col >= low[0]) & (composite_key > key_literal(low)))
    if high is not None:
        keys = keys.filter((first_col <= high[0]) & (composite_key < key_literal(high)))
    return keys


def _partition_medians(
    keys: DataFrame, is_above_pivot: Column
) -> list[list[tuple[Key, int]]]:
    """Collect each partition's median and count, separately for keys below and above the pivot."""

    def compute_medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batch_arrays := [np.stack(batch.columns) for batch in batches]):
            return
        sides, *columns = np.hstack(batch_arrays)
        for side in np.unique(sides):
            side_columns = [column[sides == side] for column in columns]
            median_index = np.lexsort(side_columns[::-1])[
                (len(side_columns[0]) - 1) // 2
            ]
            median = [column[median_index] for column in side_columns]
            yield pa.record_batch(
                {"side": [side], "median": [median], "size": [len(side_columns[0])]}
            )

    keys_with_side = keys.select(is_above_pivot.cast("long"), "*")
    median_rows = keys_with_side.mapInArrow(
        compute_medians, "side long, median array<long>, size long"
    ).collect()
    return [
        [(tuple(row.median), row.size) for row in median_rows if row.side == side]
        for side in (0, 1)
    ]
