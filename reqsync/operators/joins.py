"""Equi-joins that handle data skew, where one key accounts for a large share of the rows.

No broadcast hints are used. Spark broadcasts a side when its size is under the session's
threshold and shuffles it otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqsync.operators.shape import filter_not_null
from reqsync.workspace import materialize

Keys = str | Sequence[str]

_KEY_HASH = "_key_hash"


def to_key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Keys, how: str = "left"
) -> DataFrame:
    """Join a large DataFrame to a lookup table with few rows per key. Null keys never match.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle and nothing downstream relies on the join's partitioning. Aggregating by the key
    just before or after the join would therefore leave a hot key in a single task. Adding the
    key's hash to the join keys gives the join its own shuffles, so AQE can split it.
    Skew is detected by compressed size, so pre-aggregate `rows` if it has little besides the key.
    """
    keys = to_key_list(on)
    for key in keys:
        left_type = rows.schema[key].dataType
        right_type = lookup_df.schema[key].dataType
        if left_type.simpleString() != right_type.simpleString():
            raise TypeError(
                f"key {key} is {left_type.simpleString()} but {right_type.simpleString()}"
            )
    rows, lookup_df = (
        df.withColumn(_KEY_HASH, F.xxhash64(*keys)) for df in (rows, lookup_df)
    )
    return rows.join(lookup_df, [_KEY_HASH, *keys], how).drop(_KEY_HASH)


def distinct_keys(rows: DataFrame, on: Keys) -> DataFrame:
    """Return the distinct join keys, excluding those containing a null, which never match."""
    return filter_not_null(rows.select(*to_key_list(on))).distinct()


def keep_keys(rows: DataFrame, keys: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose key exists in `keys` (semi join). `keys` may contain duplicates."""
    return lookup_join(rows, distinct_keys(keys, on), on, "left_semi")


def new_records(rows: DataFrame, known: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose key is not in `known` (anti join), keeping duplicates and null keys."""
    return lookup_join(rows, distinct_keys(known, on), on, "left_anti")


def flag_existing_keys(
    rows: DataFrame,
    keys: DataFrame,
    on: Keys,
    flag_column: str,
    are_distinct: bool = False,
) -> DataFrame:
    """Add a non-null boolean `flag_column` indicating whether the row's key exists in `keys`.

    Set `are_distinct` if `keys` is already deduplicated, such as the output of `intersect_keys`,
    to avoid a redundant aggregation.
    """
    keys = keys.select(*to_key_list(on)) if are_distinct else distinct_keys(keys, on)
    flagged_keys = keys.withColumn(flag_column, F.lit(True))
    return lookup_join(rows, flagged_keys, on).withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )


def intersect_keys(history: DataFrame, batch: DataFrame, on: Keys) -> DataFrame:
    """Return the distinct keys present in both a large `history` table and `batch`.

    If the batch's keys are small enough to broadcast, Spark filters the history during the scan
    without shuffling it. Otherwise its keys are deduplicated map-side before the shuffle.
    """
    return distinct_keys(history, on).join(
        distinct_keys(batch, on), to_key_list(on), "left_semi"
    )


def anti_join_history(rows: DataFrame, history: DataFrame, on: Keys) -> DataFrame:
    """Anti-join like `new_records`, pre-filtering a large `history` to the keys in `rows`.

    Materializing those keys gives Spark an accurate size estimate, even if `rows` is a single day
    of a large table.
    """
    keys = materialize(distinct_keys(rows, on))
    return lookup_join(rows, intersect_keys(history, keys, on), on, "left_anti")


def anti_join_unique_keys(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Anti-join like `new_records`, reusing the partitioning of a `left` with one row per key."""
    return left.join(distinct_keys(right, on), to_key_list(on), "left_anti")
