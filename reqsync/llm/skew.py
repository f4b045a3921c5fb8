"""Salted lookup join for skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsync.llm.columns import spare_name

# Use several slices (salt buckets) per shuffle partition to smooth out uneven hash distribution.
SLICES_PER_PARTITION = 4


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, count_col: str, salt_by: Column
) -> DataFrame:
    """Left-join `df` to a materialized `lookup_df` that is unique on `join_key`, salting hot keys.

    `count_col` in `lookup_df` holds the row count per key and is dropped from the result. Keys that
    exceed one slice's share of rows are salted by the hash of `salt_by`, and their lookup rows are
    replicated for each slice. Only the hot keys are explicitly broadcast: there are fewer of them
    than slices, regardless of data size. Spark broadcasts the lookup table if it is small enough.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_rows = lookup_df.agg(F.sum(count_col)).first()[0] or 0
    rows_per_slice = max(total_rows / (num_partitions * SLICES_PER_PARTITION), 1)
    slices_col = spare_name("slices")
    salt_col = spare_name("salt")
    lookup_df = lookup_df.withColumn(
        slices_col, F.ceil(F.col(count_col) / rows_per_slice)
    ).drop(count_col)
    hot_keys_df = lookup_df.filter(F.col(slices_col) > 1).select(join_key, slices_col)
    salted_df = df.join(F.broadcast(hot_keys_df), join_key, "left").withColumn(
        salt_col, F.pmod(F.xxhash64(salt_by), F.coalesce(slices_col, F.lit(1)))
    )
    replicated_df = lookup_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), F.col(slices_col) - 1))
    )
    return (
        salted_df.drop(slices_col)
        .join(replicated_df.drop(slices_col), [join_key, salt_col], "left")
        .drop(salt_col)
    )
