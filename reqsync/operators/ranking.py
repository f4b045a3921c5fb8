"""Ranking and top-N selection within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqsync.functions.text import ColumnLike
from reqsync.operators.joins import Keys, to_key_list, lookup_join
from reqsync.workspace import materialize


def top_n_per_group(
    df: DataFrame, group_by: Keys, order_by: Sequence[ColumnLike], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, numbered in `match_rank`.

    Spark also applies the limit before the shuffle, so each task emits at most `n` rows per group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*to_key_list(group_by)).orderBy(*order_by)
    )
    return df.withColumn("match_rank", row_number).filter(F.col("match_rank") <= n)


def get_latest_revisions(reviewed_df: DataFrame) -> DataFrame:
    """Return the rows of each batch's latest saved revision."""
    max_revisions = reviewed_df.groupBy("batch_id").agg(
        F.max("revision").alias("revision")
    )
    return lookup_join(
        reviewed_df, max_revisions, ["batch_id", "revision"], "left_semi"
    )


def add_row_numbers(
    df: DataFrame,
    group_by: Keys,
    output_column: str,
    order_by: Sequence[ColumnLike] = (),
) -> DataFrame:
    """Number each group's rows from 1 without shuffling the whole group to one task.

    Rows are numbered within each partition, then offset by the group's row count in preceding
    partitions. Without `order_by`, rows are numbered in their existing partitions.
    """
    keys = to_key_list(group_by)
    if order_by:
        df = df.repartitionByRange(*keys, *order_by)
    index_columns = {
        "_group": F.struct(*keys),
        "_stretch": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed_df = materialize(
        df.sortWithinPartitions(*keys, *order_by).withColumns(index_columns)
    )
    running_count = F.sum("size").over(Window.partitionBy("_group").orderBy("_stretch"))
    offsets = (
        indexed_df.groupBy("_group", "_stretch")
        .agg(F.count("*").alias("size"), F.max("_place").alias("last_place"))
        .select(
            "_group", "_stretch", (running_count - F.col("last_place")).alias("_shift")
        )
    )
    return lookup_join(indexed_df, offsets, ["_group", "_stretch"]).select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_column)
    )
