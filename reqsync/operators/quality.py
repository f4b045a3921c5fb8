"""Data quality checks on batches, reported per group. Only `drop_superseded` removes rows."""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsync.functions.text import ColumnLike, as_column
from reqsync.operators.joins import flag_existing_keys
from reqsync.operators.ranking import add_row_numbers


def value_counts(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count each non-null value per group and column, ranked by descending frequency."""
    counts = (
        df.unpivot(list(group_by), list(columns), "field_name", "field_value")
        .filter(F.col("field_value").isNotNull())
        .groupBy(*group_by, "field_name", "field_value")
        .agg(F.count("*").alias("row_count"))
    )
    order_by = [F.desc("row_count"), "field_value"]
    return add_row_numbers(counts, [*group_by, "field_name"], "value_rank", order_by)


def count_rows_by_stage(
    df: DataFrame,
    stage_filters: Mapping[str, Column],
    key: str,
    group_by: Sequence[str],
) -> DataFrame:
    """Count the rows left after each successive filter and the final distinct keys, in one pass."""
    cumulative_filters = dict(
        zip(stage_filters, accumulate(stage_filters.values(), and_))
    )
    final_stage_key = F.when(cumulative_filters[list(stage_filters)[-1]], F.col(key))
    return (
        df.groupBy(*group_by)
        .agg(
            F.count("*").alias("rows_read"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in cumulative_filters.items()
            ),
            F.count_distinct(final_stage_key).alias("distinct_keys"),
        )
        .withColumn("is_empty", F.col("distinct_keys") == 0)
    )


def check_unique(
    df: DataFrame, key: str, columns: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    """Flag groups where rows with the same `key` differ in `columns`. Null counts as a key."""
    value_columns = [column for column in columns if column != key]
    return (
        df.groupBy(*group_by, key, *value_columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*group_by, key)
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("variants"))
        .groupBy(*group_by)
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum("variants").alias("distinct_rows"),
            F.count("*").alias("distinct_keys"),
        )
        .withColumn("has_warning", F.col("distinct_keys") != F.col("distinct_rows"))
    )


def check_range(
    df: DataFrame, pay: ColumnLike, bounds: Sequence[float], group_by: Sequence[str]
) -> DataFrame:
    """Flag groups with pay outside the inclusive `bounds`."""
    lower_bound, upper_bound = bounds
    return (
        df.select(*group_by, as_column(pay).alias("pay"))
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("pay").isNull()).alias("unpriced_rows"),
            F.count_if(F.col("pay") < lower_bound).alias("below_rows"),
            F.count_if(F.col("pay") > upper_bound).alias("above_rows"),
            F.min("pay").alias("min_pay"),
            F.max("pay").alias("max_pay"),
        )
        .withColumn("has_warning", F.col("below_rows") + F.col("above_rows") > 0)
    )


def check_row_limit(
    df: DataFrame, max_rows: int | None, group_by: Sequence[str]
) -> DataFrame:
    """Flag groups with more than `max_rows` rows as blocked. None disables the limit.

    An oversized batch usually means that the ledger export was incomplete, so the whole batch is
    unreliable.
    """
    is_blocked = F.lit(False) if max_rows is None else F.col("row_count") > max_rows
    row_counts = df.groupBy(*group_by).agg(F.count("*").alias("row_count"))
    return row_counts.withColumn("is_blocked", is_blocked)


def flag_superseded(
    df: DataFrame, keys: Sequence[str], is_low_priority: Column
) -> DataFrame:
    """Add `superseded`, true for low-priority rows that share a key with a higher-priority row."""
    is_low_priority = F.coalesce(is_low_priority, F.lit(False))
    flagged_df = flag_existing_keys(df, df.filter(~is_low_priority), keys, "superseded")
    return flagged_df.select(
        *df.columns, (is_low_priority & F.col("superseded")).alias("superseded")
    )


def drop_superseded(
    df: DataFrame, keys: Sequence[str], is_low_priority: Column
) -> DataFrame:
    """Drop the superseded rows. Every key keeps at least one row."""
    return (
        flag_superseded(df, keys, is_low_priority)
        .filter(~F.col("superseded"))
        .drop("superseded")
    )
